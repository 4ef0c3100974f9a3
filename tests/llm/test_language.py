from __future__ import annotations

import math
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

from deskledger.llm import queries
from deskledger.llm.language import (
    LanguageModel,
    build_codewords,
    fit_languages,
    identify_languages,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    read_column_by_id,
    create_documents_df,
    add_conflicting_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka ki ku ta ti", "bb": "bro ster ung lo", "cc": "жи да но ру"}


def generate_language_text(rng: random.Random, language: str, n_words: int) -> str:
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    languages = ["aa"] * 200 + ["bb"] * 20 + ["cc"] * 5
    rows = [
        (generate_language_text(rng, language, 30), language) for language in languages
    ]
    rows += [(None, "aa"), ("1234", "dd"), ("unlabelled words", None), rows[0], rows[0]]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_languages(labelled, max_rows=60)


@pytest.mark.parametrize("n_languages", [2, 3, 4, 6, 7, 32, 33])
def test_codewords_differ_in_over_half_their_bits_and_no_bit_is_constant(n_languages):
    codewords = build_codewords(n_languages)
    assert (
        min(np.sum(left != right) for left, right in combinations(codewords, 2))
        > codewords.shape[1] / 2
    )
    assert np.all(np.abs(codewords.sum(axis=0)) < n_languages)


def test_decode_corrects_single_bit_error_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    margins = 3.0 * codewords[[2]]
    margins[0, 0] *= -1
    assert (
        LanguageModel(tuple("abcd"), None, np.ones(codewords.shape))
        .decode(margins)
        .argmax()
        == 2
    )

    tied_margins = np.where(codewords[0] == codewords[1], 3.0 * codewords[0], 0)
    differing_bits = np.flatnonzero(tied_margins == 0)
    tied_margins[differing_bits] = codewords[0, differing_bits] * [1, 1, -1, -1]
    accuracy = np.ones(codewords.shape)
    accuracy[1, differing_bits[:2]] = 0.5
    assert (
        LanguageModel(tuple("abcd"), None, accuracy).decode(tied_margins[None]).argmax()
        == 1
    )


def test_identifies_all_languages_despite_class_imbalance(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 20
    texts = [generate_language_text(rng, language, 6).upper() for language in languages]
    rows = identify_languages(create_documents_df(spark, texts), model).collect()
    assert model.languages == tuple(SYLLABLES)
    assert [row.lang_pred for row in rows if not row.is_ambiguous] == languages


def test_model_is_independent_of_partitioning(labelled, model):
    refitted_model = fit_languages(
        add_conflicting_columns(labelled).repartition(5), max_rows=60
    )
    np.testing.assert_array_equal(refitted_model.weights, model.weights)


def test_edge_cases_are_undetermined_or_ambiguous_and_long_texts_are_not_truncated(
    spark, model
):
    rng = random.Random(3)
    long_text = f"{generate_language_text(rng, 'aa', 20_000)} {generate_language_text(rng, 'bb', 120_000)}"
    docs = add_conflicting_columns(
        create_documents_df(
            spark, [None, "", "12 — !!", "q", long_text], [None, 1, 1, 2, 3]
        )
    )
    rows = identify_languages(docs, model).collect()
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert [row.is_ambiguous for row in rows] == [True, True, True, True, False]
    assert rows[3].lang_pred in SYLLABLES and rows[4].lang_pred == "bb"
    assert_conflicting_columns_preserved(rows, replaced=("SCORE",))
    assert identify_languages(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("known", "verdict"), [("zz", ("und", 0, True)), ("bb", ("bb", 1, False))]
)
def test_model_with_zero_or_one_language_returns_prediction(
    spark, labelled, known, verdict
):
    model = fit_languages(labelled.filter(labelled.lang == known))
    assert (
        identify_languages(create_documents_df(spark, ["kaki"]), model).first()[2:]
        == verdict
    )


def test_held_out_documents_are_identified(spark, data_dir):
    labels = read_column_by_id(spark, data_dir, "lang")
    rows = queries.predicted_languages(spark, data_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def reference_language_prediction(model: LanguageModel, text: str) -> tuple[str, float]:
    """Compute a three-language model's prediction and score from its weights and hard-coded codewords."""
    words = re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    data = b"   " + b" ".join(words) + b" "
    ngrams = [
        data[end - size : end] for end in range(4, len(data) + 1) for size in (2, 3, 4)
    ]
    features = [
        int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 // 2**15
        for ngram in ngrams
    ]
    scale = min(48 / (len(data) - 3), 1)
    margins = [
        scale * sum(float(bit_weights[feature]) for feature in features)
        for bit_weights in model.weights
    ]
    odds = []
    for codeword, accuracy in zip(
        [(-1, -1, -1), (1, -1, 1), (-1, 1, 1)], model.accuracy, strict=True
    ):
        losses = [
            math.log1p(math.exp(-bit * margin))
            for bit, margin in zip(codeword, margins, strict=True)
        ]
        odds.append(math.exp(-3 * float(accuracy @ losses) / sum(accuracy)))
    return model.languages[odds.index(max(odds))], max(odds) / sum(odds)


def test_predictions_match_reference(spark, labelled):
    rng = random.Random(5)
    fitted_model = fit_languages(labelled)
    syllables = " ".join(SYLLABLES.values()).split()
    texts = [
        ", ".join(rng.choices(syllables, k=rng.randint(1, 40))).title()
        for _ in range(200)
    ]
    rows = identify_languages(create_documents_df(spark, texts), fitted_model).collect()
    languages, scores = zip(
        *(reference_language_prediction(fitted_model, text) for text in texts),
        strict=True,
    )
    assert (
        tuple(row.lang_pred for row in rows) == languages and len(set(languages)) == 3
    )
    assert [row.score for row in rows] == pytest.approx(scores, abs=1e-4) and min(
        scores
    ) < 0.6


def test_tie_resolves_to_first_language_and_is_ambiguous(spark):
    zero_weight_model = LanguageModel(
        ("aa", "bb"), np.zeros((1, 1 << 17)), np.ones((2, 1))
    )
    assert identify_languages(
        create_documents_df(spark, ["x"]), zero_weight_model
    ).first()[2:] == ("aa", 0.5, True)
