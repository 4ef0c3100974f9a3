from __future__ import annotations

import random

import pytest

from deskledger.llm import queries
from deskledger.llm.licenses import Notice, scan_licenses
from tests.llm.brute_force import edit_distance, split_normalized_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    read_column_by_id,
    create_documents_df,
    add_conflicting_columns,
)


def test_span_offsets_refer_to_original_text(spark):
    # The misspelled notice is synthetic test data.
    text = "Ünïcode \U0001f600 first. See the GNU  Genera1\nPublic-Licence, or CC BY-NC 4.0."
    (row,) = scan_licenses(create_documents_df(spark, [text])).collect()
    assert [
        (notice.word, text[notice.start : notice.end], notice.label, notice.edits)
        for notice in row.notices
    ] == [
        (5, "GNU  Genera1\nPublic-Licence", "gpl", 2),
        (10, "CC BY", "cc-by", 0),
        (10, "CC BY-NC", "cc-by-nc", 0),
    ]
    assert (row.licenses, row.score, row.n_words) == (
        ["cc-by", "cc-by-nc", "gpl"],
        1.0,
        15,
    )


def test_matches_respect_word_boundaries_and_can_be_adjacent(spark):
    texts = ["submit license", "mit licensed", "acc by", "cc by cc by cc by"]
    rows = scan_licenses(create_documents_df(spark, texts)).collect()
    assert [[notice.word for notice in row.notices] for row in rows] == [
        [],
        [],
        [],
        [0, 2, 4],
    ]


def test_seed_filter_keeps_all_matches_within_max_edit_distance(spark):
    rng = random.Random(3)
    phrase = "gnu general public license"
    texts = []
    for _ in range(600):
        chars = list(phrase)
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(
                ["", " ", "e", "g", "n", "é"]
            )
        texts.append(f"under the {''.join(chars)} version two")
    rows = scan_licenses(
        create_documents_df(spark, texts), [Notice("gpl", phrase, 3)]
    ).collect()
    for text, row in zip(texts, rows, strict=True):
        words = split_normalized_words(text)
        spans = (
            words[start:end]
            for start in range(len(words))
            for end in range(start + 1, len(words) + 1)
        )
        min_distance = min(edit_distance(" ".join(span), phrase) for span in spans)
        assert [notice.edits for notice in row.notices] == (
            [min_distance] if min_distance <= 3 else []
        ), text


def test_edge_cases_have_no_notices_and_long_texts_are_not_truncated(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 400_000 + "MIT License", "cc by " * 20_000]
    docs = add_conflicting_columns(
        create_documents_df(spark, texts, [None] * 6 + [1] * 6)
    )
    *edge_case_rows, long_row, dense_row = rows = scan_licenses(docs).collect()
    assert [(row.notices, row.licenses, row.score) for row in edge_case_rows] == [
        ([], [], 0)
    ] * len(edge_case_rows)
    assert [row.n_words for row in rows] == [
        len(split_normalized_words(text)) for text in texts
    ]
    assert [notice.word for notice in long_row.notices] == [400_000] and len(
        dense_row.notices
    ) == 20_000
    assert_conflicting_columns_preserved(rows, replaced=("SCORE",))
    assert scan_licenses(docs.limit(0)).collect() == []


def test_rejects_notice_allowing_too_many_edits(spark):
    with pytest.raises(ValueError, match="fewer edits"):
        scan_licenses(create_documents_df(spark, ["x"]), [Notice("mit", "mit", 3)])


def test_report_finds_all_exact_matches(spark, data_dir):
    labels = dict(
        zip(queries.BASE_PHRASES, ("gpl", "apache", "cc-by", "mit"), strict=True)
    )
    texts = read_column_by_id(spark, data_dir, "text")
    rows = queries.license_findings(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        words = split_normalized_words(texts[row.doc_id])
        labels_by_position = {
            pos: label
            for phrase, label in labels.items()
            for pos, word in enumerate(words)
            if phrase.startswith(word)
            and words[pos : pos + len(phrase.split())] == phrase.split()
        }
        assert (row.n_words, row.n_base) == (len(words), len(labels_by_position))
        assert row.first_word == min(labels_by_position, default=None)
        assert row.last_word == max(labels_by_position, default=None)
        assert row.base_labels == ",".join(sorted(set(labels_by_position.values())))
        assert set(labels_by_position.values()) <= set(row.labels.split(","))
