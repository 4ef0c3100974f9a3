from __future__ import annotations

import hashlib
import random

from deskledger.llm import queries
from deskledger.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)


def create_benchmark_df(spark, items: list[tuple]):
    ids = [item[0] for item in items]
    texts = [item[1] for item in items]
    return create_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def test_ngram_overlap_matches_brute_force(spark):
    rng = random.Random(4)
    question = generate_text(rng, 40)
    single_ngram = generate_text(rng, 13)
    items = [
        (1, question),
        (1, question),
        (2, single_ngram),
        (3, "One"),
        (4, "naïve İstanbul"),
    ]
    items += [
        (5, "ha " * 20),
        (6, None),
        (7, "?!"),
        (None, "no name here"),
        (10, question[20:]),
    ]
    items += [
        (20 + n_words, generate_text(rng, n_words, vocabulary=2))
        for n_words in range(4, 16)
    ]
    texts = [
        question.upper().replace(" ", ", "),
        single_ngram.rpartition(" ")[0],
        "No name here.",
    ]
    texts += [
        f"{generate_text(rng, prefix_length)} {single_ngram}"
        for prefix_length in (247, 248, 300_000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "one",
        *(generate_text(rng, 60, vocabulary=2) for _ in range(30)),
    ]
    ids = [None if i % 5 == 0 else i % 7 for i in range(len(texts))]
    docs_df = add_conflicting_columns(create_documents_df(spark, texts * 2, ids * 2))
    result = find_contamination(
        docs_df, add_conflicting_columns(create_benchmark_df(spark, items))
    )

    reference_stats = [brute_force.compute_contamination(text, items) for text in texts]
    expected = [
        (doc_id, *stats) for doc_id, stats in zip(ids, reference_stats, strict=True)
    ]
    assert [stats[-1] for stats in reference_stats[:6]] == [
        True,
        False,
        True,
        True,
        False,
        False,
    ]
    assert sorted(map(tuple, result.report().collect()), key=repr) == sorted(
        expected * 2, key=repr
    )
    clean_rows = result.clean_documents().collect()
    expected_clean_texts = [
        text
        for text, stats in zip(texts, reference_stats, strict=True)
        if not stats[-1]
    ]
    assert sorted((row.text for row in clean_rows), key=repr) == sorted(
        expected_clean_texts * 2, key=repr
    )
    assert_conflicting_columns_preserved(clean_rows)


def test_item_containment_matches_brute_force_sliding_window(spark):
    rng = random.Random(5)
    items = [(i, generate_text(rng, 20 + 5 * i, vocabulary=30)) for i in range(4)]
    texts = [
        f"{generate_text(rng, rng.randrange(3) * 9)} {apply_random_edits(rng, text, n_edits)} {generate_text(rng, n_edits % 2 * 9)}"
        for _, text in items
        for n_edits in range(12)
    ]
    expected = []
    for doc_id, words in enumerate(map(str.split, texts)):
        for item_id, text in items:
            item_length = len(text.split())
            item_trigrams = set(brute_force.get_ngrams(text.split(), 3))
            for start, window in enumerate(brute_force.get_ngrams(words, item_length)):
                containment = len(
                    item_trigrams.intersection(brute_force.get_ngrams(window, 3))
                ) / len(item_trigrams)
                if containment >= 0.7:
                    expected.append((doc_id, item_id, start, len(window), containment))
    result = find_contamination(
        create_documents_df(spark, texts), create_benchmark_df(spark, items), None, 0.7
    )
    assert sorted(result.matches().collect()) == sorted(expected)
    assert 0 < len({match[0] for match in expected}) < len(texts)


def test_shared_instruction_is_verified_once_per_document(spark):
    rng = random.Random(6)
    instruction = generate_text(rng, 15)
    items = [(i, f"{instruction} question{i}") for i in range(200)]
    texts = [f"{generate_text(rng, 20)} {instruction}" for _ in range(50)]
    result = find_contamination(
        create_documents_df(spark, texts), create_benchmark_df(spark, items * 2)
    )
    assert result._found.count() == 3 * len(texts)
    expected = [(doc_id, 35, 15, list(range(200)), True) for doc_id in range(50)]
    assert sorted(result.report().collect()) == expected


def test_handles_empty_benchmark_or_corpus(spark):
    empty_benchmark_result = find_contamination(
        create_documents_df(spark, ["a b"]), create_benchmark_df(spark, [])
    )
    assert empty_benchmark_result.report().collect() == [(0, 2, 0, [], False)]
    empty_corpus_result = find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b")])
    )
    assert empty_corpus_result.report().collect() == []


def test_contamination_report_matches_brute_force(spark, data_dir):
    items = (
        queries.read_table(spark, data_dir, "benchmark")
        .select("item_id", "text")
        .collect()
    )
    expected = []
    for row in queries.read_table(spark, data_dir, "documents").collect():
        n_words, n_matched_words, matched_ids, is_contaminated = (
            brute_force.compute_contamination(row.text, items)
        )
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                row.doc_id,
                n_words,
                n_matched_words,
                len(matched_ids),
                digest,
                is_contaminated,
            )
        )
    assert sorted(queries.contamination_report(spark, data_dir).collect()) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)


def test_items_with_shared_instruction_are_reported_once_per_document(spark):
    rng = random.Random(9)
    instruction = generate_text(rng, 40)
    items = [(i, f"{instruction} item{i} {generate_text(rng, 14)}") for i in range(60)]
    texts = [
        f"{instruction} and {instruction} or {instruction} doc{doc_id}"
        for doc_id in range(50)
    ]
    result = find_contamination(
        create_documents_df(spark, texts), create_benchmark_df(spark, items)
    )
    assert result._named_items().count() == 60 * 50
    assert {tuple(row.item_ids) for row in result.report().collect()} == {
        tuple(range(60))
    }
