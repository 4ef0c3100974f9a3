from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from deskledger.llm import line_chunks as module
from deskledger.llm import queries
from deskledger.llm.line_chunks import line_chunks, remove_repeated_chunks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)


def generate_lines(rng: random.Random, count: int) -> list[str]:
    return [generate_text(rng, 6) for _ in range(count)]


def collect_cleaned_texts(docs, **options) -> list:
    return [
        row.text
        for row in remove_repeated_chunks(docs, **options).orderBy("doc_id").collect()
    ]


def test_chunks_cover_text_and_are_shift_resistant(spark):
    rng = random.Random(1)
    passage = generate_lines(rng, 200)
    texts = [
        "\n".join(passage),
        "\n".join(generate_lines(rng, 7) + passage),
        "one line",
        "a\n\n \nb\n",
    ]
    rows = (
        create_documents_df(spark, texts)
        .select(line_chunks(F.col("text"), passage_words=None))
        .collect()
    )
    (base_chunks,), (shifted_chunks,), (single_line_chunks,), (blank_line_chunks,) = (
        rows
    )
    assert [
        line for chunk in base_chunks for line in range(chunk.first, chunk.last + 1)
    ] == list(range(200))
    assert (
        all(chunk.last > chunk.first for chunk in base_chunks) and len(base_chunks) > 50
    )
    assert {chunk.fingerprint for chunk in base_chunks[2:]} <= {
        chunk.fingerprint for chunk in shifted_chunks
    }
    assert single_line_chunks == [] and [chunk[:2] for chunk in blank_line_chunks] == [
        (0, 3)
    ]


def test_keeps_first_occurrence_and_single_short_lines(spark):
    rng = random.Random(2)
    passage = "\n".join(generate_lines(rng, 12))
    paragraph = generate_text(rng, 51)
    fifty_word_line = generate_text(rng, 50)
    texts = [
        passage,
        passage,
        f"{paragraph}\nMenu\n{fifty_word_line}",
        f"{fifty_word_line}\nx\n{paragraph}\ny\nMenu",
    ]
    docs = create_documents_df(spark, texts, [9, 4, 10, 11])
    assert collect_cleaned_texts(docs) == [
        passage,
        "",
        texts[2],
        f"{fifty_word_line}\nx\ny\nMenu",
    ]
    assert collect_cleaned_texts(docs, passage_words=None) == [passage, "", *texts[2:]]


def test_removes_duplicate_passages_over_fifty_words_regardless_of_wrapping(spark):
    rng = random.Random(3)
    wrappings = [[51], [26, 25], [2, 60, 3], [30, 30, 10], [13] * 4, [1] * 51, [4] * 90]
    wrappings += [[rng.randint(9, 40) for _ in range(6)] for _ in range(20)]
    texts, expected = [], []
    for wrapping in wrappings:
        passage = rng.choice(["\n", "\n\n"]).join(
            generate_text(rng, n_words) for n_words in wrapping
        )
        for copy_index in range(3):
            before = generate_lines(rng, rng.randrange(4))
            after = generate_lines(rng, rng.randrange(4))
            texts.append("\n".join([*before, passage, *after]))
            expected.append("\n".join(before + after) if copy_index else texts[-1])
    assert collect_cleaned_texts(create_documents_df(spark, texts)) == expected


def test_fingerprint_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(module, "_fingerprint", lambda passage: F.lit(1))
    assert collect_cleaned_texts(
        create_documents_df(spark, ["a\nb", "a\nc", "a\nb"])
    ) == ["a\nb", "a\nc", ""]


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark):
    long_text = "\n".join(f"line {i}" for i in range(60_000))
    texts = [*EDGE_CASE_TEXTS, "a\nb", "a\nb", "a\nb", long_text, long_text]
    docs = add_conflicting_columns(
        create_documents_df(
            spark, texts, [0] * len(EDGE_CASE_TEXTS) + [None, 5, 5, 6, 7]
        )
    )
    rows = remove_repeated_chunks(docs).collect()
    expected = [(0, text) for text in EDGE_CASE_TEXTS]
    expected += [(None, ""), (5, "a\nb"), (5, "a\nb"), (6, long_text), (7, "")]
    assert sorted((row[:2] for row in rows), key=repr) == sorted(expected, key=repr)
    assert_conflicting_columns_preserved(rows)
    assert remove_repeated_chunks(docs.limit(0)).collect() == []


def test_report_matches_single_pass_deduplication(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents").orderBy("doc_id")
    seen, expected, all_lines = set(), [], set()
    for doc_id, text, chunks in docs.select(
        "doc_id", "text", line_chunks(F.col("text"))
    ).collect():
        lines, removed_indices = text.split("\n"), set()
        all_lines.update(lines)
        for first, last, _ in sorted(chunks):
            if tuple(lines[first : last + 1]) in seen:
                removed_indices.update(range(first, last + 1))
            seen.add(tuple(lines[first : last + 1]))
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        expected.append(
            (doc_id, cleaned_text, len(removed_indices), len(text) - len(cleaned_text))
        )
    rows = sorted(queries.deduplicated_lines(spark, data_dir).collect())
    assert rows == expected and any(row.n_removed_lines for row in rows)
    assert all_lines <= {line for row in rows for line in row.text.split("\n")}


def reference_chunk_spans(
    lines: list[str], passage_words: int | None
) -> set[tuple[int, int]]:
    nonblank_indices = [
        line_index for line_index, line in enumerate(lines) if line.strip()
    ]
    hashes = [0] + [
        xxh64_intdigest(lines[line_index].encode(), 42)
        for line_index in nonblank_indices
    ]
    # Flip the sign bit to match Spark, which compares hashes as signed integers.
    rolling_hashes = [
        (hashes[i + 1] ^ hashes[i] << 1 ^ 2**63) % 2**64
        for i in range(len(nonblank_indices))
    ]
    spans, start = set(), 0
    for i in range(1, len(nonblank_indices)):
        is_local_min = i < len(nonblank_indices) - 2 and rolling_hashes[i] < min(
            rolling_hashes[i - 1], rolling_hashes[i + 1]
        )
        if is_local_min or i == len(nonblank_indices) - 1:
            spans.add((nonblank_indices[start], nonblank_indices[i]))
            start = i + 1
    for i in range(len(nonblank_indices) if passage_words else 0):
        for scan_indices in (nonblank_indices[i:], nonblank_indices[i::-1]):
            n_words = 0
            for line_index in scan_indices:
                if (
                    n_words := n_words + len(lines[line_index].split())
                ) > passage_words:
                    spans.add(
                        (
                            min(nonblank_indices[i], line_index),
                            max(nonblank_indices[i], line_index),
                        )
                    )
                    break
    return spans


@pytest.mark.parametrize("passage_words", [None, 20])
def test_chunk_removal_matches_single_pass_reference(spark, passage_words):
    rng = random.Random(12)
    line_pool = [*generate_lines(rng, 30), "", " ", *generate_lines(rng, 30)]
    texts = []
    for _ in range(120):
        starts = rng.sample(range(len(line_pool)), 3)
        parts = (
            line_pool[start : start + rng.randrange(12)]
            + generate_lines(rng, rng.randrange(3))
            for start in starts
        )
        texts.append("\n".join(line for part in parts for line in part))
    seen, expected = set(), []
    for lines in (text.split("\n") for text in texts):
        removed_indices = set()
        for first, last in sorted(reference_chunk_spans(lines, passage_words)):
            if (chunk := tuple(lines[first : last + 1])) in seen:
                removed_indices.update(range(first, last + 1))
            seen.add(chunk)
        expected.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    assert (
        collect_cleaned_texts(
            create_documents_df(spark, texts), passage_words=passage_words
        )
        == expected
        != texts
    )
