from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from deskledger.llm import key_filter, phrases, queries
from deskledger.llm.collocations import mine_collocations, score_phrases
from deskledger.llm.duckdb_sql import load_sql
from deskledger.llm.frames import stage_to_storage
from deskledger.llm.phrases import frequent_phrases
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

COLUMNS = [
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "lang_words",
    "score",
]


def count_phrases(rows: list[tuple]) -> dict[str, Counter]:
    counts = {}
    for lang, text in rows:
        lang_counts = counts.setdefault("und" if lang is None else lang, Counter())
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = re.findall(r"[^\x20\x09]+", segment)
            for n in range(1, 6):
                lang_counts.update(
                    tuple(words[i : i + n]) for i in range(len(words) - n + 1)
                )
    return counts


def reference_collocations(
    rows: list[tuple], min_count: int, fragment_percent: int, top_k: int
) -> list[tuple]:
    result = []
    for lang, counts in count_phrases(rows).items():
        n_words = sum(count for words, count in counts.items() if len(words) == 1)
        frequent = {
            words: phrase_count
            for words, phrase_count in counts.items()
            if phrase_count >= min_count and len(words) > 1
        }
        fragments = {
            phrase[start:end]
            for phrase, phrase_count in frequent.items()
            for start in range(len(phrase))
            for end in range(start + 2, len(phrase) + 1)
            if end - start < len(phrase)
            and 100 * phrase_count >= fragment_percent * counts[phrase[start:end]]
        }
        scored = []
        for words in frequent.keys() - fragments:
            split_counts = [
                (counts[words[:split]], counts[words[split:]])
                for split in range(1, len(words))
            ]
            scores = [
                1000 * counts[words] * n_words // (left * right)
                for left, right in split_counts
            ]
            min_score_counts = split_counts[scores.index(min(scores))]
            scored.append(
                (
                    " ".join(words),
                    counts[words],
                    *min_score_counts,
                    n_words,
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return sorted(result)


def generate_mixed_corpus() -> list[tuple]:
    """Generate a small-vocabulary corpus with language skew and phrases clustered in a few shards."""
    rng = random.Random(2)
    words = [
        "The",
        "of",
        "a",
        "É",
        "é",
        "\U0001f600",
        "￮",
        "x\x00y",
        "non\xa0stop",
        "it's",
    ]
    separators = [" "] * 14 + ["\t", "  ", ". ", ",", "\r\n", "?!", "\x0b"]
    rows = []
    for i in range(400):
        text = "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(80))
        )
        boilerplate = f" part {i // 9} of the long tale of {i // 27}"
        rows.append(
            (rng.choice(["aa", "aa", "aa", "bb", "und", None]), text + boilerplate)
        )
    return rows + [(lang, text) for lang in ("aa", "", "") for text in EDGE_CASE_TEXTS]


def create_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.mark.parametrize(
    ("shard_bytes", "least", "percent", "top"),
    [(1 << 20, 30, 100, 2000), (3000, 5, 100, 150), (1 << 20, 4, 60, 2000)],
)
def test_collocations_match_brute_force(
    spark, monkeypatch, shard_bytes, least, percent, top
):
    monkeypatch.setattr("deskledger.llm.batches.SLICE_BYTES", 1000)
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(phrases, "TEXT_BYTES_PER_BUCKET", 4000)
    rows = generate_mixed_corpus()
    docs_df = add_conflicting_columns(create_corpus_df(spark, rows)).selectExpr(
        "*", "0 as phrase", "0 as lang_bytes"
    )
    result_df = mine_collocations(docs_df, least, fragment_percent=percent, top=top)
    assert sorted(result_df.select(COLUMNS).collect()) == reference_collocations(
        rows, least, percent, top
    )


def test_saturated_bloom_filter_does_not_change_counts(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(key_filter, "MAX_CELLS", 1)
    rows = generate_mixed_corpus()
    actual = (
        frequent_phrases(create_corpus_df(spark, rows), 6)
        .select("lang", "phrase", "count")
        .collect()
    )
    assert sorted(actual) == sorted(
        (lang, " ".join(words), count)
        for lang, counts in count_phrases(rows).items()
        for words, count in counts.items()
        if count >= 6
    )


def test_shard_reports_only_phrases_meeting_local_support_threshold(spark, monkeypatch):
    report_totals = []
    original_candidates = phrases._candidates

    def spy_candidates(reports, min_count):
        reports = stage_to_storage(reports, "reports")
        report_totals.extend(
            reports.selectExpr("sum(size(prints))", "sum(hidden)").first()
        )
        return original_candidates(reports, min_count)

    monkeypatch.setattr(phrases, "_candidates", spy_candidates)
    # Four equal shards with a local threshold of 3. "a b" just meets it in each, "c d" only in the first.
    texts = ["a b." * 3 + "c d." * 6] + [
        "a b." * 3 + "c d." * 2 + "e f." * 2 + "." * 8
    ] * 3
    rdd = spark.sparkContext.parallelize([("aa", text) for text in texts], 4)
    actual = frequent_phrases(create_corpus_df(spark, rdd), 12).collect()
    assert sorted(row.phrase for row in actual) == ["a", "a b", "b", "c", "c d", "d"]
    assert report_totals == [4 * 3 + 3, 4 * 2]


def test_text_larger_than_shard_is_fully_counted_including_overlaps(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 1000)
    text = f"{generate_text(random.Random(1), 200_000, vocabulary=10**6)} {'ha ' * 104}"
    actual = (
        mine_collocations(create_corpus_df(spark, [(None, text)]))
        .select(COLUMNS)
        .collect()
    )
    assert len(actual) == 4 and sorted(actual) == reference_collocations(
        [(None, text)], 100, 100, 2000
    )


def test_long_texts_are_split_into_small_shards_without_losing_phrases(
    spark, monkeypatch
):
    monkeypatch.setattr("deskledger.llm.batches.SLICE_BYTES", 300)
    monkeypatch.setattr(phrases, "STRETCH_BYTES", 300)
    monkeypatch.setattr(phrases, "SHARD_BYTES", 4000)
    long_text = " ".join(text for _, text in generate_mixed_corpus()[:400])
    rows = [
        ("aa", long_text),
        ("bb", "a short one"),
        ("bb", f"{long_text}."),
        ("aa", "the end"),
    ]
    assert sorted(
        mine_collocations(create_corpus_df(spark, rows), 20).select(COLUMNS).collect()
    ) == (reference_collocations(rows, 20, 100, 2000))
    batch = pa.record_batch(
        [*zip(*rows, strict=True), [1] * 4], ["lang", "text", "lang_bytes"]
    )
    shard_sizes = [shard.bytes for shard in phrases._iter_shards([batch])]
    assert (
        sum(shard_sizes) == sum(len(text.encode()) for _, text in rows)
        and max(shard_sizes) < 5000
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    n_words = 9 * 10**15 + 1
    phrase_count = 10**15 - 1
    left_count = 3 * 10**15
    right_count = 3 * 10**15 - 3
    rows = [
        ("aa", "x y", phrase_count, n_words),
        ("aa", "x", left_count, n_words),
        ("aa", "y", right_count, n_words),
    ]
    rows += [("bb", phrase, count, n_words - 2) for _, phrase, count, _ in rows]
    counts_df = spark.createDataFrame(
        rows, "lang string, phrase string, count long, lang_words long"
    )
    assert dict(score_phrases(counts_df).select("lang", "score").collect()) == {
        "aa": 1000,
        "bb": 999,
    }


@pytest.mark.parametrize("rows", [[], [(None, None), ("aa", ""), ("aa", " . ")]])
def test_corpus_without_words_has_no_collocations(spark, rows):
    assert mine_collocations(create_corpus_df(spark, rows), min_count=1).collect() == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).selectExpr("id", "xxhash64(id) as key")
    bloom_filter = key_filter.broadcast_bloom_filter(
        keys_df.filter("id < 50000"), "key"
    ).value
    is_candidate = key_filter.might_contain(
        bloom_filter, np.array(keys_df.toArrow()["key"])
    )
    assert is_candidate[:50_000].all() and is_candidate[50_000:].mean() < 0.01


def test_collocations_report_matches_duckdb(spark, data_dir, duck):
    result_df = queries.phrase_collocations(spark, data_dir)
    assert not result_df.isEmpty()
    assert_same_rows(result_df, duck.sql(load_sql("phrase_collocations")))


@pytest.mark.parametrize(("tally_bytes", "rows"), [(1 << 20, 3), (500, 3), (1, 120)])
def test_partial_aggregation_emits_each_phrase_once_unless_buffer_is_full(
    monkeypatch, tally_bytes, rows
):
    monkeypatch.setattr(phrases, "TALLY_BYTES", tally_bytes)
    shard = {
        "lang": ["en", "en", "de"],
        "phrase": ["a", "a b", "a"],
        "count": [3, 2, 1],
    }
    emitted_rows = pa.Table.from_batches(
        phrases._aggregate_counts([pa.record_batch(shard)] * 40)
    ).to_pylist()
    totals = sum(
        (Counter({(row["lang"], row["phrase"]): row["count"]}) for row in emitted_rows),
        Counter(),
    )
    assert totals == {("en", "a"): 120, ("en", "a b"): 80, ("de", "a"): 40}
    assert len(emitted_rows) == rows
