"""Collocation mining: find frequent phrases whose parts co-occur far more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskledger.llm.phrases import frequent_phrases
from deskledger.operators.joins import lookup

SCORE_SCALE = 1000


def _drop_fragments(phrases: DataFrame, fragment_percent: int) -> DataFrame:
    """Drop phrases with at least ``fragment_percent`` of their occurrences in one longer phrase.

    A phrase is at least as frequent as any phrase containing it, so only one-word extensions need
    to be checked.
    """
    subphrases_sql = "substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)"
    extension_counts = (
        phrases.filter("n_words > 2")
        .selectExpr("lang", f"explode(array({subphrases_sql})) as phrase", "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("inside"))
    )
    is_standalone = f"inside is null or 100 * inside < {fragment_percent} * count"
    return (
        phrases.join(extension_counts, ["lang", "phrase"], "left")
        .filter(is_standalone)
        .drop("inside")
    )


def _score_weakest_splits(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each binary split of a phrase and keep the lowest, breaking ties by earliest split."""
    splits = phrases.withColumn("cut", F.expr("explode(sequence(1, n_words - 1))"))
    for side, word_count_sql in (("left", "cut"), ("right", "cut - n_words")):
        part_counts = counts.selectExpr(
            "lang", "phrase as part", f"count as {side}_count"
        )
        splits = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {word_count_sql})")
        )
        splits = lookup(splits, part_counts, ["lang", "part"])
    numerator = f"cast(count as decimal(38, 0)) * lang_words * {SCORE_SCALE}"
    score = (
        f"({numerator}) div (cast(left_count as decimal(38, 0)) * right_count) as score"
    )
    weakest_split = F.expr(
        f"min(struct({score}, cut, left_count, right_count)) as weakest"
    )
    return (
        splits.groupBy(phrases.columns)
        .agg(weakest_split)
        .select(*phrases.columns, "weakest.*")
    )


def score_phrases(counts: DataFrame, fragment_percent: int = 100) -> DataFrame:
    """Score the multi-word phrases in the output of ``frequent_phrases``.

    Each binary split scores ``1000 * count * lang_words / (left_count * right_count)``, rounded
    down using 38-digit integer arithmetic, where ``left_count`` and ``right_count`` are the
    frequencies of its parts. A phrase's ``score`` is the minimum, and ``cut`` is the position of
    that split. A phrase is dropped if a single longer phrase accounts for at least
    ``fragment_percent`` of its occurrences, even if the longer phrase is also dropped.
    """
    phrases = counts.withColumn("n_words", F.size(F.split("phrase", " "))).filter(
        "n_words > 1"
    )
    return _score_weakest_splits(_drop_fragments(phrases, fragment_percent), counts)


def select_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` phrases per language, with a 1-based ``rank``.

    Phrases are ordered by descending score and count, then by UTF-8 bytes. They are first ranked
    within hash buckets to avoid skew, so no single task sorts all of a dominant language.
    """
    order = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    num_buckets = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for partition_cols in (
        ["lang", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))],
        ["lang"],
    ):
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        scored = scored.withColumn("rank", rank.cast("long")).filter(
            F.col("rank") <= top
        )
    return scored


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    fragment_percent: int = 100,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` collocations per language from documents with ``lang`` and ``text``.

    See ``frequent_phrases`` for the definition of a phrase and the handling of nulls, long texts
    and duplicate rows. See :func:`score_phrases` and :func:`select_top_phrases` for output columns
    and tie-breaking. Languages with no frequent phrases are omitted.
    """
    counts = frequent_phrases(docs, min_count, max_words)
    return select_top_phrases(score_phrases(counts, fragment_percent), top)
