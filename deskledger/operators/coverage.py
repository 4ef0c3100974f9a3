"""Compute span overlap counts and unions with a sweep line, without exploding spans into points.

Each span has two boundaries: +1 at its first point and -1 after its last. Boundaries at the same
point are summed map-side, however many spans a key has. The running sum is computed within chunks
and offset using one summary row per earlier chunk, so no task sorts all boundaries for a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskledger.runtime import materialize

# Chunks of 1,024 points suit dates. For microseconds, 32 bits give chunks of about an hour.
DATE_CHUNK_BITS = 10


def _span_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    span: tuple[Column, Column],
    end_padding: int = 0,
) -> DataFrame:
    """Return the net depth ``_change`` at each ``_point``, extending spans by ``end_padding``."""
    start, end = (bound.cast("long") for bound in span)
    boundaries = F.stack(F.lit(2), start, F.lit(1), end + end_padding + 1, F.lit(-1))
    return (
        df.filter(start <= end)
        .dropna(subset=list(keys))
        .select(*keys, boundaries.alias("_point", "_change"))
        .groupBy(*keys, "_point")
        .agg(F.sum("_change").alias("_change"))
        .filter("_change != 0")
    )


def _compute_running_depth(
    boundaries: DataFrame, keys: Sequence[str], chunk_bits: int
) -> DataFrame:
    """Add the ``depth`` after each boundary and the ``last`` point before the key's next one."""
    boundaries = materialize(
        boundaries.withColumn("_chunk", F.shiftright("_point", chunk_bits))
    )
    key_window = Window.partitionBy(*keys).orderBy("_chunk")
    chunk_summaries = (
        boundaries.groupBy(*keys, "_chunk")
        .agg(F.sum("_change").alias("_net"), F.min("_point").alias("_opening"))
        .withColumn("_carried", F.sum("_net").over(key_window) - F.col("_net"))
        .withColumn("_next_opening", F.lead("_opening").over(key_window))
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy("_point")
    return boundaries.join(chunk_summaries.hint("merge"), [*keys, "_chunk"]).select(
        *keys,
        "_point",
        "_change",
        (F.coalesce(F.lead("_point").over(chunk_window), "_next_opening") - 1).alias(
            "last"
        ),
        (F.col("_carried") + F.sum("_change").over(chunk_window)).alias("depth"),
    )


def span_depths(
    df: DataFrame,
    keys: Sequence[str],
    span: tuple[Column, Column],
    chunk_bits: int = DATE_CHUNK_BITS,
) -> DataFrame:
    """Return each key's maximal intervals (``first`` to ``last``) of constant overlap ``depth``.

    A span is a pair of inclusive integer bounds, as in ``overlap_join``. Rows with a null key, a
    null bound or reversed bounds are ignored, and duplicates are counted separately. Uncovered
    points are omitted. ``chunk_bits`` sets the chunk size and does not affect the result.
    """
    depths = _compute_running_depth(
        _span_boundaries(df, keys, span), keys, chunk_bits
    ).filter("depth > 0")
    return depths.select(*keys, F.col("_point").alias("first"), "last", "depth")


def merge_spans(
    df: DataFrame,
    keys: Sequence[str],
    span: tuple[Column, Column],
    max_gap: int = 0,
    chunk_bits: int = DATE_CHUNK_BITS,
) -> DataFrame:
    """Merge overlapping or adjacent spans per key, returning their ``first`` and ``last`` points.

    Spans separated by at most ``max_gap`` uncovered points are also merged. Input spans are
    interpreted as in :func:`span_depths`.
    """
    if max_gap < 0:
        raise ValueError(f"max_gap must not be negative, not {max_gap}")
    depths = _compute_running_depth(
        _span_boundaries(df, keys, span, max_gap), keys, chunk_bits
    )
    outer_boundaries = depths.filter("depth in (0, _change)").drop("last", "depth")
    merged = _compute_running_depth(outer_boundaries, keys, chunk_bits).filter(
        "_change > 0"
    )
    return merged.selectExpr(*keys, "_point as first", f"last - {max_gap} as last")
