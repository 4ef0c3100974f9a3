"""As-of join: match each row to the latest row of another table at or before its timestamp.

The standard approach sorts all rows for a key in one task, which cannot handle the skew from a
shared badge. Instead, both tables are first reduced map-side to their distinct timestamps. These
are sorted and forward-filled within time chunks, each with one row carried over from earlier
chunks, and the matches are then joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskledger.operators.joins import lookup
from deskledger.runtime import materialize

# Each chunk spans 2^32 microseconds, a little over an hour.
MICROS_CHUNK_BITS = 32


def _forward_fill_matches(
    timestamps: DataFrame, keys: Sequence[str], chunk_bits: int
) -> DataFrame:
    """Forward-fill null ``_match`` values per key in time order."""
    chunk_keys = [*keys, "_chunk"]
    fill_window = (
        Window.partitionBy(chunk_keys)
        .orderBy("_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunked = timestamps.withColumn("_chunk", F.shiftright("_time", chunk_bits))
    filled = materialize(
        chunked.withColumn("_match", F.last("_match", True).over(fill_window))
    )
    carryover = (
        filled.groupBy(chunk_keys)
        .agg(F.max_by("_match", "_time").alias("_closing"))
        .select(
            *chunk_keys, F.last("_closing", True).over(carry_window).alias("_inherited")
        )
    )
    return filled.join(carryover.hint("merge"), chunk_keys).select(
        *keys, "_time", F.coalesce("_match", "_inherited").alias("_match")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time: Column,
    chunk_bits: int = MICROS_CHUNK_BITS,
) -> DataFrame:
    """Left join each row to the latest ``right`` row with the same key at or before its time.

    Times are integers, and equal times match. For a strictly earlier match, subtract 1 from
    ``left_time``; for a forward match, negate both times. Ties resolve to the greatest row,
    compared column by column. The added columns are null for unmatched rows, including those with a
    null key or time. ``left`` is read twice. ``chunk_bits`` does not affect the result.
    """
    left_with_time = left.withColumn("_time", left_time.cast("long"))
    match = F.struct(*right.drop(*keys).columns).alias("_match")
    timestamps = (
        right.select(*keys, right_time.cast("long").alias("_time"), match)
        .unionByName(left_with_time.select(*keys, "_time"), allowMissingColumns=True)
        .dropna(subset=[*keys, "_time"])
        .groupBy(*keys, "_time")
        .agg(F.max("_match").alias("_match"))
    )
    matches = _forward_fill_matches(timestamps, keys, chunk_bits).filter(
        "_match is not null"
    )
    return lookup(left_with_time, matches, [*keys, "_time"], "left").select(
        *left.columns, "_match.*"
    )
