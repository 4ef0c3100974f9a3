"""Skew-tolerant many-to-one joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
# Maximum number of 64-bit words (one per row) in a Bloom filter, regardless of the key count.
FILTER_CELLS = 1 << 20


def estimate_row_bytes(*columns: str) -> Column:
    """Conservatively estimate the size of a lookup table row. Sum it to get ``table_bytes``."""
    return F.octet_length(F.concat_ws("", *columns)) + 8 * (len(columns) + 1)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a ``table`` with one row per key.

    The table is broadcast if ``table_bytes`` is given and within the limit. Otherwise the join
    shuffles, and adaptive query execution (AQE) splits hot keys across tasks. AQE skips this when a
    join shares its partitioning with an upstream or downstream aggregation, as in a join to per-key
    totals. Adding a hash of the keys as an extra join key gives the join its own partitioning.
    """
    if table_bytes is not None and table_bytes <= BROADCAST_LIMIT_BYTES:
        return rows.join(F.broadcast(table), list(keys), how)
    key_hash = F.xxhash64(*keys).alias("key_hash")
    table = table.select("*", key_hash)
    if table_bytes is not None:
        table = table.hint("merge")
    return (
        rows.select("*", key_hash)
        .join(table, ["key_hash", *keys], how)
        .drop("key_hash")
    )


def _split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by Bloom filter into possible matches in ``table`` and definite non-matches."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    word_index = F.shiftright(key_hash, 12).bitwiseAND(FILTER_CELLS - 1)
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        )
        for offset in (0, 6)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    unset_bits = F.bitwise_not(F.bit_or(bitmask)).alias("_unset_bits")
    bloom_filter = F.broadcast(table.groupBy(word_index.alias("_cell")).agg(unset_bits))
    might_contain = (F.col("_cell") == word_index) & (
        F.col("_unset_bits").bitwiseAND(bitmask) == 0
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], table_bytes: int
) -> DataFrame:
    """Filter ``rows`` to the keys in ``table`` without shuffling them. May keep false positives."""
    if table_bytes <= BROADCAST_LIMIT_BYTES:
        return lookup(rows, table, keys, "left_semi", table_bytes)
    return _split_by_bloom_filter(rows, table, keys)[0]


def sparse_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, table_bytes: int
) -> DataFrame:
    """Run a :func:`lookup` where few ``rows`` match, shuffling only the candidate matches.

    If the table is too large to broadcast, a bounded-size Bloom filter is broadcast instead. Its
    false positive rate grows with the number of keys, but this does not affect the result. In that
    case the table is scanned twice, as are the rows of a ``left`` or ``left_anti`` join.
    """
    if table_bytes <= BROADCAST_LIMIT_BYTES:
        return lookup(rows, table, keys, how, table_bytes)
    candidates, unmatched = _split_by_bloom_filter(rows, table, keys)
    joined = lookup(candidates, table, keys, how, table_bytes)
    if how in ("left", "left_anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined
