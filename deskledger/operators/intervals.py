"""Range join for overlapping intervals, implemented as an equi-join on bins.

No single bin width suits both a one-day leave and an assignment that ends in the year 9999, so
there is one grid per power of four. An interval's native grid is the finest one whose bins are at
least as long as the interval. It covers at most two bins there, and is replicated to at most two
bins in each coarser grid that is native to some interval of the other table. A pair is emitted in
the longer interval's grid, and only in the bin where the overlap starts. Shuffle volume therefore
depends on the grids in use, not on interval length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskledger.functions.numbers import sum_or_zero
from deskledger.operators.joins import lookup, estimate_row_bytes
from deskledger.runtime import materialize

# A bin with more rows than this on either side is split into tiles of about this many per side.
TILE_ROWS = 2048

_BIN_KEYS = ["_home", "_grid", "_bin"]


def _pack_intervals(
    df: DataFrame, keys: Sequence[str], span: tuple[Column, Column]
) -> DataFrame:
    """Pack valid rows into the keys, ``_row`` (other columns) and ``_span`` (bounds and grid)."""
    first, last = (bound.cast("long") for bound in span)
    bits = F.length(F.bin(last - first))
    span_struct = F.struct(
        first.alias("first"), last.alias("last"), (bits + bits % 2).alias("grid")
    )
    payload = F.struct(*df.drop(*keys).columns)
    valid_df = df.filter(first <= last).dropna(subset=list(keys))
    return valid_df.select(*keys, payload.alias("_row"), span_struct.alias("_span"))


def _assign_bins(df: DataFrame, side: int, other_grids: Sequence[int]) -> DataFrame:
    """Explode each interval into its bins in its native grid and the coarser ``other_grids``.

    When two intervals have the same native grid, only the right side is replicated.
    """
    grids = F.lit(sorted(other_grids)).cast("array<int>")
    replica_grids = F.filter(grids, lambda grid: grid + side > F.col("_span.grid"))
    exploded_grids = F.posexplode(
        F.array_prepend(replica_grids, F.col("_span.grid"))
    ).alias("_stop", "_grid")
    return df.select("*", exploded_grids).selectExpr(
        "* except (_stop)",
        f"if(_stop = 0, {side}, {1 - side}) as _home",
        "explode(sequence(shiftright(_span.first, _grid), shiftright(_span.last, _grid))) as _bin",
    )


def _tiled(sides: list[DataFrame], cell: list[str]) -> list[DataFrame]:
    """Salt skewed bins with a ``_tile`` key, one for each pair of left and right hash buckets."""
    bucket_counts = (
        F.ceil(F.count_if(F.col("_side") == side) / TILE_ROWS) for side in (0, 1)
    )
    left, right = (
        df.selectExpr(*cell, f"{side} as _side") for side, df in enumerate(sides)
    )
    bin_stats = (
        left.union(right).groupBy(cell).agg(F.array(*bucket_counts).alias("_parts"))
    )
    skewed_bins = materialize(bin_stats.filter("array_max(_parts) > 1"))
    (table_bytes,) = skewed_bins.agg(
        sum_or_zero(estimate_row_bytes(*cell) + 32)
    ).first()
    if not table_bytes:
        return [df.withColumn("_tile", F.lit(0)) for df in sides]

    num_partitions = int(
        skewed_bins.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiled = []
    for side, df in enumerate(sides):
        salt = f"pmod(xxhash64(_row), greatest(_parts[{side}], 1))"
        other_salts = (
            f"explode(sequence(0, greatest(_parts[{1 - side}], 1) - 1)) as _other"
        )
        tile = f"shiftleft({salt}, {32 * side}) + shiftleft(_other, {32 - 32 * side}) as _tile"
        replicated = lookup(df, skewed_bins, cell, "left", table_bytes).selectExpr(
            "*", other_salts
        )
        # A tile's input is small relative to its output, so keep AQE from coalescing the tiles.
        tiled.append(
            replicated.selectExpr(*df.columns, tile).repartition(
                num_partitions, *cell, "_tile"
            )
        )
    return tiled


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: tuple[Column, Column],
    right_span: tuple[Column, Column],
) -> DataFrame:
    """Inner join rows with equal ``keys`` and overlapping spans.

    A span is a pair of inclusive integer bounds, such as ``unix_date`` values; a point in time is a
    span with equal bounds. Rows with a null key, a null bound or a reversed span never match. The
    result has the keys followed by the other columns of each table. Both inputs are scanned three
    times, so pass materialized DataFrames.
    """
    sides = [
        _pack_intervals(left, keys, left_span),
        _pack_intervals(right, keys, right_span),
    ]
    left_grids, right_grids = (
        df.selectExpr(str(side), "_span.grid") for side, df in enumerate(sides)
    )
    used_grids = left_grids.union(right_grids).distinct().collect()
    sides = [
        _assign_bins(
            df, side, [grid for grid_side, grid in used_grids if grid_side != side]
        )
        for side, df in enumerate(sides)
    ]
    left_tiled, right_tiled = _tiled(sides, [*keys, *_BIN_KEYS])
    overlap_start = "greatest(one._span.first, other._span.first)"
    return (
        left_tiled.alias("one")
        .join(right_tiled.alias("other").hint("merge"), [*keys, *_BIN_KEYS, "_tile"])
        .filter(f"{overlap_start} <= least(one._span.last, other._span.last)")
        .filter(f"shiftright({overlap_start}, _grid) = _bin")
        .select(*keys, "one._row.*", "other._row.*")
    )
