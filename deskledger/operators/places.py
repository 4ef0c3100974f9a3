"""Order-preserving integer surrogate keys for floors.

Aggregating a workplace code needs a variable-width buffer, which forces sort-based aggregation.
An integer key allows hash aggregation, and the code is joined back onto the aggregated rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.functions.numbers import sum_or_zero
from deskledger.operators.joins import lookup, estimate_row_bytes
from deskledger.runtime import materialize
from deskledger.sources.schemas import FLOOR_KEY

PLACE_BITS = 25
_RANGES = 8


@dataclass(frozen=True)
class FloorIndex:
    """Lookup table from floor to its ``PLACE_BITS``-bit ``place`` key, with its size in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, floors_df: DataFrame) -> FloorIndex:
        """Assign non-consecutive keys to distinct floors. Raises above about 30 million floors."""
        ids_per_partition = (1 << PLACE_BITS) // _RANGES
        partitioned_df = (
            floors_df.select(FLOOR_KEY)
            .distinct()
            .repartitionByRange(_RANGES, *FLOOR_KEY)
        )
        index_df = materialize(
            partitioned_df.sortWithinPartitions(FLOOR_KEY).selectExpr(
                *FLOOR_KEY,
                f"spark_partition_id() * {ids_per_partition}L as first",
                f"monotonically_increasing_id() % {1 << 33} as step",
            )
        )
        size_bytes, max_offset = index_df.agg(
            sum_or_zero(estimate_row_bytes(*FLOOR_KEY, "step")), F.max("step")
        ).first()
        if (max_offset or 0) >= ids_per_partition:
            raise ValueError(f"too many floors to number in {PLACE_BITS} bits")
        return cls(index_df.selectExpr(*FLOOR_KEY, "first + step as place"), size_bytes)

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add the ``place`` key, dropping rows whose floor is not in the index."""
        return lookup(df, self.rows, FLOOR_KEY, table_bytes=self.size)

    def named(self, df: DataFrame, workplace: str, floor: str) -> DataFrame:
        """Decode ``place`` into the given workplace and floor columns, preserving nulls."""
        lookup_df = self.rows.toDF(workplace, floor, "place")
        return lookup(df, lookup_df, ["place"], "left", self.size).drop("place")
