"""Skew-resistant ranking that avoids shuffling a whole group to one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskledger.runtime import materialize


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, ranked in ``position``. Each task keeps only its local top ``n``."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(n).select(position, "*")


def rank_within(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group as ``position``; ``order_by`` must not produce ties.

    A window partitioned by ``group_col`` would sort the largest city or division in a single task.
    Instead, rows are range-partitioned and sorted, and each partition's row numbers are offset by
    the group's row count in the preceding partitions.
    """
    # Checkpoint first so the sort's sampling pass does not cause the input to be recomputed.
    sorted_df = materialize(df).orderBy(group_col, *order_by)
    sorted_df = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() as slice",
            "monotonically_increasing_id() as row_id",
        )
    )
    partition_stats_df = sorted_df.groupBy(group_col, "slice").agg(
        F.count("*").alias("size"), F.max("row_id").alias("last_row_id")
    )
    last_position = F.sum("size").over(Window.partitionBy(group_col).orderBy("slice"))
    offsets_df = partition_stats_df.select(
        F.struct(group_col, "slice").alias("slice_key"),
        (last_position - F.col("last_row_id")).alias("shift"),
    )
    return (
        sorted_df.withColumn("slice_key", F.struct(group_col, "slice"))
        .join(offsets_df, "slice_key")
        .select(
            group_col,
            F.expr("int(row_id + shift) as position"),
            *df.drop(group_col).columns,
        )
    )
