"""Checksums and row-level diffs for comparing two datasets without a join."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: Iterable[str]) -> str:
    """Return a SQL expression for a row hash that can be summed without overflow."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_args = ", ".join(f"{name}, {name} is null" for name in columns)
    return f"cast(xxhash64({hash_args}) as decimal(20, 0))"


def content_digest(columns: Iterable[str]) -> Column:
    """Return an aggregate checksum of ``columns``. Summing row hashes makes it order-independent."""
    hash_sum = f"sum({row_hash(columns)})"
    return F.expr(f"sha2(concat_ws(':', count(*), {hash_sum}), 256) as content_digest")


def changed_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per changed ``key``: the new row, or the old one if it was deleted.

    ``is_current`` is false for deleted rows.
    """
    value_struct = f"struct({', '.join(old.drop(*key).columns)})"
    combined = old.selectExpr(*key, f"{value_struct} as old").unionByName(
        new.selectExpr(*key, f"{value_struct} as new"), allowMissingColumns=True
    )
    return (
        combined.groupBy(*key)
        .agg(
            F.any_value("old", True).alias("old"), F.any_value("new", True).alias("new")
        )
        .filter("not old <=> new")
        .selectExpr(*key, "coalesce(new, old) as row", "new is not null as is_current")
        .select(*key, "row.*", "is_current")
    )
