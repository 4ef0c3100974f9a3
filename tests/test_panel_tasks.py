"""Tests for how the employee-date panel is partitioned across tasks."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import functions as F

from deskledger import Estate
from tests import builders as make


def build_estate(spark, num_employees: int) -> Estate:
    roster = [
        make.employee(f"e{i}", dept_l4=f"team {i % 7}") for i in range(num_employees)
    ]
    return Estate(make.sources(spark, make.small_estate() | {"hr_roster": roster}))


def test_labelled_days_partition_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr("deskledger.runtime.ROWS_PER_TASK", 120)
    labelled_df = build_estate(
        spark, 50 * spark.sparkContext.defaultParallelism
    ).labelled_days
    partition_sizes = (
        labelled_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) <= 240


def test_labelled_days_are_clustered_by_unit(spark):
    rows = build_estate(spark, 100).labelled_days.select("dept_l4", "label").collect()
    assert len(list(groupby(row.dept_l4 for row in rows))) == 7
