"""Tests for how the processing before an extract is partitioned across tasks."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import functions as F

from deskledger import TapHistory
from tests import builders as make
from tests.comparison import assert_same_rows
from tests.test_panel_tasks import build_estate


def test_labelled_days_are_range_partitioned_by_employee(spark):
    estate = build_estate(spark, 100)
    days_df = estate.days_by_employee
    by_partition = days_df.select(
        "emp_id", F.spark_partition_id().alias("task")
    ).groupBy("task")
    ranges = sorted(by_partition.agg(F.min("emp_id"), F.max("emp_id")).collect())
    assert all(previous[2] < current[1] for previous, current in pairwise(ranges))
    assert_same_rows(days_df, estate.labelled_days)


def test_badge_days_per_partition_are_bounded(spark, monkeypatch):
    monkeypatch.setattr("deskledger.runtime.ROWS_PER_TASK", 50)
    badges = range(300 * spark.sparkContext.defaultParallelism)
    rows = [tap for badge in badges for tap in make.visits(str(badge), [0])]
    taps_df = make.create_dataframe(spark, "badge_taps", rows)
    visits_df = TapHistory(
        taps_df, make.create_dataframe(spark, "estate_floor", [make.floor()]), False
    ).visits
    partition_sizes = (
        visits_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == len(badges)
    assert max(size for _, size in partition_sizes) <= 100
