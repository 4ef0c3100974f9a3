"""Check that grading and the marts shuffle far fewer rows than there are employee-days."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskledger import taxonomy
from deskledger.jobs.warehouse import (
    LABELS,
    STORED_LABEL_COLUMNS,
    TEAM_RATES,
    Warehouse,
)
from deskledger.operators import grading, marts
from tests.comparison import assert_same_rows
from tests.metrics import shuffles

PEOPLE, DATES = 100, 140


@pytest.fixture
def days(spark):
    """Build synthetic labels spanning the Unix epoch, to cover negative and positive epoch days."""
    df = spark.range(0, PEOPLE * DATES, 1, 2).selectExpr(
        f"string(id div {DATES}) as emp_id",
        f"date '1969-11-03' + int(id % {DATES}) as local_date",
        f"string(id div {10 * DATES}) as dept_l4",
        "case when id % 97 = 0 then 'O1' when id % 3 = 0 then 'ATTENDED' else 'P5' end as label",
        "if(label = 'ATTENDED', id % 600 / 60, null) as hours_present",
        "id % 7 as no_shows_in_window",
        "10L as office_days_in_window",
    )
    df = df.withColumns(taxonomy.derive_label_columns(F.col("label")))
    missing_columns = [name for name in STORED_LABEL_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit("any")))


@pytest.mark.parametrize("repeated", [False, True])
def test_graded_days_match_reference_join(spark, store, tmp_path, days, repeated):
    truth_df = days.filter("day(local_date) % 9 = 1").selectExpr(
        "emp_id", "local_date", "if(no_shows_in_window > 4, 'O2', label) as truth_label"
    )
    truth_df = truth_df.union(truth_df.filter("emp_id = '0'"))
    rates_df = spark.range(9).selectExpr(
        "string(id) as dept_l4", "id / 20 as team_no_show_rate"
    )
    warehouse = Warehouse(store)
    duplicates_df = days.filter(f"{repeated} and emp_id = '1'")
    warehouse.publish({LABELS: days.union(duplicates_df), TEAM_RATES: rates_df})
    with shuffles(spark, tmp_path) as shuffle_metrics:
        graded_df = warehouse.graded_days(truth_df)
    assert repeated or 0 < shuffle_metrics.rows < PEOPLE * DATES / 3

    joined_df = warehouse.read(LABELS).join(truth_df, ["emp_id", "local_date"])
    compared_columns = grading.GRADED_COLUMNS[:3]
    assert_same_rows(
        graded_df.select(compared_columns), joined_df.select(compared_columns)
    )
    no_show_dfs = (
        df.filter("label = 'O1'").select(graded_df.columns)
        for df in (graded_df, joined_df)
    )
    assert_same_rows(*no_show_dfs)


def test_daily_segmentation_shuffles_at_weekly_grain(spark, tmp_path, days):
    segments_df = marts.segmentation_daily(days)
    with shuffles(spark, tmp_path) as shuffle_metrics:
        row_count = len(segments_df.collect())
    expected_df = days.groupBy("local_date", "dept_l4", "label").agg(
        F.count("*").alias("employee_days"),
        F.count_if("consumed_desk").alias("desk_days_consumed"),
        F.avg("hours_present").alias("avg_hours_present"),
    )
    assert_same_rows(segments_df.select(expected_df.columns), expected_df)
    assert 0 < shuffle_metrics.rows < row_count / 4
