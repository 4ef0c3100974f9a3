"""Test that weekly sizing aggregates each unit's days once, regardless of the number of weeks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskledger import Period
from deskledger.operators import scenarios, sizing
from deskledger.settings import SizingPolicy
from tests import builders as make
from tests.builders import day
from tests.comparison import assert_same_rows

PERIOD = Period(day(2), day(40))


@pytest.fixture
def unit_days(spark):
    """Return daily demand for three units that start in different weeks and have no rows in week 4."""
    days_df = spark.range(2, 41).selectExpr("id", "explode(array(0, 9, 18)) as start")
    allocation_columns = {
        name: F.lit(value) for name, value in make.allocation().items()
    }
    return days_df.filter("id >= start and id div 7 != 3").withColumns(
        allocation_columns
        | {
            "dept_l4": F.expr("string(start)"),
            "local_date": F.date_add(F.lit(day(0)), F.expr("int(id)")),
            "desks_consumed": F.expr("(id * id + start) % 11"),
            "is_demand_eligible_day": F.lit(True),
        }
    )


def test_demand_statistics_are_cumulative_per_history_length(unit_days):
    actual_df = sizing.demand_after_each_week(unit_days, ["dept_l4"], PERIOD)
    history_weeks = F.explode(F.sequence(PERIOD.week_number("local_date"), F.lit(6)))
    exploded_df = unit_days.withColumn("history_weeks", history_weeks)
    expected_df = sizing.demand_statistics(exploded_df, ["dept_l4", "history_weeks"])
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def test_days_are_aggregated_before_explode(unit_days, capsys):
    scenarios.sizing_by_history_length(unit_days, PERIOD, SizingPolicy()).explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate explode(sequence(") < plan.index("collect_list")
