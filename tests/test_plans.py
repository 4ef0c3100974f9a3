"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from deskledger import TapHistory, runtime
from deskledger.operators import joins
from tests import builders as make
from tests.builders import day


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.select("*").explain()
        return capsys.readouterr().out

    return explain


def get_operators_after_explode(plan):
    """Return the part of the plan downstream of the explode to one row per employee and date."""
    downstream_plan, explode_operator, _ = plan.partition(
        "Generate explode(sequence(first_date"
    )
    assert explode_operator
    return downstream_plan


def get_raw_tap_shuffles(plan):
    """Yield the Exchange operators between the tap scan and its first aggregation."""
    *preceding_lines, scan_prefix = plan.partition("FileScan parquet [emp_id")[0].split(
        "\n"
    )
    depth = len(scan_prefix)
    for line in reversed(preceding_lines):
        operator = line.lstrip(" :+-")
        if len(line) - len(operator) < depth:
            depth = len(line) - len(operator)
            if "Aggregate" in operator:
                return
            if operator.startswith("Exchange"):
                yield operator


def test_panel_is_labelled_without_shuffle(estate, plan_of, as_if_huge):
    plan = get_operators_after_explode(plan_of(estate.labelled_days))
    assert "Exchange" not in plan and plan.count("Window [") == 1


def test_unit_demand_is_partially_aggregated_before_shuffle(estate, plan_of):
    plan = get_operators_after_explode(plan_of(estate.desk_use))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.rindex("partial_count") > plan.rindex("Exchange")


def test_label_class_reports_prune_recurrence_window(estate, plan_of):
    assert "Window" not in plan_of(estate.labelled_days.groupBy("label_class").count())


def test_core_plans_have_no_python_udfs_or_nested_loop_joins(estate, plan_of):
    for df in (estate.history.visits, estate.schedules, estate.unit_profiles):
        assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_of(df))


def test_raw_taps_are_never_partitioned_by_badge_alone(
    spark, data_dir, plan_of, as_if_huge
):
    history = TapHistory.open(spark, data_dir)
    for df in (history.dated_taps, history.visits):
        badge_shuffles = [
            line for line in get_raw_tap_shuffles(plan_of(df)) if "emp_id" in line
        ]
        assert badge_shuffles and all("local_date" in line for line in badge_shuffles)


def test_skew_join_is_applied_between_two_aggregations(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(50_000).selectExpr(
        "if(id % 4 > 0, 0, id) team", "sha(string(id)) name"
    )
    joined_df = joins.lookup(skewed_df, skewed_df.groupBy("team").count(), ["team"])
    result_df = joined_df.groupBy("team").agg({"name": "max", "count": "max"})
    assert len(result_df.collect()) == 12_500
    result_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "work")


def test_visits_scan_taps_twice_without_sorting(spark, data_dir, plan_of, monkeypatch):
    plans = []

    def spy_materialize(df):
        plans.append(plan_of(df))
        return runtime.materialize(df)

    monkeypatch.setattr("deskledger.operators.presence.materialize", spy_materialize)
    history = TapHistory.open(spark, data_dir)
    failing_df = history.taps.where("raise_error(string(tap_ts_utc)) is null")
    assert "tap_ts_local" in TapHistory(failing_df, history.floors).local_taps.columns
    plans.append(plan_of(history.visits))
    assert [plan.count("FileScan parquet [emp_id") for plan in plans] == [1, 1]
    assert "Sort" not in plans[0] and not re.search(
        "SortAggregate|ObjectHashAggregate", plans[1]
    )


@pytest.mark.parametrize("arrivals", [True, False])
def test_tap_codegen_stays_within_jit_method_size_limit(
    spark, estate, configure, capsys, arrivals
):
    timezones = F.lit([f"Etc/GMT{hours:+d}" for hours in range(-14, 13)])
    floors_df = estate.sources["estate_floor"].withColumn(
        "timezone", F.explode(timezones)
    )
    history = TapHistory(
        estate.sources["badge_taps"].where("floor < 0"), floors_df, arrivals
    )
    configure("spark.sql.adaptive.enabled", "false")
    single_day_df = history.local_taps.where(
        "local_date = '2025-11-03' and hour(tap_ts_local) < 9"
    )
    for df in (history.visits, history.dated_taps, single_day_df):
        df.select("*").explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert max(map(int, method_sizes)) <= 8000


def test_only_taps_from_days_starting_with_exit_are_joined(
    spark, as_if_huge, monkeypatch
):
    join_input_counts = []

    def spy_lookup(df, *args, lookup=joins.lookup):
        join_input_counts.append(df.count())
        return lookup(df, *args)

    monkeypatch.setattr(joins, "lookup", spy_lookup)
    overnight_taps = [
        make.tap("bo", make.at(0, "22:00")),
        make.tap("bo", make.at(1, "06:00"), "out"),
    ]
    taps_df = make.create_dataframe(
        spark, "badge_taps", make.visits("ann", range(5)) + overnight_taps
    )
    dated_df = TapHistory(
        taps_df, make.create_dataframe(spark, "estate_floor", [make.floor()]), False
    ).dated_taps
    assert join_input_counts == [1]
    assert [row.business_date for row in dated_df.where("emp_id = 'bo'").collect()] == [
        day(0)
    ] * 2
    assert dated_df.count() == 12
