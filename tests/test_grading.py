from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from deskledger import taxonomy
from deskledger.functions.literals import create_literal_df
from deskledger.learning.training import ModelQuality, build_scorecard
from deskledger.operators import grading
from deskledger.queries.grading import acceptance_checks
from tests import builders as make

UNIT_SCHEMA = (
    "estimator string, city string, allocated_workstations bigint, "
    "recoverable_workstations bigint, monthly_saving double, is_undersized boolean"
)


def create_audited_days(spark, rows):
    """Build days from (truth label, label, no-shows) rows, with 10 office days and team rate 0.25."""
    days_df = create_literal_df(
        spark, rows, "truth_label string, label string, no_shows_in_window bigint"
    )
    days_df = days_df.selectExpr(
        "*", "10L as office_days_in_window", "0.25D as team_no_show_rate"
    )
    return days_df.withColumn("label_class", taxonomy.classify_label(F.col("label")))


def test_unknown_truth_label_matches_only_at_class_level(spark):
    days_df = create_audited_days(
        spark, [("P1", "P1", 0), ("O2", "O1", 0), ("O9", "O1", 0), ("?", "O1", 0)]
    )
    assert grading.accuracy(days_df).first() == (0.5, 0.75)
    matrix_df = grading.confusion_matrix(days_df)
    assert matrix_df.selectExpr("count(*)", "sum(employee_days)").first() == (169, 2)
    scores = {
        row.label: row[-3:]
        for row in grading.label_precision_recall(matrix_df).collect()
    }
    assert (scores["O1"], scores["O2"]) == ((None, 0.0, False), (0.0, None, True))


def test_scores_are_zero_without_ground_truth(spark):
    days_df = create_audited_days(spark, [])
    assert grading.accuracy(days_df).first() == (0.0, 0.0)
    curve = grading.calibrate_recurrence(days_df, 3).sort("baseline_multiple").collect()
    assert [(row.f1, row.is_best) for row in curve] == [(0.0, True)] + [
        (0.0, False)
    ] * 5


def test_calibration_breaks_ties_by_lowest_multiple(spark):
    days_df = create_audited_days(
        spark, [("O1", "O1", 3), ("O2", "O2", 5), ("O2", "P8", 9)]
    )
    curve = grading.calibrate_recurrence(days_df, 3).sort("baseline_multiple").collect()
    assert [row.flagged for row in curve] == [2, 2, 1, 1, 1, 1]
    assert [(row.baseline_multiple, row.f1) for row in curve if row.is_best] == [
        (1.4, 1.0)
    ]


def test_calibration_at_configured_multiple_flags_exactly_the_recurring_days(estate):
    rules = estate.settings.rules
    days_df = estate.labelled_days
    days_df = days_df.withColumn("truth_label", F.col("label"))
    calibration_df = grading.calibrate_recurrence(
        days_df, rules.min_no_shows, [rules.baseline_multiple]
    )
    assert calibration_df.first()[1:3] == (days_df.filter("label = 'O2'").count(),) * 2


@pytest.mark.parametrize(
    ("recovered", "within"), [(110, True), (90, True), (111, False)]
)
def test_recovery_error_includes_unmatched_cities_from_both_sides(
    spark, recovered, within
):
    units_df = create_literal_df(
        spark, [("parametric", "Alder", 500, recovered, 1.0, False)], UNIT_SCHEMA
    )
    closed_city = make.allocation(city="Birch", truth_excess_workstations=100)
    truth_df = make.create_dataframe(spark, "allocation_truth", [closed_city])
    by_city_df = grading.recovery_error_by_city(units_df, truth_df).filter(
        "estimator = 'parametric'"
    )
    assert dict(by_city_df.select("city", "error").collect()) == {
        "Alder": None,
        "Birch": -1.0,
    }
    overall_df = grading.recovery_error(units_df, truth_df, tolerance=0.1)
    assert (
        overall_df.filter("estimator = 'parametric'").first().within_tolerance is within
    )


def test_scorecard_respects_metric_direction(spark):
    scores = [
        ("accuracy", 0.9, 0.8),
        ("accuracy", 0.8, 0.8),
        ("area_under_roc", None, 0.5),
    ]
    scores += [("mean_absolute_error", 0.9, 0.8), ("mean_absolute_error", 0.7, 0.8)]
    scorecard_df = build_scorecard(
        spark, [ModelQuality("model", metric, 5, *pair) for metric, *pair in scores]
    )
    assert [row.beats_baseline for row in scorecard_df.collect()] == [
        True,
        False,
        None,
        False,
        True,
    ]
