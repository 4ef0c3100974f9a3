"""Queries that evaluate label and desk sizing accuracy against audited ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskledger.functions.literals import create_literal_df
from deskledger.jobs import exports
from deskledger.operators import grading, ranking, scenarios, sizing
from deskledger.plans.estate import Estate
from deskledger.quality.acceptance import AcceptanceBounds, build_acceptance_checks
from deskledger.quality.checks import record_checks
from deskledger.settings import PARAMETRIC, SizingPolicy
from deskledger.sources.readers import read_truth
from deskledger.sources.store import Store


def _audited_days(estate: Estate, data_dir: str) -> DataFrame:
    truth = read_truth(estate.spark, data_dir, "employee_day_truth")
    return estate.labelled_days_with(truth, everyone=False).filter(
        "truth_label is not null"
    )


def label_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of true and predicted labels for audited days."""
    return grading.confusion_matrix(
        _audited_days(Estate.open(spark, data_dir), data_dir)
    )


def label_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per label, and flag low-scoring labels."""
    return grading.label_precision_recall(label_confusion_matrix(spark, data_dir))


def calibrate_recurrence_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the recurring no-show rule across baseline multiples."""
    estate = Estate.open(spark, data_dir)
    min_no_shows = estate.settings.rules.min_no_shows
    return grading.calibrate_recurrence(_audited_days(estate, data_dir), min_no_shows)


def shift_recall_by_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall for shifted weeks, grouped by the team's number of office days."""
    return grading.shift_recall_by_schedule(
        _audited_days(Estate.open(spark, data_dir), data_dir)
    )


def truth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the totals of both ground truth tables as JSON and read them back."""
    return exports.export_truth_summary(
        Store.scratch(spark, "exports"),
        read_truth(spark, data_dir, "employee_day_truth"),
        read_truth(spark, data_dir, "allocation_truth"),
    )


def recovery_error_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recovered desks with audited excess desks per city, for both estimators."""
    policies = scenarios.policies_per_estimator(SizingPolicy())
    units = sizing.size_units(Estate.open(spark, data_dir).demand, *policies)
    return grading.recovery_error_by_city(
        units, read_truth(spark, data_dir, "allocation_truth")
    )


def top_city_comparison(
    spark: SparkSession, data_dir: str, count: int = 12
) -> DataFrame:
    """Compare recovered and audited excess desks for the top cities by audited excess."""
    cities = recovery_error_by_city(spark, data_dir).filter(
        F.col("estimator") == PARAMETRIC
    )
    cities = cities.select("city", "planted", "recovered", "error")
    return ranking.top_n(cities, [F.desc("planted"), "city"], count)


def export_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export evaluation metrics for the labels and both estimators as JSON and read them back."""
    estate = Estate.open(spark, data_dir)
    return exports.export_grade(
        Store.scratch(spark, "exports"),
        _audited_days(estate, data_dir),
        estate.demand,
        read_truth(spark, data_dir, "allocation_truth"),
        estate.settings,
    )


def acceptance_checks(
    spark: SparkSession,
    data_dir: str,
    bounds: AcceptanceBounds | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Run the accuracy and plausibility checks. Raise on any failure if ``enforce`` is set."""
    estate = Estate.open(spark, data_dir)
    checks = build_acceptance_checks(
        _audited_days(estate, data_dir),
        estate.demand,
        read_truth(spark, data_dir, "allocation_truth"),
        estate.settings,
        bounds or AcceptanceBounds(),
    )
    record_checks(Store.scratch(spark, "audit"), checks, enforce)
    rows = [(check.name, check.observed, check.passed) for check in checks]
    return create_literal_df(
        spark, rows, "claim string, observed double, passed boolean"
    )
