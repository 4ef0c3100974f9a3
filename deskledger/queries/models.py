"""Machine learning queries. Each supervised query also logs its holdout metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskledger.learning import (
    absences,
    allocations,
    archetypes,
    bookings,
    forecast,
    training,
)
from deskledger.plans.estate import Estate, PrecomputedVisits
from deskledger.runtime import run_concurrently, materialize
from deskledger.sources.readers import read_truth
from deskledger.sources.schemas import EMPLOYEE_DAY_KEY
from deskledger.sources.store import Store


def _report_predictions(result: training.TrainingResult) -> DataFrame:
    store = Store.scratch(result.predictions.sparkSession, "models")
    training.record_quality(store, result.quality)
    return result.predictions


def learn_absence_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unexplained absence as a one-off, a chronic pattern or a shifted week."""
    truth = read_truth(spark, data_dir, "employee_day_truth")
    return _report_predictions(
        absences.learn_absence_cause(Estate.open(spark, data_dir), truth)
    )


def learn_excess_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cause of each unit's desk misallocation, training on the desk audits."""
    audits = read_truth(spark, data_dir, "allocation_truth")
    return _report_predictions(
        allocations.learn_excess_cause(Estate.open(spark, data_dir), audits)
    )


def learn_required_desks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unit's audited desk requirement as a cross-check on the percentile rule."""
    audits = read_truth(spark, data_dir, "allocation_truth")
    return _report_predictions(
        allocations.learn_required_desks(Estate.open(spark, data_dir), audits)
    )


def forecast_unit_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each unit's desk demand for the last week from the preceding weeks."""
    return _report_predictions(
        forecast.forecast_unit_demand(Estate.open(spark, data_dir))
    )


def predict_unused_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each confirmed booking in the last two weeks goes unused."""
    return _report_predictions(
        bookings.predict_unused_bookings(Estate.open(spark, data_dir))
    )


def _materialize_shared_datasets(base: Estate) -> Estate:
    """Return a new estate with the datasets shared by several models materialized."""
    visits = materialize(base.history.visits.select(*EMPLOYEE_DAY_KEY, "hours_present"))
    estate = Estate(
        base.sources, base.settings, PrecomputedVisits(visits, base.history.period)
    )
    estate.desk_use = materialize(estate.desk_use)
    steps = (lambda: materialize(estate.demand), lambda: estate.attendance_records)
    estate.demand, _ = run_concurrently(estate.spark, lambda step: step(), steps)
    return estate


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supervised model's holdout score with its baseline and flag improvements."""
    estate = _materialize_shared_datasets(Estate.open(spark, data_dir))
    audits = read_truth(spark, data_dir, "allocation_truth")
    day_truth = read_truth(spark, data_dir, "employee_day_truth")
    trainers = (
        lambda: absences.learn_absence_cause(estate, day_truth),
        lambda: allocations.learn_excess_cause(estate, audits),
        lambda: allocations.learn_required_desks(estate, audits),
        lambda: forecast.forecast_unit_demand(estate),
        lambda: bookings.predict_unused_bookings(estate),
    )
    return training.build_scorecard(
        spark, run_concurrently(spark, lambda train: train().quality, trainers)
    )


def chronic_absence_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify chronic absentees without ground truth labels or a manual baseline multiple."""
    return absences.score_chronic_absence(
        Estate.open(spark, data_dir).attendance_records
    )


def attendance_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees by weekday attendance pattern to find groups that could share desks."""
    return archetypes.cluster_attendance_profiles(
        Estate.open(spark, data_dir).weekday_patterns
    )
