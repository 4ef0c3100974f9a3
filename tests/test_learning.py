from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskledger import Estate, Period, Settings
from deskledger.functions.literals import create_literal_df
from deskledger.learning import (
    absences,
    allocations,
    archetypes,
    bookings,
    forecast,
    training,
)
from deskledger.plans.estate import PrecomputedVisits
from deskledger.queries.duckdb_sql import build_statement
from deskledger.sources.readers import read_truth
from tests import builders as make
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def desk_audits(spark, data_dir):
    return read_truth(spark, data_dir, "allocation_truth")


def replace_holdout_values(truth_df, split_key, column, value):
    replacement = F.when(training.is_holdout(split_key), value).otherwise(F.col(column))
    return truth_df.withColumn(column, replacement)


def without_recent_visits(estate, num_days):
    earlier_visits_df = estate.history.visits.where(
        ~estate.period.tail(num_days).covers("local_date")
    )
    return Estate(
        estate.sources, history=PrecomputedVisits(earlier_visits_df, estate.period)
    )


def test_absence_model_beats_rule_baseline_without_holdout_leakage(
    spark, data_dir, estate, configure
):
    truth_df = read_truth(spark, data_dir, "employee_day_truth")
    result = absences.learn_absence_cause(estate, truth_df)
    assert result.quality.held_out_rows > 300
    assert result.quality.score > result.quality.baseline_score
    rows = result.predictions.collect()
    assert len(rows) == estate.first_pass_days.where("label_first_pass = 'O1'").count()
    assert all(
        row.is_holdout == (zlib.crc32(row.emp_id.encode()) % 5 == 0) for row in rows
    )
    assert all(
        row.predicted_label in absences.CAUSES and 0 < row.confidence <= 1
        for row in rows
    )

    configure("spark.sql.shuffle.partitions", "3")
    altered_df = replace_holdout_values(truth_df, "emp_id", "truth_label", "P8")
    retrained = absences.learn_absence_cause(estate, altered_df)
    assert_same_rows(
        retrained.predictions.drop("truth_label"),
        result.predictions.drop("truth_label"),
    )


def test_excess_cause_model_beats_majority_class_baseline(estate, desk_audits):
    target_col = "truth_excess_cause"
    result = allocations.learn_excess_cause(estate, desk_audits)
    assert result.quality.score >= result.quality.baseline_score + 0.15
    altered_df = replace_holdout_values(desk_audits, "dept_l4", target_col, "new")
    retrained = allocations.learn_excess_cause(estate, altered_df)
    assert_same_rows(
        retrained.predictions.drop(target_col), result.predictions.drop(target_col)
    )


def test_required_desks_model_is_comparable_to_rule_baseline(estate, desk_audits):
    target_col = "truth_required_workstations"
    result = allocations.learn_required_desks(estate, desk_audits)
    assert result.quality.score <= 1.25 * result.quality.baseline_score
    altered_df = replace_holdout_values(desk_audits, "dept_l4", target_col, 99)
    retrained = allocations.learn_required_desks(estate, altered_df)
    assert_same_rows(
        retrained.predictions.drop(target_col), result.predictions.drop(target_col)
    )


def test_future_week_forecast_accounts_for_known_leave(spark):
    tables = make.small_estate() | {"leave_requests": [make.leave("ann", 15, 15)]}
    settings = Settings(period=Period(make.day(0), make.day(18)))
    forecast_df = forecast.forecast_unit_demand(
        Estate(make.sources(spark, tables), settings)
    ).predictions
    desks_by_date = dict(forecast_df.select("local_date", "predicted_desks").collect())
    assert [round(desks_by_date[make.day(offset)]) for offset in range(14, 19)] == [
        2,
        1,
        2,
        2,
        2,
    ]


@pytest.fixture(scope="module")
def first_week(spark):
    """Build a five-day estate with one unit, whose team name hashes into the training split."""
    tables = make.small_estate()
    for name in ("hr_roster", "desk_allocation"):
        tables[name] = [row | {"dept_l4": "Herons"} for row in tables[name]]
    tables["badge_taps"] = make.visits("ann", range(5))
    tables["desk_bookings"] = [make.booking("ann", 1), make.booking("stranger", 2)]
    return Estate(make.sources(spark, tables))


def test_models_fall_back_without_training_data(spark, first_week):
    empty_day_truth_df = make.create_dataframe(spark, "employee_day_truth", [])
    empty_allocation_truth_df = make.create_dataframe(spark, "allocation_truth", [])
    fallbacks = {
        "predicted_label = rule_label and confidence = 1": absences.learn_absence_cause(
            first_week, empty_day_truth_df
        ),
        "predicted_cause is null and confidence is null": allocations.learn_excess_cause(
            first_week, empty_allocation_truth_df
        ),
        "predicted_workstations = required_workstations": allocations.learn_required_desks(
            first_week, empty_allocation_truth_df
        ),
        "predicted_desks = baseline_desks": forecast.forecast_unit_demand(first_week),
        "p_unused = 0.5": bookings.predict_unused_bookings(first_week),
    }
    for predicate, result in fallbacks.items():
        assert result.predictions.selectExpr(f"bool_and({predicate})").first()[
            0
        ], predicate


def test_models_handle_single_training_example(spark, first_week):
    targets = {"truth_required_workstations": 4, "truth_excess_cause": "O6"}
    truth_df = make.create_dataframe(
        spark, "allocation_truth", [make.allocation(dept_l4="Herons", **targets)]
    )
    cause_row = allocations.learn_excess_cause(first_week, truth_df).predictions.first()
    assert (cause_row.predicted_cause, cause_row.confidence) == ("O6", 1.0)
    desks_row = allocations.learn_required_desks(
        first_week, truth_df
    ).predictions.first()
    assert desks_row.predicted_workstations == 4
    booking_row = bookings.predict_unused_bookings(
        first_week, held_out_days=3
    ).predictions.first()
    assert booking_row.emp_id == "stranger" and 0 <= booking_row.p_unused <= 1


def test_mixture_matches_per_employee_em_reference(estate):
    scores_pdf = absences.score_chronic_absence(estate.attendance_records).toPandas()
    days = scores_pdf.office_days
    no_shows = scores_pdf.no_show_days

    def compute_posterior(base_rate, chronic_rate, weight):
        chronic_joint = (
            weight * chronic_rate**no_shows * (1 - chronic_rate) ** (days - no_shows)
        )
        return chronic_joint / (
            chronic_joint
            + (1 - weight) * base_rate**no_shows * (1 - base_rate) ** (days - no_shows)
        )

    params = (0.3, 0.8, 0.1)
    for _ in range(20):
        resp = compute_posterior(*params)
        params = (
            (1 - resp) @ no_shows / ((1 - resp) @ days),
            resp @ no_shows / (resp @ days),
            resp.mean(),
        )
    np.testing.assert_allclose(
        scores_pdf[list(absences.BinomialMixture._fields)].iloc[0], params, rtol=1e-10
    )
    np.testing.assert_allclose(
        scores_pdf.p_chronic, compute_posterior(*params), rtol=1e-8
    )


def test_mixture_handles_extreme_and_missing_records(spark):
    schema = "emp_id string, office_days bigint, no_show_days bigint"
    rows = [("always", 3000, 0), ("never", 3000, 3000), ("not expected", 0, 0)]
    scored_rows = absences.score_chronic_absence(
        create_literal_df(spark, rows, schema)
    ).collect()
    assert [row[3:] for row in scored_rows] == [
        (0.0, 1e-6, 1 - 1e-6, 0.5),
        (1.0, 1e-6, 1 - 1e-6, 0.5),
    ]
    assert absences.score_chronic_absence(
        create_literal_df(spark, [], schema)
    ).isEmpty()


def test_archetypes_are_converged_k_means_clusters(estate):
    clustered_df = archetypes.cluster_attendance_profiles(estate.weekday_patterns)
    clustered_pdf = clustered_df.toPandas()
    profiles = np.stack(clustered_pdf.profile)
    labels = clustered_pdf.cluster.to_numpy()
    assert set(labels) == set(range(6))
    centroids = np.stack(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        np.stack(clustered_pdf.centre), centroids[labels], atol=1e-12
    )
    np.testing.assert_allclose(
        clustered_pdf.distance, distances[np.arange(len(labels)), labels], atol=1e-12
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    reclustered_df = archetypes.cluster_attendance_profiles(
        estate.weekday_patterns.repartition(3)
    )
    assert_same_rows(reclustered_df, clustered_df)


@pytest.mark.parametrize("distinct_profiles", [0, 3, 8])
def test_near_identical_profiles_do_not_collapse_clusters(spark, distinct_profiles):
    rows = [
        (f"{i}{suffix}", 0, 0.5 + i / 1000)
        for i in range(distinct_profiles)
        for suffix in "ab"
    ]
    patterns_df = create_literal_df(
        spark, rows, "emp_id string, weekday_mon0 int, attend_share double"
    )
    clusters = {
        row.cluster
        for row in archetypes.cluster_attendance_profiles(patterns_df).collect()
    }
    assert clusters == set(range(min(distinct_profiles, 6)))
