"""Small exports for users and downstream tools: the city CSV, the grade and the truth summary.

Each export is a directory containing one file, and each export function returns the data as read
back from it. Results are fully materialized before the previous file is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.operators import grading, sizing
from deskledger.operators.scenarios import policies_per_estimator
from deskledger.quality.checks import Check, record_checks
from deskledger.runtime import materialize
from deskledger.settings import PARAMETRIC, Settings
from deskledger.sources.store import Store

CITY_RECOVERY = "exports/recovery_by_city"
GRADE = "exports/grade"
TRUTH_SUMMARY = "exports/truth_summary"

# Use RFC 4180 quoting and disable trimming so that any city name round-trips unchanged.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CITY_SCHEMA = (
    "city string, units bigint, allocated_workstations bigint, required_workstations bigint, "
    "recoverable_workstations bigint, monthly_saving double, undersized_units bigint, "
    "recovery_rate double"
)
_GRADE_RECORD = {
    "estimator": "string",
    "planted_workstations": "bigint",
    "recovered_workstations": "bigint",
    "error": "double",
    "planted_monthly_saving": "double",
    "recovered_monthly_saving": "double",
    "recovery_rate": "double",
    "undersized_units": "bigint",
    "within_tolerance": "boolean",
}
_SUMMARY_SECTIONS = ["label", "cause", "city", "total"]


def _write_json(store: Store, name: str, single_row_df: DataFrame) -> None:
    materialize(single_row_df).write.mode("overwrite").json(store.path(name))


def _read_json(store: Store, name: str, schema: str) -> DataFrame:
    return store.spark.read.json(store.path(name), schema, mode="FAILFAST")


def export_city_recovery(store: Store, units: DataFrame) -> DataFrame:
    """Export recoverable desks and savings per city, sorted by recoverable desks descending."""
    # Materialize before coalesce(1) so the single task only handles one aggregated row per city.
    cities = materialize(sizing.recovery_by_city(units)).coalesce(1)
    cities = cities.sortWithinPartitions(F.desc("recoverable_workstations"), "city")
    cities.write.mode("overwrite").options(**_CSV_DIALECT).csv(
        store.path(CITY_RECOVERY)
    )
    return read_city_recovery(store)


def read_city_recovery(store: Store) -> DataFrame:
    reader = store.spark.read.options(
        mode="FAILFAST", enforceSchema=False, **_CSV_DIALECT
    )
    return reader.csv(store.path(CITY_RECOVERY), _CITY_SCHEMA).fillna({"city": ""})


def export_grade(
    store: Store,
    audited_days: DataFrame,
    demand: DataFrame,
    desk_audits: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Export label accuracy and the error of both estimators, measured against the audits.

    A parametric estimate outside the tolerance is logged and recorded, but never fails the run.
    """
    units = sizing.size_units(demand, *policies_per_estimator(settings.sizing))
    errors = grading.recovery_error(units, desk_audits, settings.recovery_tolerance)
    accuracies = grading.accuracy(audited_days).first().asDict()
    document = errors.agg(
        *(F.lit(value).alias(name) for name, value in accuracies.items()),
        F.sort_array(F.collect_list(F.struct(*_GRADE_RECORD)), asc=False).alias(
            "recovery"
        ),
    )
    _write_json(store, GRADE, document)

    grade = read_grade(store)
    result = grade.filter(F.col("estimator") == PARAMETRIC).first()
    record_checks(
        store, [Check("recovery_error", GRADE, result.error, result.within_tolerance)]
    )
    return grade


def read_grade(store: Store) -> DataFrame:
    """Read the grade export as one row per estimator, each with label and class accuracy."""
    fields = ", ".join(map(": ".join, _GRADE_RECORD.items()))
    schema = f"label_accuracy double, class_accuracy double, recovery array<struct<{fields}>>"
    return (
        _read_json(store, GRADE, schema)
        .selectExpr("* except (recovery)", "inline(recovery)")
        .selectExpr("estimator", "* except (estimator)")
    )


def export_truth_summary(
    store: Store, day_truth: DataFrame, desk_audits: DataFrame
) -> DataFrame:
    """Export the audit totals as one JSON document, with a name-to-metrics map per section."""
    entry_expr = "struct(name, struct(amount, share, monthly_saving))"
    map_exprs = (
        f"map_from_entries(sort_array(collect_list({entry_expr}) filter (where section = '{section}')))"
        f" as {section}"
        for section in _SUMMARY_SECTIONS
    )
    summary = grading.truth_summary(day_truth, desk_audits)
    _write_json(store, TRUTH_SUMMARY, summary.selectExpr(*map_exprs))
    return read_truth_summary(store)


def read_truth_summary(store: Store) -> DataFrame:
    metrics_type = "struct<amount: bigint, share: double, monthly_saving: double>"
    schema = ", ".join(
        f"{section} map<string, {metrics_type}>" for section in _SUMMARY_SECTIONS
    )
    return (
        _read_json(store, TRUTH_SUMMARY, schema)
        .unpivot([], _SUMMARY_SECTIONS, "section", "entries")
        .selectExpr("section", "explode(entries) as (name, figures)")
        .select("section", "name", "figures.*")
    )
