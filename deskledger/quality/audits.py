"""Data-quality checks on derived datasets: label invariants and input reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskledger import taxonomy
from deskledger.operators.joins import lookup
from deskledger.operators.labels import away_label, is_recurring
from deskledger.operators.local_time import taps_on_unknown_floors
from deskledger.operators.timelines import evidence_on_date
from deskledger.plans.tap_history import TapHistory
from deskledger.quality.checks import Check
from deskledger.settings import LabelRules
from deskledger.sources.schemas import UNIT_KEY


def _invariants(label: Column, rules: LabelRules) -> dict[str, tuple[Column, Column]]:
    """Map each invariant's name to a row filter and the condition those rows must satisfy."""
    return {
        "labelled": (F.lit(True), label.isin(*taxonomy.LABELS)),
        "employment": (
            F.expr("local_date < hire_date or local_date > term_date"),
            label.isin(*taxonomy.NOT_EMPLOYED),
        ),
        "holiday_over_leave": (
            F.expr("is_public_holiday and is_on_leave"),
            label.isin(taxonomy.HOLIDAY, *taxonomy.NOT_EMPLOYED),
        ),
        "presence_over_schedule": (
            F.col("attended"),
            ~label.isin(taxonomy.NOT_EXPECTED, taxonomy.SHIFTED_WEEK),
        ),
        "short_visit": (
            label == taxonomy.SHORT_VISIT,
            F.col("hours_present") < rules.short_visit_hours,
        ),
        "booking": (label == taxonomy.UNUSED_BOOKING, F.col("has_desk_booking")),
        "recurrence": (
            label == taxonomy.RECURRING_NO_SHOW,
            is_recurring(rules.min_no_shows, rules.baseline_multiple),
        ),
        "office_day": (label.isin(*taxonomy.MISSED), F.col("is_team_office_day")),
    }


def _violation_aggregates(
    label_set: str, in_set: Column, invariants: Mapping[str, tuple[Column, Column]]
) -> list[Column]:
    return [
        F.struct(
            F.lit(label_set).alias("label_set"),
            F.lit(rule).alias("rule"),
            F.count_if(in_set & row_filter).alias("rows_checked"),
            F.count_if(in_set & row_filter & ~condition.eqNullSafe(True)).alias(
                "violations"
            ),
        )
        for rule, (row_filter, condition) in invariants.items()
    ]


def audit_labels(days: DataFrame, rules: LabelRules) -> DataFrame:
    """Count the employee-days that violate label precedence or evidence rules, in one pass.

    The ``computed`` label set also gets a ``class`` rule: each day's class must match its label.
    If ``days`` has a ``truth_label``, the auditors' labels are validated too, as the ``truth`` set.
    """
    label = F.col("label")
    class_matches = (
        F.lit(True),
        F.col("label_class") == taxonomy.classify_label(label),
    )
    computed_invariants = {**_invariants(label, rules), "class": class_matches}
    aggregates = _violation_aggregates("computed", F.lit(True), computed_invariants)
    if "truth_label" in days.columns:
        truth = F.col("truth_label")
        aggregates += _violation_aggregates(
            "truth", truth.isNotNull(), _invariants(truth, rules)
        )
    return (
        days.agg(F.array(*aggregates).alias("findings"))
        .selectExpr("inline(findings)")
        .selectExpr(
            "*", "violations = 0 and (rule != 'labelled' or rows_checked > 0) as passed"
        )
    )


def label_checks(findings: DataFrame) -> list[Check]:
    """Convert the ``computed`` rows of :func:`audit_labels` to checks. Only coverage is blocking."""
    return [
        Check(
            row.rule,
            "label_employee_days",
            row.violations,
            row.passed,
            row.rule == "labelled",
        )
        for row in findings.filter("label_set = 'computed'").collect()
    ]


def check_label_coverage(days: DataFrame) -> list[Check]:
    """Check that ``days`` is non-empty and has no null labels.

    Both checks are blocking: an unlabelled day would be excluded from every class while the
    shares still add up.
    """
    total, unlabelled = days.selectExpr("count(*)", "count_if(label is null)").first()
    return [
        Check("employee_days", "label_employee_days", total, total > 0, blocking=True),
        Check.none_found(
            "unlabelled_days", "label_employee_days", unlabelled, blocking=True
        ),
    ]


def check_business_dates(dated_taps: DataFrame) -> Check:
    """Check that no tap has a business date later than its local date."""
    violations = dated_taps.filter("business_date > local_date").count()
    return Check.none_found(
        "business_date_after_local_date", "tap_business_dates", violations
    )


def orphan_allocations(
    allocations: DataFrame, units_with_demand: DataFrame
) -> DataFrame:
    """Return allocated units with no matching demand rows. Their desks can't be recovered."""
    return allocations.join(
        units_with_demand.select(UNIT_KEY).distinct(), UNIT_KEY, "left_anti"
    ).select(*UNIT_KEY, "city", "allocated_workstations", "cost_per_workstation_month")


def check_orphans(orphans: DataFrame) -> Check:
    return Check.none_found(
        "orphan_units", "desk_allocation", orphans.count(), blocking=True
    )


def reconcile_taps(
    history: TapHistory, schedules: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Count all raw taps by workplace and outcome: included in demand, or the exclusion reason."""

    def count_taps(
        taps: DataFrame, filed_date_col: str, *keys: Column | str
    ) -> DataFrame:
        is_late = f"datediff({filed_date_col}, cast(tap_ts_utc as date)) > 1"
        return taps.groupBy(F.col("workplace_code").alias("tapped"), *keys).agg(
            F.expr("count(*) as taps"), F.expr(f"count_if({is_late}) as late_taps")
        )

    unmatched_taps = taps_on_unknown_floors(history.taps, history.floors)
    no_badge_taps = history.local_taps.filter("emp_id is null")
    dropped = count_taps(
        unmatched_taps, "local_date", F.lit("unknown_floor").alias("outcome")
    ).union(count_taps(no_badge_taps, "filed_date", F.lit("no_badge").alias("outcome")))

    business_day = F.col("business_date").alias("local_date")
    badge_days = count_taps(history.dated_taps, "filed_date", "emp_id", business_day)
    staff = schedules.join(
        allocations.selectExpr(*UNIT_KEY, "true as is_allocated"), UNIT_KEY, "left"
    )
    outcome = (
        F.when(F.col("office_weekdays").isNull(), "unknown_badge")
        .when(away_label().isin(*taxonomy.NOT_EMPLOYED), "not_employed")
        .when(away_label().isNotNull(), "planned_absence")
        .when(F.col("is_allocated").isNull(), "no_allocation")
        .otherwise("counted")
    )
    enriched_days = evidence_on_date(
        lookup(badge_days, staff.hint("merge"), ["emp_id"], "left")
    )
    return (
        dropped.union(enriched_days.select("tapped", outcome, "taps", "late_taps"))
        .groupBy(F.col("tapped").alias("workplace_code"), "outcome")
        .agg(F.sum("taps").alias("taps"), F.sum("late_taps").alias("late_taps"))
    )
