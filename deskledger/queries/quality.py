"""Data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskledger.operators.local_time import localize
from deskledger.operators.spans import leave_days
from deskledger.plans.estate import Estate
from deskledger.quality import audits, values
from deskledger.quality.checks import record_checks
from deskledger.runtime import materialize
from deskledger.sources.readers import Sources, read_source, read_truth
from deskledger.sources.schemas import EMPLOYEE_DAY_KEY
from deskledger.sources.store import Store


def check_source_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the null, allowed-value and range rules in all ten sources."""
    return values.check_source_values(Sources.open(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness in each keyed source and each derived daily dataset."""
    estate = Estate.open(spark, data_dir)
    leave = leave_days(estate.sources["leave_requests"])
    derived = {
        "leave_days": values.check_key(leave, ["emp_id", "leave_date"]),
        "label_employee_days": values.check_key(estate.labelled_days, EMPLOYEE_DAY_KEY),
    }
    return values.check_source_keys(estate.sources).union(
        values.union_findings(derived, "dataset")
    )


def check_seat_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each team's seat shares sum to one."""
    return values.check_seat_shares(read_source(spark, data_dir, "team_seating"))


def orphan_allocations(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Find allocated units missing from the demand model. Their count is a blocking check."""
    sources = Sources.open(spark, data_dir)
    # A single tap makes the calendar non-empty, which gives every staffed unit demand rows.
    has_no_dates = localize(sources["badge_taps"], sources["estate_floor"]).isEmpty()
    roster = sources["hr_roster"].limit(0) if has_no_dates else sources["hr_roster"]
    orphans = materialize(audits.orphan_allocations(sources["desk_allocation"], roster))
    record_checks(
        Store.scratch(spark, "audit"), [audits.check_orphans(orphans)], enforce
    )
    return orphans


def audit_label_invariants(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Validate computed and ground truth labels against the precedence and evidence rules."""
    estate = Estate.open(spark, data_dir)
    days = estate.labelled_days_with(read_truth(spark, data_dir, "employee_day_truth"))
    findings = materialize(audits.audit_labels(days, estate.settings.rules))
    checks = audits.label_checks(findings)
    checks.append(audits.check_business_dates(estate.history.dated_taps))
    record_checks(Store.scratch(spark, "audit"), checks, enforce)
    return findings.filter("rule != 'class'")


def reconcile_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw taps with desk demand, reporting drop reasons and late-arriving tap counts."""
    estate = Estate.open(spark, data_dir)
    allocations = estate.sources["desk_allocation"]
    return audits.reconcile_taps(estate.history, estate.schedules, allocations)
