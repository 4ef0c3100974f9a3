"""Employee-day queries: attendance evidence, labels and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskledger.functions.numbers import ratio
from deskledger.operators import (
    clashes,
    class_mix,
    labels,
    marts,
    spans,
    spells,
    timelines,
)
from deskledger.plans.estate import Estate
from deskledger.plans.tap_history import TapHistory
from deskledger.settings import LabelRules, Settings
from deskledger.sources.readers import Sources, read_source
from deskledger.sources.schemas import EMPLOYEE_DAY_KEY
from deskledger.sources.store import Store


def roster_office_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employee and team office weekday."""
    return timelines.roster_office_weekdays(read_source(spark, data_dir, "hr_roster"))


def leave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode approved leave into employee-days, keeping one request per day."""
    return spans.leave_days(read_source(spark, data_dir, "leave_requests"))


def travel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode confirmed business trips into employee-days, keeping one trip per day."""
    return spans.travel_days(read_source(spark, data_dir, "travel_bookings"))


def assignment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode assignments to other cities into employee-days, keeping one assignment per day."""
    return spans.assignment_days(read_source(spark, data_dir, "assignments"))


def employee_day_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employee and date, with the attendance evidence from all sources."""
    sources = Sources.open(spark, data_dir)
    history = TapHistory.of(sources)
    visit_cols = ["hours_present", "tap_workplace", "tap_floor"]
    leave = spans.leave_days(sources["leave_requests"], history.period)
    staff = timelines.employee_schedules(sources, history.period)
    staff = timelines.attach_daily_facts(
        staff, history.visits.select(*EMPLOYEE_DAY_KEY, *visit_cols)
    )
    staff = timelines.attach_daily_facts(
        staff, leave.selectExpr("emp_id", "leave_date as local_date", "leave_type")
    )
    return timelines.employee_days(staff).selectExpr(
        *EMPLOYEE_DAY_KEY,
        "weekday_mon0",
        "country",
        "is_team_office_day",
        "is_public_holiday",
        "is_on_leave",
        "leave_type",
        "is_on_travel",
        "is_on_assignment",
        "has_desk_booking",
        "hours_present is not null as attended",
        *visit_cols,
    )


def first_pass_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each employee-day using only that day's evidence."""
    return Estate.open(spark, data_dir).first_pass_days.select(
        *EMPLOYEE_DAY_KEY, "label_first_pass"
    )


def weekday_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's usual office weekdays and whether they differ from the team's."""
    return Estate.open(spark, data_dir).weekday_patterns


def rolling_no_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling no-show counts and rates over each employee's last ten expected office days."""
    expected_days = Estate.open(spark, data_dir).labelled_days.filter("is_expected")
    count_cols = ["no_shows_in_window", "office_days_in_window"]
    rate = ratio(*count_cols).alias("no_show_rate_in_window")
    return expected_days.select(
        *EMPLOYEE_DAY_KEY, "office_day_seq", "is_no_show", *count_cols, rate
    )


def team_no_show_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's no-show rate, the baseline for detecting recurring absence."""
    return labels.team_no_show_rates(Estate.open(spark, data_dir).attendance_records)


def label_employee_days(
    spark: SparkSession,
    data_dir: str,
    rules: LabelRules | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign exactly one of the 13 labels to each employee-day and publish the table."""
    estate = Estate.open(spark, data_dir, Settings(rules=rules or LabelRules()))
    store = Store(spark, output_dir) if output_dir else Store.scratch(spark, "labels")
    days = estate.labelled_days.select(labels.LABEL_COLUMNS)
    store.replace("label_employee_days", days)
    return store.read("label_employee_days", days.schema.toDDL())


def segmentation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employee-days by date, unit and label."""
    return marts.segmentation_daily(Estate.open(spark, data_dir).labelled_days)


def employee_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employee with their inferred working pattern."""
    estate = Estate.open(spark, data_dir)
    return marts.employee_dimension(
        estate.sources["hr_roster"], estate.weekday_patterns
    )


def label_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employee-days by class and label, with subtotals."""
    return class_mix.label_breakdown(Estate.open(spark, data_dir).labelled_days)


def daily_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each date's employee-days by class: attended, planned and optimizable."""
    return class_mix.daily_class_mix(Estate.open(spark, data_dir).labelled_days)


def weekly_class_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly class shares and the week-over-week change in avoidable absence."""
    return class_mix.weekly_class_trend(Estate.open(spark, data_dir).labelled_days)


def city_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each city's unused desks by planned and avoidable absence."""
    estate = Estate.open(spark, data_dir)
    return class_mix.city_class_mix(estate.labelled_days, estate.demand)


def department_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up attendance at each level of the organisation, comparing each node with its parent."""
    return class_mix.department_rollup(Estate.open(spark, data_dir).labelled_days)


def absence_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each employee's overlapping leave, trips and assignments, and which takes precedence."""
    return clashes.absence_clashes(
        clashes.collect_absences(Sources.open(spark, data_dir))
    )


def bookings_during_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return desk bookings that fall within the employee's recorded absence."""
    sources = Sources.open(spark, data_dir)
    return clashes.bookings_during_absence(
        sources["desk_bookings"], clashes.collect_absences(sources)
    )


def visits_during_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits during a recorded absence, which use desks but are excluded from demand."""
    estate = Estate.open(spark, data_dir)
    return clashes.visits_during_absence(
        estate.history.visits, clashes.collect_absences(estate.sources)
    )


def absence_spells(
    spark: SparkSession, data_dir: str, max_gap_days: int = spells.MAX_GAP_DAYS
) -> DataFrame:
    """Merge each employee's leave, trips and assignments into continuous absence intervals."""
    return spells.absence_spells(
        clashes.collect_absences(Sources.open(spark, data_dir)), max_gap_days
    )


def lendable_desks(
    spark: SparkSession, data_dir: str, min_days: int = spells.MIN_LENDING_DAYS
) -> DataFrame:
    """Return the periods in which each unit could lend out desks freed by long absences."""
    sources = Sources.open(spark, data_dir)
    absences = clashes.collect_absences(sources)
    return spells.lendable_desks(
        absences, sources["hr_roster"], sources["desk_allocation"], min_days
    )
