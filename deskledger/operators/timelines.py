"""Employee timelines: one row per employee, with daily facts stored as arrays.

The employee-by-date panel is the largest dataset here, so it is never joined or shuffled. Each kind
of fact is collected into an array indexed by day offset from the start of the period, giving
constant-time lookups. Joins and shuffles operate on these compact rows, and :func:`employee_days`
explodes them into the panel within the task that consumes it.

Spark's size estimates assume a collected array has one element, so the joins here use a ``merge``
hint to avoid broadcasting a side that grows with the roster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from deskledger.functions.dates import parse_weekdays
from deskledger.operators import spans
from deskledger.period import Period
from deskledger.sources.readers import Sources
from deskledger.sources.schemas import EMPLOYEE_DAY_KEY, FLOOR_KEY

# Maps each timeline array column to its daily flag column.
_FLAGS = {
    "holiday_dates": "is_public_holiday",
    "leave_dates": "is_on_leave",
    "travel_dates": "is_on_travel",
    "assignment_dates": "is_on_assignment",
    "booking_dates": "has_desk_booking",
}


def roster_office_weekdays(roster: DataFrame) -> DataFrame:
    """Return one row per employee and scheduled team office weekday (Monday is 0)."""
    weekdays = F.explode(parse_weekdays("team_scheduled_weekdays"))
    return roster.select("emp_id", weekdays.alias("team_weekday"))


def _day_indexed_array(dates: Column, values: Column, first_date: Column) -> Column:
    """Build an array indexed by day offset from ``first_date``, with nulls for missing days.

    ``dates`` must be distinct, sorted ascending, and on or after ``first_date``.
    """
    previous_dates = F.slice(F.array_prepend(dates, first_date - 1), 1, F.size(dates))
    day_gaps = F.zip_with(dates, previous_dates, F.datediff)
    padded_values = F.zip_with(
        day_gaps, values, lambda gap, value: F.array_insert(F.array(), gap, value)
    )
    return F.flatten(padded_values)


def _collect_day_flags(date_col: Column, period: Period) -> Column:
    """Aggregate dates within the period into a day-indexed array that is true on those dates."""
    dates = F.sort_array(F.collect_set(date_col))
    return _day_indexed_array(
        dates, F.array_repeat(F.lit(True), F.size(dates)), period.bounds()[0]
    )


def _collect_employee_dates(sources: Sources, period: Period) -> DataFrame:
    """Collect each employee's leave, travel, assignment and desk booking flags for the period."""
    bookings = sources["desk_bookings"].filter(spans.IS_EFFECTIVE["desk_bookings"])
    bookings = bookings.filter(period.covers("booking_date"))
    days_by_kind = {
        "leave_dates": spans.days_on_leave(sources["leave_requests"], period),
        "travel_dates": spans.days_travelling(sources["travel_bookings"], period),
        "assignment_dates": spans.days_posted(sources["assignments"], period),
        "booking_dates": bookings.withColumnRenamed("booking_date", "local_date"),
    }
    tagged_dfs = (
        df.selectExpr(*EMPLOYEE_DAY_KEY, f"'{kind}' as kind")
        for kind, df in days_by_kind.items()
    )
    flag_aggs = (
        _collect_day_flags(
            F.expr(f"if(kind = '{kind}', local_date, null)"), period
        ).alias(kind)
        for kind in days_by_kind
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy("emp_id").agg(*flag_aggs)


def employee_schedules(sources: Sources, period: Period) -> DataFrame:
    """Build a timeline for each roster employee from the sources other than taps."""
    holidays = (
        sources["public_holidays"]
        .filter(period.covers("holiday_date"))
        .groupBy("country")
        .agg(_collect_day_flags(F.col("holiday_date"), period).alias("holiday_dates"))
    )
    first_date, last_date = period.bounds()
    return (
        sources["hr_roster"]
        .join(sources["estate_floor"].select(*FLOOR_KEY, "country"), FLOOR_KEY, "left")
        .join(holidays, "country", "left")
        .join(_collect_employee_dates(sources, period).hint("merge"), "emp_id", "left")
        .withColumns(
            {
                "office_weekdays": parse_weekdays("team_scheduled_weekdays"),
                "first_date": first_date,
                "last_date": last_date,
            }
        )
        .drop("team_scheduled_weekdays")
    )


def attach_daily_facts(
    timelines: DataFrame, facts: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a fact table with one row per ``emp_id`` and ``local_date`` onto the timelines.

    Each non-key column becomes a day-indexed array. Once exploded, it is null on days with no fact.
    """
    value_cols = facts.drop(*EMPLOYEE_DAY_KEY).columns
    sorted_facts = F.sort_array(F.collect_list(F.struct("local_date", *value_cols)))
    employee_facts = facts.groupBy("emp_id").agg(sorted_facts.alias("facts"))
    facts_in_period = F.expr(
        "filter(facts, fact -> fact.local_date between first_date and last_date)"
    )
    dates = F.col("facts.local_date")
    first_date = F.col("first_date")
    return (
        timelines.join(employee_facts.hint("merge"), "emp_id", how)
        .withColumn("facts", facts_in_period)
        .withColumns(
            {
                name: _day_indexed_array(dates, F.col("facts")[name], first_date)
                for name in value_cols
            }
        )
        .drop("facts")
    )


def evidence_on_date(dated_timelines: DataFrame) -> DataFrame:
    """Extract the flags and facts for each row's ``local_date`` from its timeline arrays."""
    daily_exprs = {
        "weekday_mon0": "weekday(local_date)",
        "is_team_office_day": "array_contains(office_weekdays, weekday(local_date)) is true",
    }
    day_offset = "datediff(local_date, first_date)"
    for array_col, flag_col in _FLAGS.items():
        daily_exprs[flag_col] = f"get({array_col}, {day_offset}) is true"
    for field in dated_timelines.drop("office_weekdays", *_FLAGS).schema:
        if isinstance(field.dataType, ArrayType):
            daily_exprs[field.name] = f"get(`{field.name}`, {day_offset})"
    days = dated_timelines.withColumns(
        {name: F.expr(sql) for name, sql in daily_exprs.items()}
    )
    return days.drop(*_FLAGS, "first_date", "last_date")


def employee_days(timelines: DataFrame) -> DataFrame:
    """Explode timelines into one row per employee and date, with that day's flags and facts."""
    return evidence_on_date(
        timelines.selectExpr(
            "*", "explode(sequence(first_date, last_date)) as local_date"
        )
    )
