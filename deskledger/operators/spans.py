"""Explode leave, travel and assignment date spans into daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.period import Period
from deskledger.sources.schemas import EMPLOYEE_DAY_KEY

# Status filter for each source's effective records. Matching is case- and whitespace-sensitive.
IS_EFFECTIVE = {
    "leave_requests": "status <=> 'approved'",
    "travel_bookings": "booking_status <=> 'confirmed'",
    "desk_bookings": "status <=> 'confirmed'",
}


def explode_spans_to_days(
    spans: DataFrame, start_col: str, end_col: str, period: Period | None = None
) -> DataFrame:
    """Explode each span into one row per ``local_date``, ``start_col`` to ``end_col`` inclusive.

    Open-ended and reversed spans are dropped. Spans are clipped to ``period`` before exploding.
    """
    start, end = F.col(start_col), F.col(end_col)
    spans = spans.filter(start <= end)
    if period is not None:
        period_start, period_end = period.bounds()
        spans = spans.filter((end >= period_start) & (start <= period_end))
        start = F.greatest(start, period_start)
        end = F.least(end, period_end)
    return spans.withColumn("local_date", F.explode(F.sequence(start, end)))


def days_on_leave(requests: DataFrame, period: Period | None = None) -> DataFrame:
    approved = requests.filter(IS_EFFECTIVE["leave_requests"])
    return explode_spans_to_days(approved, "start_date", "end_date", period)


def days_travelling(trips: DataFrame, period: Period | None = None) -> DataFrame:
    confirmed = trips.filter(IS_EFFECTIVE["travel_bookings"])
    return explode_spans_to_days(confirmed, "depart_date", "return_date", period)


def days_posted(assignments: DataFrame, period: Period | None = None) -> DataFrame:
    return explode_spans_to_days(assignments, "start_date", "end_date", period)


def _deduplicate_days(days: DataFrame, sort_fields: str) -> DataFrame:
    """Deduplicate by employee and date, keeping the first row in ``sort_fields`` order."""
    first_record = F.expr(f"min(struct({sort_fields})) as winner")
    return (
        days.groupBy(EMPLOYEE_DAY_KEY)
        .agg(first_record)
        .select(*EMPLOYEE_DAY_KEY, "winner.*")
    )


def leave_days(requests: DataFrame, period: Period | None = None) -> DataFrame:
    """Return one row per employee and approved leave day, keeping the earliest request."""
    sort_fields = "applied_ts is null as is_undated, applied_ts, leave_id, leave_type"
    return _deduplicate_days(days_on_leave(requests, period), sort_fields).selectExpr(
        "emp_id", "local_date as leave_date", "leave_type", "leave_id"
    )


def travel_days(trips: DataFrame) -> DataFrame:
    """Return one row per employee and confirmed travel day, keeping the lowest booking ID."""
    return _deduplicate_days(
        days_travelling(trips), "booking_id, destination_city"
    ).selectExpr(
        "emp_id", "local_date as travel_date", "destination_city", "booking_id"
    )


def assignment_days(assignments: DataFrame) -> DataFrame:
    """Return one row per employee and assignment day, keeping the lowest assignment ID."""
    return _deduplicate_days(
        days_posted(assignments), "assignment_id, assignment_city"
    ).selectExpr(
        "emp_id", "local_date as assignment_date", "assignment_city", "assignment_id"
    )
