"""Find conflicting records: overlapping absences, and desk bookings or visits during an absence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskledger.operators.intervals import overlap_join
from deskledger.operators.spans import IS_EFFECTIVE
from deskledger.runtime import materialize
from deskledger.sources.readers import Sources


def collect_absences(sources: Sources) -> DataFrame:
    """Union and deduplicate approved leave, confirmed trips and assignments.

    Returns ``emp_id`` and an ``absence`` struct that sorts by precedence: first by kind (leave,
    travel, assignment), then by earliest request time (nulls last), then by lowest ID.
    """
    source_specs = (
        ("leave", "leave_requests", "applied_ts", "leave_id", "start_date", "end_date"),
        (
            "travel",
            "travel_bookings",
            "null",
            "booking_id",
            "depart_date",
            "return_date",
        ),
        (
            "assignment",
            "assignments",
            "null",
            "assignment_id",
            "start_date",
            "end_date",
        ),
    )
    leave, travel, assignments = (
        sources[table]
        .filter(IS_EFFECTIVE.get(table, "true"))
        .selectExpr(
            "emp_id",
            f"struct({rank} as rank, {request_ts} is null as is_undated, "
            f"cast({request_ts} as timestamp_ntz) as made, {id_col} as id, '{kind}' as kind, "
            f"{start_col} as first, {end_col} as last) as absence",
        )
        for rank, (kind, table, request_ts, id_col, start_col, end_col) in enumerate(
            source_specs
        )
    )
    return materialize(leave.union(travel).union(assignments).distinct())


def _epoch_day_span(start_col: str, end_col: str) -> tuple[Column, Column]:
    return F.unix_date(start_col), F.unix_date(end_col)


def absence_clashes(absences: DataFrame) -> DataFrame:
    """Return each employee's overlapping pairs of absences from :func:`collect_absences`.

    The ``winner_*`` columns identify the absence that takes precedence.
    """
    winners, losers = (absences.toDF("emp_id", role) for role in ("winner", "loser"))
    spans = (
        _epoch_day_span(f"{role}.first", f"{role}.last") for role in ("winner", "loser")
    )
    return (
        overlap_join(winners, losers, ["emp_id"], *spans)
        .filter("winner < loser")
        .selectExpr(
            "emp_id",
            "winner.kind as winner_kind",
            "winner.id as winner_id",
            "loser.kind as loser_kind",
            "loser.id as loser_id",
            "greatest(winner.first, loser.first) as overlap_start",
            "least(winner.last, loser.last) as overlap_end",
            "datediff(overlap_end, overlap_start) + 1L as overlap_days",
        )
    )


def _join_covering_absence(
    df: DataFrame, date_col: str, absences: DataFrame
) -> DataFrame:
    """Inner join distinct rows to the employee's highest-precedence absence covering their date."""
    spans = _epoch_day_span(date_col, date_col), _epoch_day_span(
        "absence.first", "absence.last"
    )
    matched = (
        overlap_join(df, absences, ["emp_id"], *spans)
        .groupBy(df.columns)
        .agg(F.min("absence").alias("absence"))
    )
    return matched.selectExpr(
        *df.columns, "absence.kind absence_kind", "absence.id absence_id"
    )


def bookings_during_absence(bookings: DataFrame, absences: DataFrame) -> DataFrame:
    """Return confirmed desk bookings that could be released because the employee is absent."""
    confirmed = bookings.filter(IS_EFFECTIVE["desk_bookings"])
    columns = ("booking_id", "emp_id", "workplace_code", "floor", "booking_date")
    return _join_covering_absence(confirmed.select(*columns), "booking_date", absences)


def visits_during_absence(visits: DataFrame, absences: DataFrame) -> DataFrame:
    """Return visits during an absence. These use desks but are not counted in any unit's demand."""
    visit_hours = materialize(visits.select("emp_id", "local_date", "hours_present"))
    return _join_covering_absence(visit_hours, "local_date", absences)
