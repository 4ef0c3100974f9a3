"""Detect breaks spent outside the workplace during a visit.

A visit runs from its first tap to its last, so two brief stays in the morning and evening count as
a full day. Only time outside that badge readers confirm is subtracted, so a missing tap never
causes presence to be understated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskledger.functions.dates import epoch_micros, minutes_between
from deskledger.operators.as_of import as_of_join
from deskledger.operators.presence import IS_ENTRY
from deskledger.runtime import materialize
from deskledger.sources.schemas import EMPLOYEE_DAY_KEY

# Skew threshold: badges with more taps have each day split across tasks. Does not affect results.
BUSY_BADGE_TAPS = 50_000


def _aggregate_taps_by_timestamp(taps: DataFrame) -> DataFrame:
    return taps.groupBy(*EMPLOYEE_DAY_KEY, "tap_ts_local").agg(
        F.expr(
            "if(every(direction <=> 'out'), min(workplace_code), null) as left_workplace"
        ),
        F.expr(f"min(if({IS_ENTRY}, workplace_code, null)) as back_workplace"),
    )


def _entries_by_day(taps: DataFrame) -> DataFrame:
    """Pair each entry with the previous tap timestamp, using one shuffle by badge and day."""
    day_window = Window.partitionBy(EMPLOYEE_DAY_KEY).orderBy("tap_ts_local")
    timestamps = _aggregate_taps_by_timestamp(
        taps.dropna(subset=EMPLOYEE_DAY_KEY).repartition(*EMPLOYEE_DAY_KEY)
    )
    return timestamps.select(
        *EMPLOYEE_DAY_KEY,
        F.lag("tap_ts_local").over(day_window).alias("left_ts"),
        F.lag("left_workplace").over(day_window).alias("left_workplace"),
        F.col("tap_ts_local").alias("back_ts"),
        "back_workplace",
    ).filter("back_workplace is not null and left_ts is not null")


def _entries_by_chunk(taps: DataFrame) -> DataFrame:
    """Skew-tolerant version of :func:`_entries_by_day`, at the cost of several shuffles."""
    timestamps = materialize(_aggregate_taps_by_timestamp(taps))
    prior_taps = timestamps.selectExpr(
        *EMPLOYEE_DAY_KEY, "tap_ts_local as left_ts", "left_workplace"
    )
    entries = timestamps.filter("back_workplace is not null").selectExpr(
        *EMPLOYEE_DAY_KEY, "tap_ts_local as back_ts", "back_workplace"
    )
    join_times = epoch_micros("back_ts") - 1, epoch_micros("left_ts")
    return as_of_join(entries, prior_taps, EMPLOYEE_DAY_KEY, *join_times)


def visit_breaks(dated_taps: DataFrame) -> DataFrame:
    """Return one row per break within a badge's business day, with that day as ``local_date``.

    A break starts at a timestamp whose taps are all exactly ``out`` and ends at the badge's next
    timestamp, provided it has an entry. Times are local and are truncated to the minute for
    ``break_minutes``, consistent with visit hours. Simultaneous taps use the lowest workplace code.
    """
    taps = dated_taps.withColumn("local_date", F.col("business_date"))
    tap_counts = taps.groupBy("emp_id").count()
    skewed_badges = F.broadcast(
        materialize(tap_counts.filter(F.col("count") > BUSY_BADGE_TAPS))
    )
    return (
        _entries_by_day(taps.join(skewed_badges, "emp_id", "left_anti"))
        .unionByName(_entries_by_chunk(taps.join(skewed_badges, "emp_id", "left_semi")))
        .filter("left_workplace is not null")
        .select(
            *EMPLOYEE_DAY_KEY, "left_ts", "left_workplace", "back_ts", "back_workplace"
        )
        .withColumn("break_minutes", minutes_between("left_ts", "back_ts"))
    )


def net_presence(
    visits: DataFrame, breaks: DataFrame, short_visit_hours: float
) -> DataFrame:
    """Return each visit with its :func:`visit_breaks` count and ``hours_inside`` net of breaks.

    ``is_hidden_short_visit`` flags visits that only reach ``short_visit_hours`` including breaks.
    """
    break_totals = breaks.groupBy(EMPLOYEE_DAY_KEY).agg(
        F.count("*").alias("breaks"), F.sum("break_minutes").alias("break_minutes")
    )
    hours_inside = (
        minutes_between("first_tap_ts", "last_tap_ts") - F.col("break_minutes")
    ) / 60
    is_hidden = (hours_inside < short_visit_hours) & (
        F.col("hours_present") >= short_visit_hours
    )
    return (
        visits.join(break_totals, EMPLOYEE_DAY_KEY, "left")
        .fillna(0, ["breaks", "break_minutes"])
        .select(
            *EMPLOYEE_DAY_KEY,
            "hours_present",
            "breaks",
            "break_minutes",
            hours_inside.alias("hours_inside"),
            is_hidden.alias("is_hidden_short_visit"),
        )
    )
