"""Queries over the badge tap feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from deskledger.operators import (
    breaks,
    conflicts,
    exits,
    marts,
    occupancy,
    sessions,
    shared_desks,
)
from deskledger.operators.presence import TAP_COLUMNS
from deskledger.period import Period
from deskledger.plans.tap_history import TapHistory
from deskledger.quality.outages import feed_outages
from deskledger.runtime import materialize, task_count
from deskledger.settings import LabelRules
from deskledger.sources.landing import write_table
from deskledger.sources.readers import read_source, read_tap_folders
from deskledger.sources.store import Store


def read_tap_partitions(
    spark: SparkSession, data_dir: str, filed: Period | None = None
) -> DataFrame:
    """Summarize taps per site over a range of partition dates, by default the latest seven."""
    landing = Store.scratch(spark, "landing")
    taps = read_source(spark, data_dir, "badge_taps")
    write_table(landing, "badge_taps", taps)
    if filed is None:
        latest_date = Period.spanning(taps, "local_date").last
        filed = Period(latest_date and latest_date - timedelta(days=6), latest_date)
    return occupancy.deliveries_per_site(read_tap_folders(spark, landing.root, filed))


def localize_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taps on registered floors, converted to each floor's local time."""
    history = TapHistory.open(spark, data_dir)
    return history.local_taps.select(*TAP_COLUMNS, "city", "region", "country")


def tap_business_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tap its preceding entry's business date, so a night shift counts as one day."""
    history = TapHistory.open(spark, data_dir, arrivals=False)
    return history.dated_taps.select(*TAP_COLUMNS, "business_date")


def daily_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one visit per badge and business day, with dwell time and arrival location."""
    return TapHistory.open(spark, data_dir).visits


def reporting_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date from the first tap to the last, with weekday and ISO week."""
    local_taps = TapHistory.open(spark, data_dir).local_taps
    return marts.reporting_calendar(spark, Period.spanning(local_taps, "local_date"))


def floor_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each floor's daily peak occupancy with its desk capacity."""
    history = TapHistory.open(spark, data_dir)
    num_tasks = task_count(history.badge_days.rows, history.badge_days.count)
    return occupancy.floor_peak_occupancy(history.visits, history.floors, num_tasks)


def approx_distinct_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct badge count per workplace, city and region."""
    return occupancy.approx_distinct_badges(TapHistory.open(spark, data_dir).local_taps)


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dwell time quantiles per city and weekday to assess the short-visit threshold."""
    history = TapHistory.open(spark, data_dir)
    threshold = LabelRules().short_visit_hours
    return occupancy.approx_dwell_quantiles(history.visits, history.floors, threshold)


def shared_desk_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each workplace's shared desks with daily bookings, actual arrivals and walk-ins."""
    history = TapHistory.open(spark, data_dir)
    return shared_desks.shared_desk_demand(
        materialize(history.visits.select("emp_id", "local_date", "tap_workplace")),
        read_source(spark, data_dir, "desk_bookings"),
        read_source(spark, data_dir, "hr_roster"),
        marts.workplace_dimension(history.floors),
        history.period,
    )


def tap_feed_outages(spark: SparkSession, data_dir: str, **limits: float) -> DataFrame:
    """Find days when a site's taps missed their deadline, and who appeared absent as a result."""
    roster = read_source(spark, data_dir, "hr_roster")
    return feed_outages(TapHistory.open(spark, data_dir).local_taps, roster, **limits)


def missing_exits(
    spark: SparkSession, data_dir: str, hours: float = exits.EXIT_TIMEOUT_HOURS
) -> DataFrame:
    """Find entries with no exit within ``hours``, whose visit durations are understated."""
    return exits.missing_exits(TapHistory.open(spark, data_dir).local_taps, hours)


def badge_conflicts(
    spark: SparkSession, data_dir: str, minutes: float = conflicts.CONFLICT_MINUTES
) -> DataFrame:
    """Find badges tapped at two workplaces within ``minutes``, a sign of sharing or cloning."""
    return conflicts.badge_conflicts(
        TapHistory.open(spark, data_dir).local_taps, minutes
    )


def floor_use_periods(
    spark: SparkSession, data_dir: str, gap_minutes: float = sessions.IDLE_MINUTES
) -> DataFrame:
    """Sessionize each floor's taps and report the idle gaps between sessions."""
    return sessions.floor_use_periods(
        TapHistory.open(spark, data_dir).local_taps, gap_minutes
    )


def floor_idle_time(
    spark: SparkSession, data_dir: str, gap_minutes: float = sessions.IDLE_MINUTES
) -> DataFrame:
    """Compute each floor's share of time without door activity and its longest idle gap."""
    floors = read_source(spark, data_dir, "estate_floor")
    return sessions.floor_idle_time(
        floor_use_periods(spark, data_dir, gap_minutes), floors
    )


def visit_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every badge exit followed by a re-entry on the same business day."""
    return breaks.visit_breaks(
        TapHistory.open(spark, data_dir, arrivals=False).dated_taps
    )


def net_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit hours net of breaks, flagging visits that need them to count as attendance."""
    history = TapHistory.open(spark, data_dir, arrivals=False)
    break_periods = breaks.visit_breaks(history.dated_taps)
    return breaks.net_presence(
        history.visits, break_periods, LabelRules().short_visit_hours
    )
