"""Queries that replay history through each streaming job in batches, restarting between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskledger.operators.conflicts import CONFLICT_MINUTES
from deskledger.operators.exits import EXIT_TIMEOUT_HOURS
from deskledger.operators.sessions import IDLE_MINUTES
from deskledger.runtime import core_count
from deskledger.sources.readers import Sources
from deskledger.sources.store import Store
from deskledger.streaming.attendance import LiveNoShowWatchList, LiveUnitDemand
from deskledger.streaming.base import StreamJob
from deskledger.streaming.bookings import LiveUnusedBookings
from deskledger.streaming.conflicts import LiveBadgeConflicts
from deskledger.streaming.doors import LiveFloorTraffic, LiveVisits
from deskledger.streaming.exits import LiveMissingExits
from deskledger.streaming.ingest import TapIngest
from deskledger.streaming.periods import LiveUsePeriods
from deskledger.streaming.replay import replay


def _replay_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    store = Store.scratch(spark, "stream")
    return replay(
        job(store.path("feed"), store, Sources.open(spark, data_dir), **options)
    )


def stream_tap_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the tap feed, and count the accepted and quarantined taps per UTC date."""
    return _replay_job(TapIngest, spark, data_dir)


def stream_daily_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each badge's daily visit from the tap stream."""
    return _replay_job(LiveVisits, spark, data_dir)


def stream_unit_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute desks in use per unit and day from the tap stream."""
    return _replay_job(LiveUnitDemand, spark, data_dir)


def stream_floor_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count entries and exits per floor and local hour from the tap stream."""
    return _replay_job(LiveFloorTraffic, spark, data_dir)


def stream_floor_use_periods(
    spark: SparkSession, data_dir: str, gap_minutes: float = IDLE_MINUTES
) -> DataFrame:
    """Track sessions and idle gaps per floor, extending and merging sessions as taps arrive."""
    return _replay_job(LiveUsePeriods, spark, data_dir, gap_minutes=gap_minutes)


def stream_unused_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally detect unused desk bookings from the booking and tap streams."""
    return _replay_job(LiveUnusedBookings, spark, data_dir)


def stream_recurring_no_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the recurring no-show watch list from the tap stream."""
    return _replay_job(LiveNoShowWatchList, spark, data_dir)


def stream_missing_exits(
    spark: SparkSession, data_dir: str, hours: float = EXIT_TIMEOUT_HOURS
) -> DataFrame:
    """Incrementally detect entries with no exit within ``hours`` from the tap stream."""
    options = {"hours": hours, "state_partitions": core_count(spark)}
    return _replay_job(LiveMissingExits, spark, data_dir, **options)


def stream_badge_conflicts(
    spark: SparkSession, data_dir: str, minutes: float = CONFLICT_MINUTES
) -> DataFrame:
    """Incrementally detect badges tapped at two workplaces implausibly close in time."""
    options = {"minutes": minutes, "state_partitions": core_count(spark)}
    return _replay_job(LiveBadgeConflicts, spark, data_dir, **options)
