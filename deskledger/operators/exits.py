"""Detect badge entries with no matching exit within a timeout.

An exit matches every entry for the same badge and workplace within the timeout before it. With time
bucketed into slots of that length, an entry is matched if and only if the last exit in its slot is
at or after it, or the first exit in the next slot is within the timeout. Exits therefore reduce to
two timestamps per slot, which aggregate map-side even for a heavily used shared badge, and entries
are never joined to individual exits.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskledger.functions.dates import MICROSECOND, time_slot
from deskledger.operators.joins import lookup
from deskledger.operators.presence import IS_ENTRY

EXIT_TIMEOUT_HOURS = 16
BADGE_SITE_KEYS = ["emp_id", "workplace_code"]
BADGE_SLOT_KEYS = [*BADGE_SITE_KEYS, "slot"]


def exit_timeout(hours: float) -> timedelta:
    if hours < 0:
        raise ValueError(f"the hours allowed must not be negative, not {hours}")
    return timedelta(hours=hours)


def slot_of(timestamp_col: str, timeout: timedelta) -> Column:
    """Bucket a timestamp into a ``slot``. Timestamps in one slot are at most ``timeout`` apart."""
    return time_slot(timestamp_col, timeout + MICROSECOND).alias("slot")


def exit_bounds_by_slot(exits: DataFrame, timeout: timedelta) -> DataFrame:
    """Emit each exit as ``last_exit`` for its own slot and ``next_exit`` for the previous slot."""
    stack_expr = "stack(2, slot, tap_ts_utc, null, slot - 1, null, tap_ts_utc)"
    slotted = exits.select(
        *BADGE_SITE_KEYS, "tap_ts_utc", slot_of("tap_ts_utc", timeout)
    )
    return slotted.selectExpr(
        *BADGE_SITE_KEYS, f"{stack_expr} as (slot, last_exit, next_exit)"
    )


def overdue_entries(
    entries: DataFrame, exit_bounds: DataFrame, timeout: timedelta, now: datetime | None
) -> DataFrame:
    """Return the ``entries`` older than ``timeout`` with no matching exit in ``exit_bounds``."""
    slot_bounds = exit_bounds.groupBy(BADGE_SLOT_KEYS).agg(
        F.max("last_exit").alias("last_exit"), F.min("next_exit").alias("next_exit")
    )
    deadline = F.col("entry_ts_utc") + F.lit(timeout)
    expired = entries.filter(deadline < F.lit(now and str(now)).cast("timestamp_ntz"))
    expired = expired.select("*", slot_of("entry_ts_utc", timeout))
    has_exit = (F.col("last_exit") >= F.col("entry_ts_utc")) | (
        F.col("next_exit") <= deadline
    )
    joined = lookup(expired, slot_bounds, BADGE_SLOT_KEYS, "left")
    return joined.filter(~has_exit.eqNullSafe(True)).select(entries.columns)


def missing_exits(
    local_taps: DataFrame, hours: float = EXIT_TIMEOUT_HOURS
) -> DataFrame:
    """Return one row per badge, workplace and ``entry_ts_utc`` with no exit within ``hours``.

    An entry is only reported once the timeout has been exceeded, using the latest tap of any badge
    as the current time. ``entry_taps`` counts its taps, including duplicates, and ``floor`` is the
    lowest floor among them.
    """
    timeout = exit_timeout(hours)
    taps = local_taps.filter("emp_id is not null")
    (now,) = taps.agg(F.max("tap_ts_utc")).first()
    entries = (
        taps.filter(IS_ENTRY)
        .groupBy(*BADGE_SITE_KEYS, F.col("tap_ts_utc").alias("entry_ts_utc"))
        .agg(F.min("floor").alias("floor"), F.count("*").alias("entry_taps"))
    )
    exit_bounds = exit_bounds_by_slot(taps.filter(f"not {IS_ENTRY}"), timeout)
    return overdue_entries(entries, exit_bounds, timeout, now)
