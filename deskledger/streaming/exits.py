"""Streaming detection of entries with no matching exit within the timeout."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from deskledger.functions.dates import MICROSECOND, epoch_micros, from_epoch_micros
from deskledger.functions.numbers import sum_or_zero
from deskledger.operators import exits
from deskledger.operators.exits import (
    BADGE_SITE_KEYS,
    BADGE_SLOT_KEYS,
    EXIT_TIMEOUT_HOURS,
)
from deskledger.operators.joins import estimate_row_bytes, sparse_lookup
from deskledger.operators.presence import IS_ENTRY
from deskledger.period import dates_around
from deskledger.runtime import task_function
from deskledger.sources.incremental import BatchLog, BatchNotes, KeyedTable
from deskledger.streaming import waiting_entries
from deskledger.streaming.base import StatefulJob

# Rows with ``entry_taps`` are overdue entries. The other rows hold a badge's first and last exit in
# a slot or, if the badge is null, the first and last entry across all badges.
_EVENT_SCHEMA = (
    "emp_id string, workplace_code string, first_ts timestamp_ntz, last_ts timestamp_ntz, "
    "floor bigint, entry_taps bigint, utc_date date"
)


class LiveMissingExits(StatefulJob):
    """Incrementally maintains ``exits.missing_exits`` over all taps.

    An entry stays in Spark's keyed state until an exit removes it or an event-time timeout emits it
    as overdue, whether or not its badge taps again. So the state holds only the people currently
    on site, and an entry that is closed normally is never stored.

    The state key is a time slot (one day, or the timeout if longer) and a hash bucket (``lane``) of
    badge and workplace. This spreads a badge shared by all front desks over all keys, avoiding skew.

    State is evicted, but arbitrarily late taps are still handled. The first and last exit per badge
    and slot are logged. An overdue entry is reported only if none of those closes it, and is
    deleted if a matching exit arrives later.
    """

    def __init__(self, *args, hours: float = EXIT_TIMEOUT_HOURS, **kwargs) -> None:
        super().__init__(*args, **kwargs)
        self.allowed = exits.exit_timeout(hours)
        self._events = BatchLog(self.store, "exit_events", _EVENT_SCHEMA, "utc_date")
        self._clock = BatchNotes(self.store, "latest_tap")

    @property
    def rule(self) -> str:
        return f"an exit within {self.allowed}"

    @property
    def logs(self) -> list[BatchLog]:
        return [self._events]

    @property
    def table(self) -> KeyedTable:
        schema = (
            "emp_id string, workplace_code string, entry_ts_utc timestamp_ntz, floor bigint, "
            "entry_taps bigint"
        )
        key_columns = [*BADGE_SITE_KEYS, "entry_ts_utc"]
        return KeyedTable(
            self.store, "missing_exits", schema, key_columns, "entry_ts_utc"
        )

    def _overdue(self, taps: DataFrame) -> DataFrame:
        # Spark drops rows behind the watermark unless their event time is null. So duplicate each
        # tap: one copy advances the watermark and is filtered out, the other has a null event time.
        event_time = F.explode(F.array(F.timestamp_micros("micros"), F.lit(None)))
        timeout_micros = self.allowed // MICROSECOND
        slot_micros = max(self.allowed, timedelta(days=1)) // MICROSECOND
        slots_expr = f"sequence((micros - if(is_entry, 0, {timeout_micros})) div {slot_micros}, micros div {slot_micros})"
        bucket = F.pmod(F.xxhash64(*BADGE_SITE_KEYS), F.lit(self.state_partitions))
        update_state = task_function(waiting_entries.watch)
        return (
            taps.withColumn("micros", epoch_micros("tap_ts_utc"))
            .withColumn("clock", event_time)
            .withWatermark("clock", "0 seconds")
            .where("clock is null")
            .select(
                *waiting_entries.COLUMN_DTYPES,
                "is_entry",
                "clock",
                bucket.alias("lane"),
            )
            .withColumn("slot", F.explode(F.expr(slots_expr)))
            .groupBy("lane", "slot")
            .applyInPandasWithState(
                lambda key, pdf_iter, state: update_state(
                    timeout_micros, pdf_iter, state
                ),
                waiting_entries.ENTRY_SCHEMA,
                waiting_entries.STATE_SCHEMA,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
            .select(
                *BADGE_SITE_KEYS,
                "floor",
                from_epoch_micros(F.col("micros")).alias("tap_ts_utc"),
            )
        )

    def stream(self) -> DataFrame:
        taps = (
            super()
            .stream()
            .where("emp_id is not null")
            .withColumn("is_entry", F.expr(IS_ENTRY))
        )
        exit_key_exprs = (
            f"if(is_entry, null, {name}) as {name}" for name in BADGE_SITE_KEYS
        )
        overdue = self._overdue(taps).withColumn("entry_taps", F.lit(1))
        return overdue.unionByName(taps.selectExpr(*exit_key_exprs, "tap_ts_utc"), True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        entry_ts = F.expr("if(entry_taps = 1, tap_ts_utc, null) as entry")
        events = batch_df.groupBy(
            *BADGE_SITE_KEYS, exits.slot_of("tap_ts_utc", self.allowed), entry_ts
        ).agg(
            F.min("tap_ts_utc").alias("first_ts"),
            F.max("tap_ts_utc").alias("last_ts"),
            F.min("floor").alias("floor"),
            F.sum("entry_taps").alias("entry_taps"),
            F.min("tap_ts_utc").cast("date").alias("utc_date"),
        )
        logged_events = self.record(
            self._events, batch_id, events.drop("slot", "entry")
        )
        dates, latest_ts = logged_events.agg(
            F.collect_set("utc_date"), F.max("last_ts")
        ).first()
        if not dates or self.table.includes(batch_id):
            return
        if previous_iso := self._clock.before(batch_id):
            # The watermark has millisecond precision, so an entry may have been emitted early.
            previous_ts = datetime.fromisoformat(previous_iso)
            dates = [*dates, previous_ts.date()]
            latest_ts = max(latest_ts, previous_ts)
        self._clock.write(batch_id, latest_ts.isoformat())
        self._relist(batch_id, dates_around(dates, self.allowed), latest_ts)

    def _relist(self, batch_id: int, dates: set, latest_ts: datetime) -> None:
        """Re-evaluate the overdue entries on ``dates`` against exits logged around those dates."""
        entries = (
            self._events.read(dates)
            .where("entry_taps > 0")
            .groupBy(*BADGE_SITE_KEYS, F.col("first_ts").alias("entry_ts_utc"))
            .agg(F.min("floor").alias("floor"), F.sum("entry_taps").alias("entry_taps"))
        )
        entry_slots = entries.select(
            *BADGE_SITE_KEYS, exits.slot_of("entry_ts_utc", self.allowed)
        )
        (size_bytes,) = entry_slots.agg(
            sum_or_zero(estimate_row_bytes(*BADGE_SLOT_KEYS))
        ).first()
        candidate_exits = (
            self._events.read(dates_around(dates, self.allowed))
            .where("entry_taps is null")
            .withColumn("tap_ts_utc", F.explode(F.array("first_ts", "last_ts")))
        )
        exit_bounds = exits.exit_bounds_by_slot(candidate_exits, self.allowed)
        exit_bounds = sparse_lookup(
            exit_bounds, entry_slots, BADGE_SLOT_KEYS, "left_semi", size_bytes
        )
        overdue = exits.overdue_entries(entries, exit_bounds, self.allowed, latest_ts)
        self.table.revise(batch_id, self.table.read(dates), overdue)
