"""Streaming job that matches desk bookings to badge taps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.functions.numbers import sum_or_zero
from deskledger.operators.joins import lookup, estimate_row_bytes
from deskledger.operators.presence import IS_ENTRY
from deskledger.operators.spans import IS_EFFECTIVE
from deskledger.sources.incremental import BatchLog, KeyedTable
from deskledger.streaming.base import TableJob

_EMPLOYEE_BOOKING_DATE_KEY = ["emp_id", "booking_date"]
_EVENT_SCHEMA = (
    "booking_id string, emp_id string, booking_date date, first_entry_ts timestamp_ntz"
)


class LiveUnusedBookings(TableJob):
    """Tracks every confirmed booking with the employee's first entry that day, if any.

    A stream-stream outer join would need a watermark and so would drop late rows. Instead, both
    sides are logged and each batch recomputes the employee-days that it affects.
    """

    feeds = ("desk_bookings", "badge_taps")

    @property
    def _events(self) -> BatchLog:
        return BatchLog(self.store, "booking_events", _EVENT_SCHEMA, "booking_date")

    @property
    def logs(self) -> list[BatchLog]:
        return [self._events]

    @property
    def table(self) -> KeyedTable:
        schema = f"{_EVENT_SCHEMA}, is_unused boolean"
        return KeyedTable(
            self.store, "bookings", schema, ["booking_id"], "booking_date"
        )

    def stream(self) -> DataFrame:
        bookings = self.read_feed("desk_bookings").filter(IS_EFFECTIVE["desk_bookings"])
        entries = super().stream().filter(f"{IS_ENTRY} and emp_id is not null")
        return bookings.select("booking_id", *_EMPLOYEE_BOOKING_DATE_KEY).unionByName(
            entries.selectExpr("emp_id", "local_date as booking_date", "tap_ts_local"),
            allowMissingColumns=True,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        first_entry = F.min("tap_ts_local").alias("first_entry_ts")
        self._events.write(
            batch_id,
            batch_df.groupBy("booking_id", *_EMPLOYEE_BOOKING_DATE_KEY).agg(
                first_entry
            ),
        )
        affected_keys = (
            self._events.read(batch_id=batch_id)
            .select(_EMPLOYEE_BOOKING_DATE_KEY)
            .distinct()
        )
        agg_exprs = F.collect_set("booking_date"), sum_or_zero(
            estimate_row_bytes(*_EMPLOYEE_BOOKING_DATE_KEY)
        )
        dates, size_bytes = affected_keys.agg(*agg_exprs).first()
        events = lookup(
            self._events.read(dates),
            affected_keys,
            _EMPLOYEE_BOOKING_DATE_KEY,
            "left_semi",
            size_bytes,
        )
        entries = events.groupBy(_EMPLOYEE_BOOKING_DATE_KEY).agg(
            F.min("first_entry_ts").alias("first_entry_ts")
        )
        bookings = (
            events.select("booking_id", *_EMPLOYEE_BOOKING_DATE_KEY)
            .dropna(subset="booking_id")
            .distinct()
        )
        updates = lookup(bookings, entries.hint("merge"), _EMPLOYEE_BOOKING_DATE_KEY)
        self.table.upsert(
            batch_id, updates.withColumn("is_unused", F.isnull("first_entry_ts"))
        )
