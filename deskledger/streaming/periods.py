"""Streaming job that maintains the usage periods of each floor."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.functions.numbers import sum_or_zero
from deskledger.operators import sessions
from deskledger.operators.joins import lookup, estimate_row_bytes
from deskledger.operators.sessions import FLOOR_DAY_KEYS, IDLE_MINUTES
from deskledger.runtime import materialize
from deskledger.sources.incremental import KeyedTable
from deskledger.sources.schemas import FLOOR_KEY
from deskledger.streaming.base import TableJob


class LiveUsePeriods(TableJob):
    """Incrementally maintain ``sessions.floor_use_periods``, excluding its badge count.

    A late tap can extend a period at either end, or fill the gap between two and merge them.
    A streaming ``session_window`` drops taps that arrive behind the watermark, and never emits a
    period for a floor that is always busy. This job instead persists the periods as runs split at
    midnight UTC, and merges them on read.

    Each micro-batch reads only the dates of its taps, regardless of period length, and writes only
    the runs that change. Badges are not counted because individual taps are not stored.
    """

    def __init__(self, *args, gap_minutes: float = IDLE_MINUTES, **options) -> None:
        super().__init__(*args, **options)
        self.gap = sessions.validate_gap(timedelta(minutes=gap_minutes))

    @property
    def rule(self) -> str:
        return f"pauses of over {self.gap}"

    @property
    def table(self) -> KeyedTable:
        key_columns = [*FLOOR_KEY, "start_ts_utc"]
        return KeyedTable(
            self.store, "daily_runs", sessions.RUN_SCHEMA, key_columns, "start_ts_utc"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.includes(batch_id):
            return
        new_runs = materialize(sessions.preaggregate_runs(batch_df, self.gap))
        affected_keys = sessions.with_day(new_runs).select(FLOOR_DAY_KEYS)
        dates, size_bytes = affected_keys.agg(
            F.collect_set("day"), sum_or_zero(estimate_row_bytes(*FLOOR_DAY_KEYS))
        ).first()
        stored_runs = sessions.with_day(self.table.read(dates))
        stored_runs = lookup(
            stored_runs,
            affected_keys.distinct(),
            FLOOR_DAY_KEYS,
            "left_semi",
            size_bytes,
        ).drop("day")
        merged_runs = sessions.daily_runs(stored_runs.unionByName(new_runs), self.gap)
        self.table.revise(batch_id, stored_runs, merged_runs)

    def current(self) -> DataFrame:
        return sessions.merge_runs_into_periods(self.table.read(), self.gap)
