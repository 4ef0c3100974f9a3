"""Streaming tables derived from badge taps alone: visits per badge and traffic per floor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.jobs.visits import VisitLedger
from deskledger.operators.occupancy import hourly_floor_traffic
from deskledger.period import collect_distinct_dates
from deskledger.runtime import materialize
from deskledger.sources.incremental import BatchLog, KeyedTable
from deskledger.sources.schemas import FLOOR_KEY
from deskledger.streaming.base import TableJob

_FLOOR_HOUR_KEY = [*FLOOR_KEY, "hour_start"]


class LiveVisits(TableJob):
    """Tracks one visit per badge and business day, updating or deleting it as late taps arrive."""

    @property
    def logs(self) -> list[BatchLog]:
        return [VisitLedger(self.store).taps]

    @property
    def table(self) -> KeyedTable:
        return VisitLedger(self.store).visits

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        VisitLedger(self.store).merge(batch_id, batch_df)


class LiveFloorTraffic(TableJob):
    """Counts entries and exits per floor and local hour.

    The stream is stateless. Each batch's counts are added to the stored totals for the affected
    hours, and the table applies each batch only once.
    """

    @property
    def table(self) -> KeyedTable:
        schema = (
            "workplace_code string, floor bigint, hour_start timestamp_ntz, "
            "taps bigint, entries bigint, exits bigint"
        )
        return KeyedTable(
            self.store, "floor_traffic", schema, _FLOOR_HOUR_KEY, "hour_start"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(hourly_floor_traffic(batch_df))
        existing = self.table.read(collect_distinct_dates(batch_counts, "hour_start"))
        totals = (
            F.sum(name).alias(name)
            for name in batch_counts.drop(*_FLOOR_HOUR_KEY).columns
        )
        combined = existing.join(
            batch_counts, _FLOOR_HOUR_KEY, "left_semi"
        ).unionByName(batch_counts)
        self.table.upsert(batch_id, combined.groupBy(_FLOOR_HOUR_KEY).agg(*totals))
