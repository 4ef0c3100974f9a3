"""Streaming detection of badges seen at two workplaces implausibly close in time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskledger.functions.dates import (
    MICROSECOND,
    from_epoch_micros,
    is_on_dates,
    time_slot,
)
from deskledger.functions.numbers import sum_or_zero
from deskledger.operators import conflicts
from deskledger.operators.conflicts import (
    BADGE_BIN_KEYS,
    CONFLICT_MINUTES,
    SIGHTING_KEYS,
    STEPS_PER_BIN,
)
from deskledger.operators.joins import lookup, estimate_row_bytes
from deskledger.period import dates_around, collect_distinct_dates
from deskledger.runtime import materialize
from deskledger.sources.incremental import BatchLog, KeyedTable
from deskledger.sources.schemas import SOURCES
from deskledger.streaming.base import StatefulJob

# Maximum number of backlog taps sent to the join per state partition. Does not affect results.
JOINED_BACKLOG_TAPS = 10_000

_CONFLICT_SCHEMA = (
    "emp_id string, workplace_code string, tap_ts_utc timestamp_ntz, other_workplace string, "
    "other_ts_utc timestamp_ntz"
)


class LiveBadgeConflicts(StatefulJob):
    """Incrementally maintains ``conflicts.badge_conflicts`` over all taps, using two paths.

    The first is a stream-stream self-join on a time range, with a watermark that evicts join state
    after ``lateness``. Its input is deduplicated to one sighting per badge and time step (five
    minutes by default), so even a badge shared by all front desks has only a few matches per row.

    The join also matches each input sighting to itself, which sets ``was_joined``. An unjoined
    sighting either arrived behind the watermark or was not the first in its step. All sightings are
    logged, and the second path, a sort-based fallback, recomputes every bin that contains both a
    new sighting and an unjoined one. So ``lateness`` only shifts work between the two paths and
    never changes the result.

    The watermark only advances between batches, so the join would hold an entire backlog in state.
    It therefore receives only the newest taps pending at startup, and the fallback handles the rest.
    """

    def __init__(
        self,
        *args,
        minutes: float = CONFLICT_MINUTES,
        lateness: timedelta = timedelta(days=2),
        **kwargs,
    ) -> None:
        super().__init__(*args, **kwargs)
        self.closeness = conflicts.ConflictWindow(minutes)
        self.lateness = lateness
        schema = f"{_CONFLICT_SCHEMA}, was_joined boolean, utc_date date"
        self.sightings = BatchLog(self.store, "sightings", schema, "utc_date")

    @property
    def rule(self) -> str:
        return f"another workplace within {self.closeness.window}"

    @property
    def logs(self) -> list[BatchLog]:
        return [self.sightings]

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.store, "badge_conflicts", _CONFLICT_SCHEMA, SIGHTING_KEYS, "tap_ts_utc"
        )

    def _pairs(self, sightings: DataFrame) -> DataFrame:
        conflict_window = self.closeness
        step_start = time_slot("tap_ts_utc", conflict_window.step) * (
            conflict_window.step // MICROSECOND
        )
        deduplicated = (
            sightings.withColumn("step", F.timestamp_micros(step_start))
            .withWatermark("step", f"{self.lateness // MICROSECOND} microseconds")
            .dropDuplicates(["emp_id", "step"])
        )
        later = deduplicated.withColumn("bin", conflict_window.own_bin())
        earlier = conflict_window.in_bins(deduplicated).toDF(
            "other_emp_id", "other_workplace", "other_ts_utc", "other_step", "other_bin"
        )
        step, tap_ts = F.col("step"), F.col("tap_ts_utc")
        join_condition = (
            F.expr("emp_id = other_emp_id and bin = other_bin")
            & F.col("other_step").between(
                step - F.lit(conflict_window.reach), step + F.lit(conflict_window.step)
            )
            & F.col("other_ts_utc").between(
                tap_ts - F.lit(conflict_window.window), tap_ts
            )
            & F.expr("other_workplace != workplace_code or other_ts_utc = tap_ts_utc")
        )
        return later.join(earlier, join_condition).select(
            *SIGHTING_KEYS, "other_workplace", "other_ts_utc"
        )

    def _is_recent(self) -> Column:
        """Return a filter for taps in or after the latest feed hours within the backlog limit."""
        hour = time_slot("tap_ts_utc", timedelta(hours=1))
        reader = self.store.spark.read.schema(SOURCES["badge_taps"].ddl)
        existing_taps = reader.parquet(
            self.feed.path("badge_taps"), recursiveFileLookup=True
        )
        hourly_counts = (
            existing_taps.dropna(subset="tap_ts_utc").groupBy(hour).count().collect()
        )
        capacity = JOINED_BACKLOG_TAPS * self.state_partitions
        for hour_index, tap_count in sorted(hourly_counts, reverse=True):
            if (capacity := capacity - tap_count) < 0:
                return hour > hour_index
        return F.lit(True)

    def stream(self) -> DataFrame:
        sightings = conflicts.sightings(super().stream())
        pairs = self._pairs(sightings.filter(self._is_recent()))
        return pairs.unionByName(sightings, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        was_joined = F.expr("bool_or(other_workplace <=> workplace_code) as was_joined")
        # Duplicates are rare, so sorting for partial aggregation before the shuffle is not worth it.
        sightings = conflicts.nearest_conflicts(
            batch_df.repartition(*SIGHTING_KEYS), was_joined
        )
        sightings = sightings.withColumn("utc_date", F.col("tap_ts_utc").cast("date"))
        new_sightings = self.record(self.sightings, batch_id, sightings)
        if self.table.includes(batch_id) or not (
            dates := collect_distinct_dates(new_sightings, "utc_date")
        ):
            return
        dates = dates_around(dates, STEPS_PER_BIN * self.closeness.step)
        existing = self.table.read(dates)
        join_conflicts = new_sightings.filter("other_workplace is not null").select(
            existing.columns
        )
        # New taps can only bring a sighting's nearest conflict closer, so keep the nearest candidate.
        candidates = existing.union(join_conflicts).union(
            self._settled(batch_id, self.sightings.read(dates))
        )
        self.table.revise(batch_id, existing, conflicts.nearest_conflicts(candidates))

    def _settled(self, batch_id: int, sightings: DataFrame) -> DataFrame:
        """Recompute conflicts in the bins where the join may have missed one for this batch.

        A date is recomputed in full if most of its sightings are new and unjoined, since filtering
        down to the affected bins would cost more than it saves.
        """
        conflict_window = self.closeness
        is_new = F.col("batch") == batch_id
        is_backlog = 2 * F.count_if(is_new & ~F.col("was_joined")) > F.count("*")
        backlog_dates = [
            day
            for day, flagged in sightings.groupBy("utc_date").agg(is_backlog).collect()
            if flagged
        ]
        bin_start = from_epoch_micros(
            F.col("bin") * (STEPS_PER_BIN * conflict_window.step // MICROSECOND)
        )
        binned = conflict_window.in_bins(sightings).withColumn("bin_start", bin_start)
        is_backlog_bin = is_on_dates("bin_start", backlog_dates)

        non_backlog = binned.filter(~is_backlog_bin)
        affected_bins = materialize(
            non_backlog.filter(is_new).select(BADGE_BIN_KEYS).distinct()
        )
        (size_bytes,) = affected_bins.agg(
            sum_or_zero(estimate_row_bytes(*BADGE_BIN_KEYS))
        ).first()
        to_recompute = (
            lookup(non_backlog, affected_bins, BADGE_BIN_KEYS, "left_semi", size_bytes)
            .withColumn(
                "all_joined",
                F.bool_and("was_joined").over(Window.partitionBy(BADGE_BIN_KEYS)),
            )
            .filter("not all_joined")
        )
        backlog = binned.filter(is_backlog_bin).select(*SIGHTING_KEYS, "bin")
        return conflicts.conflicts_in_bins(
            backlog.union(to_recompute.select(backlog.columns)), conflict_window
        )
