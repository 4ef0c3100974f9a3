"""Streaming ingestion of the tap feed into a clean table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.functions.dates import is_on_dates
from deskledger.functions.numbers import sum_or_zero
from deskledger.operators.joins import estimate_row_bytes, sparse_lookup
from deskledger.operators.local_time import localize, taps_on_unknown_floors
from deskledger.period import collect_distinct_dates
from deskledger.quality.values import is_invalid
from deskledger.runtime import run_concurrently, materialize
from deskledger.sources.schemas import SOURCES
from deskledger.sources.store import repartition_for_write
from deskledger.streaming.base import StreamJob

_TAP_KEY = ["emp_id", "workplace_code", "floor", "tap_ts_utc", "direction"]
_TAP_SCHEMA = (
    "emp_id string, workplace_code string, floor bigint, tap_ts_utc timestamp_ntz, "
    "direction string, filed_date date"
)


class TapIngest(StreamJob):
    """Writes valid, deduplicated taps partitioned by site-local date, and quarantines the rest.

    Duplicates share a local date, so a batch is compared only with the dates it contains. This
    detects duplicates however far apart they arrive, without keeping any taps in streaming state.
    """

    def stream(self) -> DataFrame:
        return self.read_feed("badge_taps")

    def accepted(self) -> DataFrame:
        local_fields = (
            "city string, region string, country string, tap_ts_local timestamp_ntz"
        )
        schema = f"{_TAP_SCHEMA}, {local_fields}, local_date date, batch bigint"
        return self.store.read_or_empty("accepted", schema)

    def quarantined(self) -> DataFrame:
        schema = f"{_TAP_SCHEMA}, outcome string, batch bigint"
        return self.store.read_or_empty("quarantine", schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        floors = self.sources["estate_floor"]
        is_invalid_tap = is_invalid(SOURCES["badge_taps"])
        flagged_taps = self._mark_repeats(
            localize(batch_df.filter(~is_invalid_tap), floors), batch_id
        )
        rejected_taps = (
            batch_df.filter(is_invalid_tap)
            .selectExpr(*_TAP_KEY, "local_date as filed_date", "'invalid' as outcome")
            .union(
                taps_on_unknown_floors(
                    batch_df.filter(~is_invalid_tap), floors
                ).selectExpr(*_TAP_KEY, "local_date", "'unknown_floor'")
            )
            .union(
                flagged_taps.filter("is_repeat").selectExpr(
                    *_TAP_KEY, "filed_date", "'repeat'"
                )
            )
        )
        tables = {
            "accepted": (
                flagged_taps.filter("not is_repeat").drop("is_repeat"),
                ["local_date", "batch"],
            ),
            "quarantine": (rejected_taps, ["batch"]),
        }

        def write_table(table: str) -> None:
            df, partition_by = tables[table]
            df = repartition_for_write(
                df.withColumn("batch", F.lit(batch_id)), *partition_by
            )
            self.store.replace_partitions(table, df, partition_by)

        run_concurrently(self.store.spark, write_table, tables)

    def _accepted_before(self, taps: DataFrame, batch_id: int) -> DataFrame:
        """Return the keys of ``taps`` that earlier batches already accepted.

        Avoids shuffling a whole date partition for a single late tap.
        """
        dates = sorted(collect_distinct_dates(taps, "local_date"))
        partition_filter = F.col("local_date").isin(dates) & (F.col("batch") < batch_id)
        existing = self.accepted().filter(partition_filter)
        is_late = is_on_dates(
            "local_date", collect_distinct_dates(existing, "local_date")
        )
        late_keys = materialize(taps.filter(is_late).select(_TAP_KEY).distinct())
        (size_bytes,) = late_keys.agg(
            sum_or_zero(estimate_row_bytes(*_TAP_KEY))
        ).first()
        return sparse_lookup(
            existing.select(_TAP_KEY), late_keys, _TAP_KEY, "left_semi", size_bytes
        )

    def _mark_repeats(self, local_taps: DataFrame, batch_id: int) -> DataFrame:
        """Flag duplicates in ``is_repeat``, which is false for one row per tap not yet accepted."""
        taps = materialize(
            local_taps.withColumn("copy", F.monotonically_increasing_id())
        )
        existing = self._accepted_before(taps, batch_id)
        duplicate_keys = materialize(
            taps.select(*_TAP_KEY, "copy")
            .union(existing.selectExpr(*_TAP_KEY, "-1L"))
            .groupBy(_TAP_KEY)
            .agg(F.min("copy").alias("first_copy"), F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        (size_bytes,) = duplicate_keys.agg(
            sum_or_zero(estimate_row_bytes(*duplicate_keys.columns))
        ).first()
        return sparse_lookup(
            taps, duplicate_keys, _TAP_KEY, "left", size_bytes
        ).selectExpr(*local_taps.columns, "(copy > first_copy) is true as is_repeat")

    def current(self) -> DataFrame:
        """Return row counts per UTC date and outcome across the accepted and quarantine tables."""
        outcomes = self.quarantined().select("tap_ts_utc", "outcome")
        outcomes = outcomes.union(
            self.accepted().selectExpr("tap_ts_utc", "'accepted'")
        )
        utc_date = F.col("tap_ts_utc").cast("date").alias("utc_date")
        return outcomes.groupBy(utc_date, "outcome").agg(F.count("*").alias("taps"))
