"""Replay historical data through a streaming job to backfill its tables before it goes live."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.period import Period
from deskledger.runtime import core_count, scans_split
from deskledger.streaming.base import StreamJob

# The column that defines arrival order for each source.
ARRIVAL_COLUMNS = {"badge_taps": "local_date", "desk_bookings": "created_ts"}
# Small files distribute a delivery across the stream's tasks without a shuffle.
ROWS_PER_FILE = 100_000


def replay(job: StreamJob, deliveries: int = 3) -> DataFrame:
    """Copy the job's streaming sources into its feed in arrival order and return its result.

    The job is stopped after each delivery and resumed from its checkpoint for the next.
    """
    periods = {
        name: Period.spanning(job.sources[name], ARRIVAL_COLUMNS[name])
        for name in job.feeds
    }
    # Split scans so that all cores stay busy even if a delivery covers a small part of the files.
    spark = job.store.spark
    n_tasks = deliveries * core_count(spark)
    for delivery in range(deliveries):
        for name, period in periods.items():
            day_offset = F.datediff(ARRIVAL_COLUMNS[name], period.bounds()[0])
            in_delivery = (
                F.floor(day_offset * deliveries / max(len(period), 1)) == delivery
            )
            writer = job.sources[name].filter(in_delivery).write.mode("append")
            with scans_split(spark, n_tasks):
                writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
                    job.feed.path(name)
                )
        job.catch_up()
    return job.current()
