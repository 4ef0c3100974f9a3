"""Base classes for streaming jobs: file sources, an idempotent batch handler and a table sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deskledger.operators.local_time import localize
from deskledger.settings import Settings
from deskledger.sources.incremental import BatchLog, KeyedTable
from deskledger.sources.readers import Sources
from deskledger.sources.schemas import SOURCES
from deskledger.sources.store import Store

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
_RULE_FILE = "rule.txt"


class StreamJob(ABC):
    """Streams Parquet files from ``feed_dir/<source>`` and maintains tables in ``store``.

    Spark's checkpoint records the files in each batch, and an unfinished batch is replayed after a
    restart. Every handler is idempotent, so no row is lost or duplicated. All jobs process late
    taps, no matter how late they arrive.

    Args:
        sources: the static (non-streaming) tables.
        max_files_per_batch: limits batch size, splitting a backlog into several batches.
    """

    feeds: ClassVar[tuple[str, ...]] = ("badge_taps",)

    def __init__(
        self,
        feed_dir: str,
        store: Store,
        sources: Sources,
        settings: Settings | None = None,
        max_files_per_batch: int | None = None,
    ) -> None:
        self.feed = Store(store.spark, feed_dir)
        self.store = store
        self.sources = sources
        self.settings = settings or Settings()
        self._options = (
            {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
        )

    @property
    def rule(self) -> str | None:
        """A description of the parameters that the stored rows depend on, if any."""
        return None

    def _keep_to_rule(self) -> None:
        if not self.store.exists(_RULE_FILE):
            self.store.write_text(_RULE_FILE, self.rule)
        if (stored_rule := self.store.read_text(_RULE_FILE)) != self.rule:
            raise ValueError(
                f"{self.store.root} looks for {stored_rule}; start anew in another folder"
            )

    def read_feed(self, source: str) -> DataFrame:
        reader = self.store.spark.readStream.schema(SOURCES[source].ddl)
        return reader.options(recursiveFileLookup=True, **self._options).parquet(
            self.feed.path(source)
        )

    def stream(self) -> DataFrame:
        """Return the streaming DataFrame that feeds :meth:`apply`. Defaults to localised taps."""
        return localize(self.read_feed("badge_taps"), self.sources["estate_floor"])

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the currently stored result."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, for example with ``processingTime="5 minutes"``.

        A job cannot be resumed with a different :attr:`rule`.
        """
        if self.rule:
            self._keep_to_rule()
        writer = (
            self.stream()
            .writeStream.option("checkpointLocation", self.store.path("checkpoint"))
            .foreachBatch(self.apply)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


class TableJob(StreamJob):
    """A job that maintains a single keyed table."""

    @property
    @abstractmethod
    def table(self) -> KeyedTable:
        """The output table."""

    @property
    def logs(self) -> list[BatchLog]:
        """The batch logs used to reconcile late-arriving data."""
        return []

    def current(self) -> DataFrame:
        return self.table.read()

    def compact(self) -> None:
        """Compact the per-batch directories of the table and its logs without changing any rows.

        Every batch lists those directories, so run this periodically while the job is stopped. An
        interrupted compaction leaves the existing directories active.
        """
        for dataset in (self.table, *self.logs):
            dataset.compact()


class StatefulJob(TableJob):
    """A job that keeps recent rows in Spark's state store and uses logs to reconcile late ones.

    Args:
        state_partitions: the number of state store partitions, fixed when the job first starts.
            Defaults to ``spark.sql.shuffle.partitions``.
    """

    def __init__(self, *args, state_partitions: int | None = None, **kwargs) -> None:
        super().__init__(*args, **kwargs)
        self.state_partitions = state_partitions or int(
            self.store.spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        # A query copies the session config on start. No-data batches let timeouts fire when idle.
        overrides = {
            _SHUFFLE_PARTITIONS_CONF: self.state_partitions,
            _NO_DATA_BATCHES_CONF: True,
        }
        conf = self.store.spark.conf
        original_conf = {key: conf.get(key) for key in overrides}
        try:
            for key, value in overrides.items():
                conf.set(key, value)
            return super().start(**trigger)
        finally:
            for key, value in original_conf.items():
                conf.set(key, value)

    def record(self, log: BatchLog, batch_id: int, df: DataFrame) -> DataFrame:
        """Write rows derived from a batch to ``log`` and read them back.

        Spark updates its state as a batch is evaluated, so every attempt must evaluate it once,
        even a retry that finds the rows already logged.
        """
        if batch_id in log.batches():
            df.write.format("noop").mode("append").save()
        log.write(batch_id, df)
        return log.read(batch_id=batch_id)
