"""A directory of published Parquet tables, on any file system that Spark can write to."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskledger.functions.literals import create_literal_df
from deskledger.runtime import scratch_dir

logger = logging.getLogger(__name__)

# Marker file, written last to indicate that a directory is complete.
COMMIT_MARKER = "_SEALED"
# These tables are mostly IDs and names, which compress far better with zstd than with Snappy.
COMPRESSION = "zstd"

# Data files written by this process, keyed by store URI. No other data files are ever deleted.
_own_files: dict[str, set[str]] = {}


@dataclass(frozen=True)
class Store:
    """Named tables under ``root``. A write only modifies the directory of its own table.

    Each publish creates a ``version=N`` subdirectory. Readers see the latest committed version, so
    a write that fails or is killed leaves the previous version active.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Store:
        """A new, empty store under ``spark.checkpoint.dir``."""
        root = scratch_dir(spark, purpose)
        logger.info("writing to %s", root)
        return cls(spark, root)

    def path(self, table: str) -> str:
        if not table.strip("/"):
            raise ValueError("a table needs a name")
        return f"{self.root.rstrip('/')}/{table}"

    def within(self, directory: str) -> Store:
        return Store(self.spark, self.path(directory))

    @cached_property
    def _hadoop(self) -> tuple:
        """The root's Hadoop ``FileSystem`` and the ``Path`` class, cached as lookups are slow."""
        path_class = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        return (
            path_class(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration()),
            path_class,
        )

    def _resolve(self, location: str) -> tuple:
        fs, path_class = self._hadoop
        return fs, path_class(location)

    def location(self) -> str:
        """Return the root as a normalised, fully qualified URI."""
        fs, path = self._resolve(self.root)
        return fs.makeQualified(path).toString()

    def _holds(self, name: str) -> bool:
        fs, path = self._resolve(self.path(name))
        return fs.exists(path)

    def _move(self, name: str, new_name: str) -> None:
        fs, target = self._resolve(self.path(new_name))
        fs.mkdirs(target.getParent())
        if not fs.rename(self._resolve(self.path(name))[1], target):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")

    def _discard(self, name: str) -> None:
        """Delete a file or directory created by this process."""
        fs, path = self._resolve(self.path(name))
        fs.delete(path, True)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        directory, separator, _ = name.rpartition("/")
        temp_name = f"{directory}{separator}.{uuid.uuid4().hex}"
        fs, path = self._resolve(self.path(temp_name))
        stream = fs.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._move(temp_name, name)

    def read_text(self, name: str) -> str:
        fs, path = self._resolve(self.path(name))
        stream = fs.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def file_size(self, location: str) -> int:
        fs, path = self._resolve(location)
        return fs.getFileStatus(path).getLen()

    def read_bytes(self, location: str, length: int, offset: int) -> bytes:
        """Read a byte range from the file at a URI."""
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def data_files(self, directory: str) -> dict[str, int]:
        """Recursively list the files Spark would read, mapping store-relative path to size."""
        fs, path = self._resolve(self.path(directory))
        files = {}
        for status in fs.listStatus(path):
            if not (name := status.getPath().getName()).startswith(("_", ".")):
                child = f"{directory}/{name}"
                files |= (
                    {child: status.getLen()}
                    if status.isFile()
                    else self.data_files(child)
                )
        return files

    def write_files(
        self, directory: str, df: DataFrame, partition_by: Sequence[str]
    ) -> dict:
        """Write to a directory that must not exist yet, and return its :meth:`data_files`."""
        df.write.partitionBy(*partition_by).parquet(self.path(directory))
        files = self.data_files(directory)
        _own_files.setdefault(self.location(), set()).update(files)
        return files

    def discard_own_files(self, directory: str, exclude: Collection[str]) -> list[str]:
        """Delete files that :meth:`write_files` wrote under a directory in this process.

        Files in ``exclude`` are kept. Returns the deleted paths.
        """
        owned = _own_files.get(self.location(), set())
        to_delete = sorted(
            name
            for name in owned
            if name.startswith(f"{directory}/") and name not in exclude
        )
        deleted = list(filter(self._holds, to_delete))
        for name in deleted:
            self._discard(name)
        owned.difference_update(to_delete)
        return deleted

    def sealed_folder(self, location: str) -> str | None:
        """Return a URI's relative path if it is a committed directory in this store, else None."""
        directory = location.removeprefix(f"{self.location()}/")
        return (
            directory
            if directory != location and self._holds(f"{directory}/{COMMIT_MARKER}")
            else None
        )

    def sealed(self, table: str, prefix: str) -> list[int]:
        """Return N for each committed ``<prefix>=N`` directory of a table, in ascending order."""
        fs, pattern = self._resolve(self.path(f"{table}/{prefix}=*/{COMMIT_MARKER}"))
        directories = (
            marker.getPath().getParent().getName() for marker in fs.globStatus(pattern)
        )
        return sorted(int(directory.partition("=")[2]) for directory in directories)

    def current(self, table: str) -> str:
        """Return the directory of a table's latest version, or its own directory if unversioned."""
        versions = self.sealed(table, "version")
        if versions or self._holds(f"{table}/version=1"):
            return f"{table}/version={max(versions, default=0)}"
        return table

    def exists(self, table: str) -> bool:
        return self._holds(self.current(table))

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(self.current(table)))

    def read_or_empty(self, table: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(table, schema)
            if self.exists(table)
            else empty_dataframe(self.spark, schema)
        )

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(table))

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a new or intermediate table in place. If it has readers, use :meth:`publish`."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(
            self.path(table), compression=COMPRESSION
        )

    @contextmanager
    def new_version(self, table: str) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it on success."""
        version = max(self.sealed(table, "version"), default=0) + 1
        while self._holds(version_dir := f"{table}/version={version}"):
            version += 1
        cleanup_dir = version_dir if self._holds(table) else table
        try:
            yield version_dir
        except Exception:
            self._discard(cleanup_dir)
            raise
        self.write_text(f"{version_dir}/{COMMIT_MARKER}", "")

    def publish(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Atomically replace the contents of a table with ``df``."""
        with self.new_version(table) as version_dir:
            self.replace(version_dir, df, partition_by)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark commits the new files only after every task has succeeded, so a failed write keeps
        the existing partitions, and ``df`` may be derived from the table itself.
        """
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet(self.path(table))

    def swap_partitions(
        self, table: str, df: DataFrame, column: str, values: Collection
    ) -> None:
        """Replace the given partitions of a table whose directory other programs read directly.

        New partitions are staged outside that directory and then moved in, so it never contains
        temporary files. Old partitions are archived in ``<table>_history``. A value with no rows
        ends up with no partition.

        All moves are first recorded in a write-ahead journal. If one fails, the earlier ones are
        rolled back. If the process is killed, :meth:`finish_swap` applies the remaining ones.
        """
        self.finish_swap(table)
        swap = _PartitionSwap(self, table, uuid.uuid4().hex)
        try:
            self.replace(swap.staging, df, [column])
            swap.begin(sorted(f"{column}={value}" for value in values))
            try:
                swap.roll_forward()
            except Exception:
                if self._holds(swap.journal):
                    swap.roll_back()
                raise
        finally:
            if not self._holds(swap.journal):
                self._discard(swap.staging)

    def finish_swap(self, table: str) -> set[str]:
        """Complete any interrupted swap and return its partition names.

        Only the table's writer may call this.
        """
        journal = _PartitionSwap(self, table).journal
        if not self._holds(journal):
            return set()
        logger.warning("finishing an interrupted swap of %s", self.path(table))
        swap = _PartitionSwap(self, table, **json.loads(self.read_text(journal)))
        swap.roll_forward()
        return {source.rpartition("/")[2] for source, _ in swap.moves}

    def add_empty_partitions(
        self, table: str, template_df: DataFrame, column: str, values: Sequence
    ) -> None:
        """Create an empty partition per value with the schema of ``template_df``, in one job."""
        if values:
            first_dir, *other_dirs = (f"{table}/{column}={value}" for value in values)
            self.replace(first_dir, template_df.drop(column).limit(0))
            fs, source = self._resolve(self.path(first_dir))
            copy = self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
            for _, target in (
                self._resolve(self.path(directory)) for directory in other_dirs
            ):
                copy(fs, source, fs, target, False, fs.getConf())


@dataclass
class _PartitionSwap:
    """The directory moves that make up one partition swap.

    Each move has a source or target unique to it, in the history or staging directory. Checking
    that path shows whether the move was applied, so the journal is written only once and both
    roll-forward and rollback are safe to retry.
    """

    store: Store
    table: str
    attempt: str = ""
    moves: list[Sequence[str]] = field(default_factory=list)

    @property
    def journal(self) -> str:
        return f"{self.table}_history/pending.json"

    @property
    def staging(self) -> str:
        return f"_staging-{self.attempt}"

    @property
    def history(self) -> str:
        return f"{self.table}_history/{self.attempt}"

    def begin(self, partitions: Sequence[str]) -> None:
        self.moves = [
            (f"{source}/{partition}", f"{target}/{partition}")
            for partition in partitions
            for source, target in (
                (self.table, self.history),
                (self.staging, self.table),
            )
            if self.store._holds(f"{source}/{partition}")
        ]
        entry = {"attempt": self.attempt, "moves": self.moves}
        self.store.write_text(self.journal, json.dumps(entry, indent=1))

    def _is_made(self, source: str, target: str) -> bool:
        if source.startswith(self.staging):
            return not self.store._holds(source)
        return self.store._holds(target)

    def roll_forward(self) -> None:
        if not self.store._holds(self.staging):
            raise OSError(
                f"{self.store.path(self.journal)} needs {self.staging}, which is gone"
            )
        for source, target in self.moves:
            if not self._is_made(source, target):
                self.store._move(source, target)
        self.store._move(self.journal, f"{self.history}/_committed.json")

    def roll_back(self) -> None:
        for source, target in reversed(self.moves):
            if self._is_made(source, target):
                self.store._move(target, source)
        self.store._move(self.journal, f"{self.history}/_rolled_back.json")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    return create_literal_df(spark, [], schema).limit(0)


def repartition_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance before a write, so small partitions get few files and large ones many tasks."""
    return df.hint("rebalance", *map(F.col, partition_by))
