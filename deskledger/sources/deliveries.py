"""Readers for raw source files, whose column order and types may differ from file to file."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskledger.functions.dates import from_epoch_micros
from deskledger.runtime import run_concurrently, core_count, task_function
from deskledger.sources import footers
from deskledger.sources.readers import resolve_table_path
from deskledger.sources.schemas import SOURCES, TRUTH
from deskledger.sources.store import Store


def file_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's ``path`` and schema (``layout``), using two small reads each."""
    files = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    listing = files.selectExpr("path", "_metadata.file_path as uri", "length")
    describe = task_function(footers.describe_files)
    return listing.coalesce(core_count(spark)).mapInArrow(
        describe, "path string, layout string"
    )


def _paths_by_layout(folder: Store) -> dict[str, list[str]]:
    """Group file paths by schema, using the directory path if all files share one schema."""
    layouts = file_layouts(folder.spark, folder.root)
    distinct_layouts = [
        layout for (layout,) in layouts.select("layout").distinct().collect()
    ]
    if len(distinct_layouts) <= 1 and None not in distinct_layouts:
        return dict.fromkeys(distinct_layouts, [folder.root])
    paths = defaultdict(list)
    for path, layout in layouts.toLocalIterator(prefetchPartitions=True):
        paths[layout].append(path)

    def get_layout(path: str) -> str:
        return footers.read_layout(
            path, folder.file_size(path), partial(folder.read_bytes, path)
        )

    unread_paths = paths.pop(None, [])
    for path, layout in zip(
        unread_paths,
        run_concurrently(folder.spark, get_layout, unread_paths),
        strict=True,
    ):
        paths[layout].append(path)
    return paths


def _read_layout(spark: SparkSession, layout: str, paths: list[str]) -> DataFrame:
    df = spark.read.parquet(*paths, recursiveFileLookup=True)
    timestamp_columns = {
        name: from_epoch_micros(F.expr(f"`{name}` div 1000 - int(`{name}` % 1000 < 0)"))
        for name in footers.nanosecond_columns(layout)
        if name in df.columns
    }
    return df.withColumns(timestamp_columns)


def read_raw_source(spark: SparkSession, root: str, name: str) -> list[DataFrame]:
    """Read a table without schema enforcement, returning one DataFrame per distinct file schema.

    Files whose footers declare the same columns and types are read together, by column name.
    Nanosecond timestamps are truncated to microsecond timestamps in UTC, so any remaining integer
    column is a true integer. Enables ``nanosAsLong`` on the session to read such files.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    store = Store(spark, root)
    table_path = resolve_table_path(store, name)
    layouts = sorted(_paths_by_layout(store.within(store.current(table_path))).items())
    dfs = [_read_layout(spark, layout, paths) for layout, paths in layouts]
    return dfs or [store.read(table_path, (SOURCES | TRUTH)[name].ddl)]
