"""Spark session setup and helpers for checkpointing, partition sizing and concurrency."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 6
# This many wide rows, such as labelled days, can be sorted in a few hundred megabytes of memory.
ROWS_PER_TASK = 400_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets the loader read extracts that pandas wrote with nanosecond timestamps.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Long-running streams would otherwise keep the checkpoints of every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One refresh generates several hundred classes, and streams reuse theirs in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("deskledger")
    builder = builder.config(map={**SESSION_DEFAULTS, **(conf or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def _ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed."""
    sc = spark.sparkContext
    registered_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or registered_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="deskledger-")
    if not registered_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used yet."""
    return f"{_ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def sort_task_count(row_count: int) -> int:
    """Return the number of tasks needed to sort ``row_count`` wide rows without spilling.

    Spark sizes partitions by compressed bytes, which greatly underestimates their memory use.
    """
    return math.ceil(row_count / ROWS_PER_TASK)


def task_count(df: DataFrame, expanded_row_count: int = 0) -> int:
    """Return a scan or checkpoint's partition count, rounded up to a multiple of the core count.

    Rounding keeps all cores busy in the last wave. The count is increased if more tasks are
    needed to sort the ``expanded_row_count`` rows that ``df`` will expand to.
    """
    num_cores = core_count(df.sparkSession)
    num_tasks = max(df.rdd.getNumPartitions(), sort_task_count(expanded_row_count), 1)
    return num_cores * math.ceil(num_tasks / num_cores)


@contextmanager
def scans_split(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily make the session's file scans target at least ``tasks`` partitions."""
    key = "spark.sql.files.minPartitionNum"
    previous_value = spark.conf.get(key, None)
    if tasks <= int(previous_value or core_count(spark)):
        yield
        return
    spark.conf.set(key, tasks)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small tables don't wait for large ones.

    The actions must not share a constant regex or JSON column expression. Spark evaluates those
    during planning, and they hold state that is not thread-safe.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def task_function(func: Callable) -> Callable:
    """Register ``func``'s module for pickling by value, so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return func
