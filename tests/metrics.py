"""Collect shuffle write metrics for a block of code from a Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import mkdtemp

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    rows: int = 0
    size: int = 0


@contextmanager
def shuffles(spark: SparkSession, scratch: Path) -> Iterator[ShuffleMetrics]:
    """Measure rows and bytes shuffled by the enclosed actions. Metrics are populated on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_dir = Path(mkdtemp(dir=scratch))
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    hadoop_conf = sc.hadoopConfiguration()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf, hadoop_conf
    )
    sc.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield (metrics := ShuffleMetrics())
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open(encoding="utf-8") as events:
        for event in map(json.loads, events):
            if write_metrics := event.get("Task Metrics", {}).get(
                "Shuffle Write Metrics"
            ):
                metrics.rows += write_metrics["Shuffle Records Written"]
                metrics.size += write_metrics["Shuffle Bytes Written"]
