from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from deskledger import Estate, Store, build_session
from tests.comparison import connect_duckdb


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def estate(spark: SparkSession, data_dir: str) -> Estate:
    return Estate.open(spark, data_dir)


@pytest.fixture(scope="session")
def duck(data_dir: str):
    return connect_duckdb(data_dir)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(monkeypatch, configure) -> None:
    """Disable broadcast joins so that small inputs use the join strategies for large inputs."""
    monkeypatch.setattr("deskledger.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
