"""Tests for manifests, row-level changes, compaction and snapshot expiry on synthetic tables."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from deskledger import Store, cli
from deskledger.functions.literals import create_literal_df
from deskledger.jobs.warehouse import Warehouse
from tests.builders import data_files

SCHEMA = "id long, value long"


@pytest.fixture
def warehouse(spark, store) -> Warehouse:
    instance = Warehouse(store)
    instance.publish(
        {"numbers": spark.range(0, 40, 1, 4).selectExpr("id", "id as value")}
    )
    return instance


def revise(warehouse: Warehouse, old_rows: list[tuple], new_rows: list[tuple]) -> list:
    with warehouse.update() as transaction:
        dfs = (
            create_literal_df(warehouse.spark, rows, SCHEMA)
            for rows in (old_rows, new_rows)
        )
        return transaction.revise(
            "numbers", ["id"], *dfs, F.expr("(id >= 100) is true")
        ).collect()


def test_read_ignores_untracked_files_in_table_directory(warehouse):
    data_file = min(data_files(warehouse.store.root))
    shutil.copy(data_file, data_file.with_name("stray.parquet"))
    assert warehouse.read("numbers").count() == 40


def test_previous_run_files_are_listed_but_not_deleted(
    spark, warehouse, monkeypatch, capsys
):
    previous_files = data_files(warehouse.store.root)
    warehouse.publish({"numbers": create_literal_df(spark, [(1, 1)], SCHEMA)})
    monkeypatch.setattr("deskledger.sources.store._own_files", {})
    cli.main(["maintain", "--output", warehouse.store.root, "--keep", "1"])
    assert set(map(Path, capsys.readouterr().out.split())) == previous_files
    assert previous_files < data_files(
        warehouse.store.root
    ) and warehouse.snapshot().states() == [1]
