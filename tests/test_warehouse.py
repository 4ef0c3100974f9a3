"""Tests for the published warehouse and its downstream incremental and weekly jobs."""

from __future__ import annotations

from pathlib import Path

import pytest

from deskledger import Sources, Store, cli
from deskledger.jobs.warehouse import Warehouse
from deskledger.queries.duckdb_sql import build_statement
from tests import builders as make
from tests.builders import at, data_files, day


@pytest.fixture
def warehouse(spark, store, tmp_path):
    instance = Warehouse(store)
    instance.build(
        Sources.open(spark, make.write_tables(tmp_path / "input", make.small_estate()))
    )
    return instance


def stop(*_):
    raise InterruptedError


def test_warehouse_persists_across_sessions_failed_builds_and_weekly_runs(
    spark, warehouse, tmp_path, monkeypatch
):
    root = warehouse.store.root
    initial_files = data_files(warehouse.store.path("warehouse"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "_checked_history", stop)
        warehouse.build(make.sources(spark, {}))
    reopened = Warehouse(Store(spark.newSession(), root))
    counts = {row.dataset: row.row_count for row in reopened.row_counts().collect()}
    assert (counts["hr_roster"], counts["tap_business_dates"]) == (3, 42)
    assert reopened.view_name("x") != Warehouse(Store(spark, f"{root}2")).view_name("x")

    # Corrupt the badge tap files so the weekly job fails if it tries to read them.
    (tmp_path / "input" / "badge_taps.parquet").write_bytes(b"unreadable")
    for name in warehouse.files("badge_taps"):
        Path(warehouse.store.path(name)).write_bytes(b"unreadable")
    (tmp_path / "cautious.toml").write_text("[sizing]\nbuffer = 1.0")
    options = [
        "--settings",
        str(tmp_path / "cautious.toml"),
        "--report-date",
        str(day(14)),
    ]
    cli.main(["weekly", "--output", root, *options])
    chart_store = warehouse.store.within(f"charts/report_date={day(14)}")
    assert len(list(Path(chart_store.root).iterdir())) == 4
    assert chart_store.read("top_cities").first().recoverable_workstations == 3
    assert data_files(warehouse.store.path("warehouse")) == initial_files
