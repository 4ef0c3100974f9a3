from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deskledger import Store, cli
from deskledger.functions.literals import create_literal_df
from deskledger.jobs import freshness, load
from deskledger.jobs.refresh import read_journal, run_refresh
from deskledger.jobs.warehouse import LABELS, Warehouse
from deskledger.sources.readers import MissingSourceError
from tests import builders as make
from tests.builders import data_files, day


def test_load_fails_on_missing_source(store, tmp_path):
    with pytest.raises(MissingSourceError, match="badge_taps"):
        load.load_sources(str(tmp_path), store)


def test_load_refuses_to_overwrite_its_input(store):
    with pytest.raises(ValueError, match="would overwrite"):
        load.load_sources(f"file:{store.root}/raw/", store)


def get_stage_outcomes(store):
    entries = read_journal(store).filter("outcome != 'started'").sort("entry").collect()
    return [(row.stage, row.outcome.partition(":")[0]) for row in entries]


def test_refresh_resumes_on_same_input_and_restarts_on_new_input(
    spark, store, tmp_path, capsys
):
    tables = make.small_estate()
    landing_dir = make.write_tables(tmp_path / "landing", tables)
    cli.main(
        [
            "refresh",
            "--input",
            landing_dir,
            "--output",
            store.root,
            "--stop-after",
            "build",
        ]
    )
    assert "source_rows" in capsys.readouterr().out
    assert (
        "is_effective"
        in spark.table(Warehouse(store).view_name("desk_bookings")).columns
    )
    warehouse_files = data_files(store.path("warehouse"))

    summary = run_refresh(spark, landing_dir, store.root).first()
    assert summary == (48, 0, 36, 0, 0, True, 6, 3000.0, None, None, 4)
    assert warehouse_files and data_files(store.path("warehouse")) == warehouse_files
    stages = "load build check size grade report".split()
    assert get_stage_outcomes(store) == [(stage, "completed") for stage in stages]

    make.write_tables(
        tmp_path / "landing", tables | {"assignments": [make.assignment("cy", 0, 1)]}
    )
    assert (
        run_refresh(spark, landing_dir, store.root, stop_after="load")
        .first()
        .source_rows
        == 49
    )


def test_freshness_rebuilds_once_per_state(spark, store):
    warehouse, rebuilds = Warehouse(store), []

    def publish(*offsets):
        dates_df = create_literal_df(
            spark, [[day(offset)] for offset in offsets], "local_date date"
        )
        warehouse.publish({LABELS: dates_df})

    def poll():
        status = freshness.refresh_if_stale(
            warehouse, day(5), lambda: rebuilds.append(1)
        )
        return status and status[2:], len(rebuilds)

    assert poll() == (None, 0)
    publish()
    assert poll() == ((None, "empty", "bootstrap"), 1)
    publish(0, 2)
    assert poll() == poll() == ((3, "stale", f"stale-{day(2)}"), 2)
    publish(6)
    assert poll() == ((-1, "current", None), 2)
    assert [row.lag_days for row in store.read(freshness.ALERTS).collect()] == [3, 3]


def test_polling_stale_labels_triggers_full_refresh(spark, store, monkeypatch):
    refresh_calls = []
    monkeypatch.setattr(
        cli,
        "run_refresh",
        lambda *args: refresh_calls.append(args[1:]) or spark.range(1),
    )
    Warehouse(store).publish(
        {LABELS: create_literal_df(spark, [[day(0)]], "local_date date")}
    )
    cli.main(
        ["poll", "--input", "extracts", "--output", store.root, "--as-of", str(day(3))]
    )
    assert refresh_calls == [("extracts", store.root, None, "report")]


def test_cli_lists_queries_and_writes_results(spark, data_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "size_units" in capsys.readouterr().out
    cli.main(
        ["query", "workplace_dimension", "--input", data_dir, "--output", str(tmp_path)]
    )
    assert not Store(spark, str(tmp_path)).read("workplace_dimension").isEmpty()
