from __future__ import annotations

import shutil
from itertools import count

import pyarrow.parquet as pq
import pytest

from deskledger import Estate, Store
from deskledger.functions.literals import create_literal_df
from deskledger.queries.duckdb_sql import build_statement
from deskledger.runtime import materialize
from tests import builders as make
from tests.builders import data_files, day


@pytest.fixture(scope="module")
def office(spark):
    tables = make.small_estate()
    tables["badge_taps"] += make.visits("cy", [11], "11:45")
    return Estate(make.sources(spark, tables))


def get_partition_names(files):
    return {file.parent.name for file in files}


@pytest.mark.parametrize("fault", ["refused", "unconfirmed", "outage", "killed"])
def test_partition_swap_is_all_or_nothing_when_any_move_fails(
    spark, store, monkeypatch, fault
):
    """The swap replaces partition 0, drops 1, keeps 2 and adds 3: six moves including the journal."""
    old_rows = [(0, 0), (1, 1), (2, 2)]
    new_rows = [(10, 0), (13, 3)]
    store.replace(
        "first/table", create_literal_df(spark, old_rows, "n int, part int"), ["part"]
    )
    original_move, outcomes = Store._move, []
    for fail_at in range(6):
        case_store, call_counter = store.within(str(fail_at)), count()
        shutil.copytree(store.path("first"), case_store.root)

        def failing_move(self, *names, fail_at=fail_at, call_counter=call_counter):
            call_index = next(call_counter)
            should_fail = call_index == fail_at or (
                call_index > fail_at and fault == "outage"
            )
            if not should_fail or fault == "unconfirmed":
                original_move(self, *names)
            if should_fail:
                raise KeyboardInterrupt if fault == "killed" else OSError

        with monkeypatch.context() as patch, pytest.raises(
            (OSError, KeyboardInterrupt)
        ):
            patch.setattr(Store, "_move", failing_move)
            new_df = create_literal_df(spark, new_rows, "n int, part int")
            case_store.swap_partitions("table", new_df, "part", [0, 1, 3])
        was_pending = bool(case_store.finish_swap("table"))
        assert not case_store.finish_swap("table") and not (
            was_pending and fault == "refused"
        )
        actual_rows = pq.read_table(case_store.path("table")).to_pylist()
        outcomes.append(sorted((row["n"], row["part"]) for row in actual_rows))
    assert all(outcome in (old_rows, [(2, 2), *new_rows]) for outcome in outcomes)
    assert (
        outcomes.count(old_rows)
        == {"refused": 6, "unconfirmed": 4, "outage": 1, "killed": 1}[fault]
    )
