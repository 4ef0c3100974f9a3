"""Tests for replaying history through a stream whose tables are too large to broadcast."""

from __future__ import annotations

import pyarrow.parquet as pq

from deskledger.streaming.exits import LiveMissingExits
from deskledger.streaming.replay import replay
from tests import builders as make
from tests.test_door_alerts import generate_dense_taps, plain_missing_exits


def test_replay_writes_all_rows_to_files_of_bounded_size(
    spark, store, as_if_huge, monkeypatch
):
    monkeypatch.setattr("deskledger.streaming.replay.ROWS_PER_FILE", 40)
    rows = generate_dense_taps(13, size=400)
    sources = make.sources(
        spark, {"estate_floor": make.MULTI_TIMEZONE_FLOORS, "badge_taps": rows}
    )
    job = LiveMissingExits(store.path("feed"), store, sources, state_partitions=2)
    assert (
        sorted(replay(job, deliveries=1).collect()) == plain_missing_exits(rows) != []
    )
    row_counts = [
        pq.read_metadata(file).num_rows for file in make.data_files(job.feed.root)
    ]
    assert sum(row_counts) == len(rows) and max(row_counts) <= 40
