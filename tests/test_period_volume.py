"""Tests that computing use periods shuffles the taps once, except on high-volume floors."""

from __future__ import annotations

from datetime import timedelta

from deskledger.operators import sessions
from tests.builders import at, tap
from tests.metrics import shuffles
from tests.test_door_alerts import generate_dense_taps
from tests.test_sessions import compute_use_periods, reference_use_periods


def test_taps_are_shuffled_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("deskledger.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    taps_df = spark.range(0, 6000, 1, 2).selectExpr(
        "string(id div 3000) as workplace_code",
        "id div 3000 as floor",
        "string(id) as emp_id",
        "timestamp_ntz '2025-06-02' + make_dt_interval(0, int(id div 20) * 3) as tap_ts_utc",
        "tap_ts_utc as tap_ts_local",
    )
    with shuffles(spark, tmp_path) as shuffle_metrics:
        periods = sessions.floor_use_periods(taps_df).collect()
    assert [(period.taps, period.badges) for period in periods] == [(20, 20)] * 300
    assert 6000 <= shuffle_metrics.rows < 6600


def test_only_high_volume_floors_are_joined_to_sessions(spark, monkeypatch):
    joined_floors = set()

    def spy_with_sessions(events_df, *args, with_sessions=sessions.with_sessions):
        joined_floors.update(events_df.select("workplace_code", "floor").collect())
        return with_sessions(events_df, *args)

    monkeypatch.setattr(sessions, "with_sessions", spy_with_sessions)
    monkeypatch.setattr(sessions, "TICKS_PER_CHUNK", 3)
    monkeypatch.setattr(sessions, "CROWDED_CHUNK_TAPS", 400)
    rows = generate_dense_taps(5) + [
        tap("pass", at(0, "09:00") + timedelta(seconds=n)) for n in range(500)
    ]
    assert sorted(compute_use_periods(spark, rows).collect()) == reference_use_periods(
        rows, 60
    )
    assert joined_floors == {("W1", 1)}
