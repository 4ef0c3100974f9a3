"""Test batch and streaming missing-exit and badge-conflict alerts against brute-force references."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from deskledger.operators.conflicts import badge_conflicts
from deskledger.operators.exits import missing_exits
from deskledger.operators.local_time import localize
from deskledger.streaming.conflicts import LiveBadgeConflicts
from deskledger.streaming.exits import LiveMissingExits
from tests import builders as make
from tests.builders import at, tap
from tests.test_streaming import write_feed_file

FLOOR_KEYS = [
    (row["workplace_code"], row["floor"]) for row in make.MULTI_TIMEZONE_FLOORS
]


def generate_dense_taps(
    seed: int, start: datetime = datetime(2025, 10, 24), size: int = 1500
) -> list[dict]:
    """Generate taps on a ten-minute grid with microsecond jitter, about a third on one badge."""
    rng, rows = random.Random(seed), []
    badges = ["pass"] * 30 + [None] + [f"b{i}" for i in range(60)]
    for _ in range(size):
        offset = timedelta(minutes=10 * rng.randrange(500))
        offset += timedelta(microseconds=rng.choice([0, 0, 1]))
        workplace, floor = rng.choice([*FLOOR_KEYS * 4, ("w1", 1)])
        direction = rng.choice(["in", "in", "in", "out", "IN", None])
        rows.append(
            tap(rng.choice(badges), start + offset, direction, workplace_code=workplace)
        )
        rows[-1]["floor"] = floor
    return rows + rng.sample(rows, size // 10)


def group_by_badge(rows: list[dict]) -> dict[str, list[tuple]]:
    taps_by_badge = defaultdict(list)
    for row in rows:
        if row["emp_id"] and (row["workplace_code"], row["floor"]) in FLOOR_KEYS:
            fields = ("workplace_code", "tap_ts_utc", "floor", "direction")
            taps_by_badge[row["emp_id"]].append(tuple(map(row.get, fields)))
    return taps_by_badge


def plain_missing_exits(rows: list[dict], hours: float = 16) -> list[tuple]:
    taps_by_badge = group_by_badge(rows)
    timeout = timedelta(hours=hours)
    floors_by_entry = defaultdict(list)
    latest_ts = max(ts for taps in taps_by_badge.values() for _, ts, _, _ in taps)
    for badge, taps in taps_by_badge.items():
        for site, ts, floor, direction in taps:
            exit_times = [
                tap_ts
                for tap_site, tap_ts, _, tap_dir in taps
                if tap_site == site and tap_dir != "in"
            ]
            has_exit = any(ts <= exit_ts <= ts + timeout for exit_ts in exit_times)
            if direction == "in" and not has_exit and latest_ts - ts > timeout:
                floors_by_entry[badge, site, ts].append(floor)
    return sorted(
        (*entry, min(floors), len(floors)) for entry, floors in floors_by_entry.items()
    )


def plain_conflicts(rows: list[dict], minutes: float = 30) -> list[tuple]:
    conflicts = set()
    for badge, taps in group_by_badge(rows).items():
        for site, ts, *_ in taps:
            candidates = [
                (ts - other_ts, other_site, other_ts)
                for other_site, other_ts, *_ in taps
                if other_site != site
                and ts - timedelta(minutes=minutes) <= other_ts <= ts
            ]
            if candidates:
                conflicts.add((badge, site, ts, *min(candidates)[1:]))
    return sorted(conflicts)


@pytest.fixture
def open_job(spark, store, tmp_path):
    def create_job(job_type, **options):
        sources = make.sources(spark, {"estate_floor": make.MULTI_TIMEZONE_FLOORS})
        return job_type(
            str(tmp_path / "feed"), store, sources, state_partitions=2, **options
        )

    return create_job


def process_taps_and_collect(job, *taps) -> list:
    write_feed_file(job, "badge_taps", taps)
    job.catch_up()
    return sorted(job.current().collect())


@pytest.mark.parametrize(("hours", "minutes"), [(16, 30), (0, 0), (30.5, 1500)])
def test_batch_alerts_match_brute_force(spark, configure, hours, minutes):
    configure("spark.sql.session.timeZone", "Europe/London")
    rows = generate_dense_taps(1) + generate_dense_taps(2, datetime(1969, 12, 30), 500)
    floors_df = make.create_dataframe(spark, "estate_floor", make.MULTI_TIMEZONE_FLOORS)
    taps_df = localize(make.create_dataframe(spark, "badge_taps", rows), floors_df)
    assert (
        sorted(missing_exits(taps_df, hours).collect())
        == plain_missing_exits(rows, hours)
        != []
    )
    assert (
        sorted(badge_conflicts(taps_df, minutes).collect())
        == plain_conflicts(rows, minutes)
        != []
    )


@pytest.mark.parametrize(
    ("job_type", "options", "expected"),
    [
        (LiveMissingExits, {}, plain_missing_exits),
        (LiveBadgeConflicts, {"lateness": timedelta(hours=2)}, plain_conflicts),
    ],
)
def test_stream_with_late_taps_matches_batch_after_crash_recovery(
    open_job, configure, job_type, options, expected
):
    configure("spark.sql.session.timeZone", "Pacific/Chatham")
    attempted_batch_ids = []

    class FailOnceJob(job_type):
        def record(self, log, batch_id, rows):
            logged = super().record(log, batch_id, rows)
            attempted_batch_ids.append(batch_id)
            if attempted_batch_ids == [0, 1]:
                raise InterruptedError("stopped between the log and the table")
            return logged

    rng = random.Random(3)
    rows = generate_dense_taps(3)
    delay_hours = [0] * 8 + [3, 70]
    rows.sort(
        key=lambda row: row["tap_ts_utc"] + timedelta(hours=rng.choice(delay_hours))
    )
    job = open_job(FailOnceJob, max_files_per_batch=1, **options)
    for start in range(0, len(rows), 600):
        write_feed_file(job, "badge_taps", rows[start : start + 600])
    with pytest.raises(StreamingQueryException, match="stopped between"):
        job.catch_up()
    job.catch_up()
    assert attempted_batch_ids[:4] == [0, 1, 1, 2]
    assert sorted(job.current().collect()) == expected(rows)


def test_entry_times_out_and_late_exit_retracts_alert(spark, open_job):
    job = open_job(LiveMissingExits)

    def get_pending_badges() -> list[str]:
        state_df = spark.read.format("statestore").load(job.store.path("checkpoint"))
        entries_df = state_df.selectExpr("inline(value.groupState.waiting)")
        return sorted(row.emp_id for row in entries_df.collect())

    entries = [tap("ann", at(0, "09:00"), floor=2), tap("bo", at(0, "18:00"))]
    assert process_taps_and_collect(job, *entries, tap("cy", at(1, "01:00"))) == []
    assert get_pending_badges() == ["bo", "cy"]
    late_duplicate = tap("ann", at(0, "09:00"))
    tap_after_timeout = tap("bo", at(1, "01:00:00.000001"), "out")
    assert process_taps_and_collect(job, late_duplicate, tap_after_timeout) == [
        ("ann", "W1", at(0, "09:00"), 1, 2)
    ]
    assert get_pending_badges() == ["cy"]
    exits = [tap("dee", at(40, "12:00"), "out"), tap("ann", at(1, "01:00"), None)]
    assert process_taps_and_collect(job, *exits) == [("cy", "W1", at(1, "01:00"), 1, 1)]
    assert get_pending_badges() == []
    with pytest.raises(ValueError, match="start anew"):
        open_job(LiveMissingExits, hours=12).catch_up()


def test_on_time_taps_are_joined_and_late_taps_are_reconciled_from_log(spark, open_job):
    job = open_job(LiveBadgeConflicts, lateness=timedelta(hours=1))
    assert process_taps_and_collect(job, tap("ann", at(0, "09:00"))) == []
    joined_conflict = ("ann", "W3", at(0, "09:30"), "W1", at(0, "09:00"))
    on_time_taps = [
        tap("ann", at(0, "09:30"), workplace_code="W3"),
        tap("bo", at(9, "09:00")),
    ]
    assert process_taps_and_collect(job, *on_time_taps) == [joined_conflict]
    assert process_taps_and_collect(
        job, tap("ann", at(0, "09:10"), workplace_code="W2")
    ) == [
        ("ann", "W2", at(0, "09:10"), "W1", at(0, "09:00")),
        ("ann", "W3", at(0, "09:30"), "W2", at(0, "09:10")),
    ]

    log_rows = job.sightings.read().collect()
    assert [row[:5] for row in log_rows if row.other_workplace] == [joined_conflict]
    assert [row.workplace_code for row in log_rows if not row.was_joined] == ["W2"]
    reader = spark.read.format("statestore").option("joinSide", "left")
    state_rows = reader.load(job.store.path("checkpoint")).collect()
    assert [row.value.emp_id for row in state_rows] == ["bo"]


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [(LiveMissingExits, plain_missing_exits), (LiveBadgeConflicts, plain_conflicts)],
)
def test_late_taps_are_reconciled_against_compacted_log(open_job, job_type, expected):
    job = open_job(job_type, max_files_per_batch=1)
    rows = generate_dense_taps(7, size=600)
    for file_index in range(3):
        write_feed_file(job, "badge_taps", rows[file_index::4])
    job.catch_up()
    (log,) = job.logs
    assert len(log.batches()) > 2
    replaced_files = make.data_files(job.store.path(log.table))

    job.compact()
    assert len(log.batches()) == 2
    # Corrupt the pre-compaction files so that any attempt to read them fails.
    for file in replaced_files:
        file.write_bytes(b"unreadable")
    assert process_taps_and_collect(job, *rows[3::4]) == expected(rows) != []


def test_backlog_bypasses_stream_join_without_losing_conflicts(open_job, monkeypatch):
    monkeypatch.setattr("deskledger.streaming.conflicts.JOINED_BACKLOG_TAPS", 50)
    job = open_job(LiveBadgeConflicts)
    rows = generate_dense_taps(11)
    rows.sort(key=lambda row: row["tap_ts_utc"])
    backlog = [row for i, row in enumerate(rows[:1000]) if i % 10]
    assert process_taps_and_collect(job, *backlog) == plain_conflicts(backlog)
    assert 0 < job.sightings.read().filter("was_joined").count() <= 100
    assert process_taps_and_collect(
        job, *rows[:1000:10], *rows[1000:]
    ) == plain_conflicts(rows)
