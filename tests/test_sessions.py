from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import StreamingQueryException

from deskledger.operators import sessions
from deskledger.operators.local_time import localize
from deskledger.streaming.periods import LiveUsePeriods
from tests import builders as make
from tests.builders import at, tap
from tests.test_door_alerts import generate_dense_taps, process_taps_and_collect
from tests.test_streaming import write_feed_file

FLOOR_TIMEZONES = {
    (row["workplace_code"], row["floor"]): row["timezone"]
    for row in make.MULTI_TIMEZONE_FLOORS
}


def reference_use_periods(rows: list[dict], gap_minutes: float) -> list[tuple]:
    runs_by_floor, periods = defaultdict(list), []
    for row in sorted(rows, key=lambda row: row["tap_ts_utc"]):
        floor_runs = runs_by_floor[row["workplace_code"], row["floor"]]
        if not floor_runs or row["tap_ts_utc"] - floor_runs[-1][-1][
            "tap_ts_utc"
        ] > timedelta(minutes=gap_minutes):
            floor_runs.append([])
        floor_runs[-1].append(row)
    for floor_key, timezone in FLOOR_TIMEZONES.items():
        previous_end = None
        for run in runs_by_floor[floor_key]:
            start = run[0]["tap_ts_utc"]
            end = run[-1]["tap_ts_utc"]
            local_start = (
                start.replace(tzinfo=UTC)
                .astimezone(ZoneInfo(timezone))
                .replace(tzinfo=None)
            )
            badges = {row["emp_id"] for row in run} - {None}
            idle_minutes = previous_end and (start - previous_end) / timedelta(
                minutes=1
            )
            periods.append(
                (
                    *floor_key,
                    start,
                    end,
                    local_start,
                    len(run),
                    len(badges),
                    idle_minutes,
                )
            )
            previous_end = end
    return sorted(periods)


def compute_use_periods(spark, rows: list[dict], gap_minutes: float = 60):
    floors_df = make.create_dataframe(spark, "estate_floor", make.MULTI_TIMEZONE_FLOORS)
    taps_df = localize(make.create_dataframe(spark, "badge_taps", rows), floors_df)
    return sessions.floor_use_periods(taps_df, gap_minutes)


@pytest.mark.parametrize(
    ("minutes", "chunk"), [(60, 256), (20, 3), (30, 1), (0.5, 256)]
)
def test_periods_match_reference_implementation(
    spark, monkeypatch, configure, minutes, chunk
):
    configure("spark.sql.session.timeZone", "Europe/London")
    monkeypatch.setattr(sessions, "TICKS_PER_CHUNK", chunk)
    rows = generate_dense_taps(5) + generate_dense_taps(6, datetime(1969, 12, 30), 700)
    assert sorted(
        compute_use_periods(spark, rows, minutes).collect()
    ) == reference_use_periods(rows, minutes)


def test_continuous_use_yields_one_period_with_windows_partitioned_by_chunk(
    spark, capsys, as_if_huge
):
    rows = [tap("ann", at(0, "00:30") + timedelta(hours=hour)) for hour in range(2000)]
    periods_df = compute_use_periods(spark, rows)
    assert (
        periods_df.collect() == reference_use_periods(rows, 60)
        and periods_df.count() == 1
    )
    periods_df.explain()
    windows = re.findall(r"Window \[.*", capsys.readouterr().out)
    assert windows and all("chunk" in window for window in windows)


def test_empty_input_yields_no_periods_and_gap_must_be_positive(spark):
    assert compute_use_periods(spark, []).collect() == []
    with pytest.raises(ValueError, match="positive"):
        compute_use_periods(spark, [], 0)


@pytest.fixture
def open_job(spark, store, tmp_path):
    def create_job(job_class=LiveUsePeriods, **options):
        sources = make.sources(spark, {"estate_floor": make.MULTI_TIMEZONE_FLOORS})
        return job_class(str(tmp_path / "feed"), store, sources, **options)

    return create_job


def drop_badge_count(periods: list[tuple]) -> list[tuple]:
    return [(*period[:6], period[7]) for period in periods]


@pytest.mark.parametrize("minutes", [0.5, 70, 3000])
def test_runs_merged_out_of_order_match_reference_periods(spark, configure, minutes):
    configure("spark.sql.session.timeZone", "Pacific/Chatham")
    rows = generate_dense_taps(8, size=500) + generate_dense_taps(
        9, datetime(1969, 12, 30), 300
    )
    rows += [tap("ann", at(days, "23:30")) for days in (0, 2, 5)]
    gap = timedelta(minutes=minutes)
    floors_df = make.create_dataframe(spark, "estate_floor", make.MULTI_TIMEZONE_FLOORS)
    early_df, late_df = (
        sessions.preaggregate_runs(
            localize(
                make.create_dataframe(spark, "badge_taps", rows[offset::2]), floors_df
            ),
            gap,
        )
        for offset in (0, 1)
    )
    runs_df = sessions.daily_runs(
        sessions.daily_runs(early_df, gap).unionByName(late_df), gap
    )
    periods_df = sessions.merge_runs_into_periods(runs_df, gap)
    assert sorted(periods_df.collect()) == drop_badge_count(
        reference_use_periods(rows, minutes)
    )


def test_late_tap_merges_two_periods_by_rewriting_one_day(open_job):
    job = open_job()
    rows = [tap("ann", at(0, "00:30") + timedelta(hours=hour)) for hour in range(1000)]
    late_tap = rows.pop(500)
    assert [period.idle_minutes for period in process_taps_and_collect(job, *rows)] == [
        None,
        120,
    ]
    assert process_taps_and_collect(job, late_tap) == drop_badge_count(
        reference_use_periods([*rows, late_tap], 60)
    )
    changed_keys = job.table.changed_keys(1).collect()
    assert {key.start_ts_utc.date() for key in changed_keys} == {
        late_tap["tap_ts_utc"].date()
    }
    with pytest.raises(ValueError, match="start anew"):
        open_job(gap_minutes=30).catch_up()


def test_batch_retry_is_idempotent(open_job):
    attempts = []

    class FailOnceJob(LiveUsePeriods):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            attempts.append(batch_id)
            if attempts == [0, 1]:
                raise InterruptedError("stopped between the table and the checkpoint")

    rows = generate_dense_taps(10, size=900)
    random.Random(10).shuffle(rows)
    job = open_job(FailOnceJob, gap_minutes=20, max_files_per_batch=1)
    unknown_floor_taps = [tap("ann", at(0, "09:00"), floor=99)]
    for batch_rows in (rows[::2], rows[1::2], unknown_floor_taps):
        write_feed_file(job, "badge_taps", batch_rows)
    with pytest.raises(StreamingQueryException, match="stopped between"):
        job.catch_up()
    job.catch_up()
    assert attempts == [0, 1, 1, 2]
    assert sorted(job.current().collect()) == drop_badge_count(
        reference_use_periods(rows, 20)
    )
