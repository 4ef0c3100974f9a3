"""Streaming tests for out-of-order events and recovery from a crash after a write."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deskledger import Sources
from deskledger.operators.local_time import localize
from deskledger.queries.duckdb_sql import build_statement
from deskledger.streaming.doors import LiveVisits
from tests import builders as make
from tests.builders import at, data_files, day, tap


def write_feed_file(job, source, rows):
    feed_dir = Path(job.feed.path(source))
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make.arrow_table(source, rows),
        feed_dir / f"{len(data_files(feed_dir))}.parquet",
    )


def build_edge_case_estate():
    badges = [f"b{i}" for i in range(30)]
    start_offset = (date(2025, 10, 22) - make.MONDAY).days
    bookings = [
        make.booking(badge, start_offset + n) for badge in badges for n in (0, 4, 9, 40)
    ]
    return {
        "estate_floor": make.MULTI_TIMEZONE_FLOORS,
        "hr_roster": [
            make.employee(badge) for badge in (*badges, "pass", "never seen")
        ],
        "badge_taps": make.generate_edge_case_taps(seed=4, size=1800),
        "leave_requests": [make.leave("b1", start_offset, start_offset + 3)],
        "desk_bookings": bookings
        + bookings[:20]
        + [make.booking("b2", start_offset, status=None)],
        "desk_allocation": [make.allocation(18)],
    }


def test_late_arriving_entry_tap_retracts_published_visit(spark, store, tmp_path):
    job = LiveVisits(
        str(tmp_path / "feed"), store, make.sources(spark, make.small_estate())
    )
    write_feed_file(
        job,
        "badge_taps",
        [tap("ann", at(7, "04:00"), "out"), tap("bo", at(-7, "09:00"))],
    )
    job.catch_up()
    assert job.current().count() == 2
    initial_files = data_files(store.path("visits"))

    write_feed_file(job, "badge_taps", [tap("ann", at(6, "20:00"))])
    job.catch_up()
    visits = job.current().select("emp_id", "local_date", "hours_present").collect()
    assert sorted(visits) == [("ann", day(6), 8.0), ("bo", day(-7), 0.0)]
    assert initial_files and initial_files <= data_files(store.root)


def local_taps(spark, rows):
    floors_df = make.create_dataframe(spark, "estate_floor", [make.floor()])
    return localize(make.create_dataframe(spark, "badge_taps", rows), floors_df)
