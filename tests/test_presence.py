from __future__ import annotations

from collections import Counter, defaultdict
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from deskledger import Period, TapHistory
from deskledger.operators.local_time import localize
from deskledger.operators.occupancy import approx_distinct_badges
from deskledger.queries import taps as queries
from deskledger.queries.duckdb_sql import build_statement
from tests.builders import (
    MULTI_TIMEZONE_FLOORS,
    at,
    day,
    generate_edge_case_taps,
    floor,
    create_dataframe,
    tap,
)
from tests.comparison import assert_same_rows


def history(spark, taps, floors=None):
    floors = create_dataframe(
        spark, "estate_floor", floors or [floor(), floor(floor=2)]
    )
    return TapHistory(create_dataframe(spark, "badge_taps", taps).coalesce(1), floors)


def reference_visits(taps):
    """Compute expected business dates and visits by iterating over each badge's taps in order."""
    timezones = {
        (row["workplace_code"], row["floor"]): row["timezone"]
        for row in MULTI_TIMEZONE_FLOORS
    }
    events_by_badge = defaultdict(list)
    for row in taps:
        floor_key = row["workplace_code"], row["floor"]
        if row["emp_id"] is not None and floor_key in timezones:
            local_ts = (
                row["tap_ts_utc"]
                .replace(tzinfo=UTC)
                .astimezone(ZoneInfo(timezones[floor_key]))
            )
            event = (
                local_ts.replace(tzinfo=None),
                row["direction"] != "in",
                *floor_key,
            )
            events_by_badge[row["emp_id"]].append(event)
    events_by_visit = defaultdict(list)
    for badge, events in events_by_badge.items():
        entry_date = None
        for event in sorted(events):
            entry_date = entry_date if event[1] else event[0].date()
            events_by_visit[badge, entry_date or event[0].date()].append(event)
    dated_taps = Counter(
        (*key, event[0]) for key, events in events_by_visit.items() for event in events
    )
    visits = set()
    for key, events in events_by_visit.items():
        first_ts, last_ts = events[0][0], events[-1][0]
        dwell = last_ts.replace(second=0, microsecond=0) - first_ts.replace(
            second=0, microsecond=0
        )
        visits.add(
            (
                *key,
                first_ts,
                last_ts,
                len(events),
                *events[0][2:],
                dwell.total_seconds() / 3600,
            )
        )
    return dated_taps, visits


@pytest.mark.parametrize(("seed", "is_huge"), [(1, False), (2, True)])
def test_visits_match_reference_implementation(
    spark, request, configure, seed, is_huge
):
    configure("spark.sql.session.timeZone", "America/Santiago")
    if is_huge:
        request.getfixturevalue("as_if_huge")
    taps = generate_edge_case_taps(seed)
    tap_history = history(spark, taps, MULTI_TIMEZONE_FLOORS)
    expected_dated_taps, expected_visits = reference_visits(taps)
    assert set(map(tuple, tap_history.visits.collect())) == expected_visits
    rows = tap_history.dated_taps.select(
        "emp_id", "business_date", "tap_ts_local"
    ).collect()
    assert Counter(map(tuple, rows)) == expected_dated_taps


def test_visits_handle_edge_cases(spark):
    taps = [
        tap("night", at(0, "20:00")),
        tap("night", at(1, "04:00"), "out"),
        tap("night", at(1, "20:00")),
        tap("night", at(2, "05:00"), "out"),
        tap("lone exit", at(0, "17:00"), "out"),
        tap("forgot", at(0, "09:00")),
        tap("forgot", at(2, "17:00"), "out"),
        tap("just enough", at(0, "09:00:50")),
        tap("just enough", at(0, "11:30:10"), "out"),
        tap("tie", at(0, "09:00")),
        tap("tie", at(1, "09:00"), "out", floor=1),
        tap("tie", at(1, "09:00"), "in", floor=2),
        tap(None, at(5, "09:00")),
        tap("nowhere", at(9, "09:00"), floor=7),
    ]
    tap_history = history(spark, taps)
    visits_df = tap_history.visits.select(
        "emp_id", "local_date", "hours_present", "tap_count", "tap_floor"
    )
    assert set(map(tuple, visits_df.collect())) == {
        ("night", day(0), 8.0, 2, 1),
        ("night", day(1), 9.0, 2, 1),
        ("lone exit", day(0), 0.0, 1, 1),
        ("forgot", day(0), 56.0, 2, 1),
        ("just enough", day(0), 2.5, 2, 1),
        ("tie", day(0), 0.0, 1, 1),
        ("tie", day(1), 0.0, 2, 2),
    }
    assert tap_history.period == Period(day(0), day(5))


def test_inlining_timezones_does_not_change_local_times(spark, monkeypatch):
    taps_df = create_dataframe(spark, "badge_taps", generate_edge_case_taps(3))
    floors_df = create_dataframe(spark, "estate_floor", MULTI_TIMEZONE_FLOORS)
    local_ts_expr = "convert_timezone('UTC', timezone, tap_ts_utc) as tap_ts_local"
    expected_df = taps_df.join(floors_df, ["workplace_code", "floor"]).selectExpr(
        "tap_ts_utc", local_ts_expr
    )
    for max_inlined_zones in (0, 1, 24):
        monkeypatch.setattr(
            "deskledger.operators.local_time._NAMED_ZONES", max_inlined_zones
        )
        assert_same_rows(
            localize(taps_df, floors_df).select(expected_df.columns), expected_df
        )


def test_dwell_ignores_dst_change_in_session_timezone(spark, configure):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    dst_gap_ts = datetime(2025, 3, 30, 2, 30)
    exit_ts = datetime(2025, 3, 30, 6, 0)
    visit = history(
        spark, [tap("ann", dst_gap_ts), tap("ann", exit_ts, "out")]
    ).visits.first()
    assert (visit.first_tap_ts, visit.hours_present) == (dst_gap_ts, 3.5)


@pytest.mark.parametrize("partitions", [3, 4])
@pytest.mark.parametrize("tapped_floor", [1, 2])
def test_unknown_timezone_raises_regardless_of_partition_count(
    spark, partitions, tapped_floor
):
    taps_df = create_dataframe(
        spark, "badge_taps", [tap("ann", at(0, "09:00"), floor=tapped_floor)] * 8
    )
    floors_df = create_dataframe(
        spark, "estate_floor", [floor(), floor(floor=2, timezone="Mars/Olympus")]
    )
    with pytest.raises(ValueError, match="Mars/Olympus"):
        TapHistory(taps_df.repartition(partitions), floors_df).visits.collect()


def test_badge_estimates_are_close_to_exact_counts(spark, data_dir, duck):
    exact_counts = duck.sql(f"""
        select scope_column, scope_value, coalesce(week, 'all'), count(*), count(distinct emp_id)
        from (select *, strftime(local_date, '%G-W%V') as week from ({build_statement("localize_taps")}))
        unpivot (scope_value for scope_column in (workplace_code, city, region))
        where emp_id is not null
        group by scope_column, scope_value, rollup (week)""").fetchall()
    estimates = {
        row[:3]: row
        for row in queries.approx_distinct_badges(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for *key, tap_count, badge_count in exact_counts:
        assert estimates[tuple(key)].taps == tap_count
        assert abs(estimates[tuple(key)].badges - badge_count) <= max(
            0.05 * badge_count, 2
        )


def test_high_cardinality_badge_estimates_ignore_duplicates_and_row_order(spark):
    taps_df = spark.range(90_000).selectExpr(
        "string(id) as emp_id",
        "string(id % 3) as workplace_code",
        "'Alder' as city",
        "'EMEA' as region",
        "date '2025-06-02' + int(id % 14) as local_date",
    )
    baseline_df = approx_distinct_badges(taps_df)
    assert all(
        row.badges == pytest.approx(row.taps, rel=0.05) for row in baseline_df.collect()
    )
    with_duplicates_df = approx_distinct_badges(taps_df.union(taps_df).repartition(3))
    assert_same_rows(with_duplicates_df.drop("taps"), baseline_df.drop("taps"))
