from __future__ import annotations

import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from deskledger.functions.literals import create_literal_df
from deskledger.operators import clashes, intervals
from deskledger.operators.intervals import overlap_join
from tests import builders as make
from tests.builders import at, day


def generate_intervals(seed: int, size: int) -> list[tuple]:
    """Generate intervals of length 0 to 10**9, about a third of them on one key.

    Includes nulls, reversed bounds and duplicates.
    """
    rng, rows = random.Random(seed), []
    for row_id in range(size):
        start = rng.randrange(-300, 300)
        end = start + rng.choice([0, 0, 1, 3, 4, 15, 16, 70, 10**9, -1])
        bounds = rng.choice([(start, end)] * 20 + [(None, end), (start, None)])
        rows.append((rng.choice([0] * 10 + [None, *range(1, 20)]), row_id, *bounds))
    return rows + rows[:20]


def run_overlap_join(spark, left: list[tuple], right: list[tuple]):
    return overlap_join(
        create_literal_df(spark, left, "key int, one int, a long, b long"),
        create_literal_df(spark, right, "key int, other int, c long, d long"),
        ["key"],
        (F.col("a"), F.col("b")),
        (F.col("c"), F.col("d")),
    )


@pytest.mark.parametrize("tile_rows", [2048, 3])
def test_overlap_join_returns_each_pair_once(spark, monkeypatch, capsys, tile_rows):
    monkeypatch.setattr(intervals, "TILE_ROWS", tile_rows)
    left = generate_intervals(1, 500)
    right = generate_intervals(2, 400)
    expected = [
        (*left_row, *right_row[1:])
        for left_row in left
        for right_row in right
        if None not in (*left_row, *right_row) and left_row[0] == right_row[0]
        if max(left_row[2], right_row[2]) <= min(left_row[3], right_row[3])
    ]
    joined_df = run_overlap_join(spark, left, right)
    assert sorted(joined_df.collect()) == sorted(expected) != []
    joined_df.explain()
    assert not re.search("NestedLoop|Cartesian", capsys.readouterr().out)


def test_exploded_row_count_is_independent_of_interval_length(spark, monkeypatch):
    row_counts, original_tiled = [], intervals._tiled

    def tiled_spy(sides, cell):
        row_counts.extend(side.count() for side in sides)
        return original_tiled(sides, cell)

    monkeypatch.setattr(intervals, "_tiled", tiled_spy)
    points = [(1, i, 1000 * i, 1000 * i) for i in range(100)]
    assert run_overlap_join(spark, [(1, 0, -5, 10**15)], points).count() == 100
    assert row_counts == [2, 200]


def test_overlap_join_with_empty_input_returns_no_rows(spark):
    assert run_overlap_join(spark, [], generate_intervals(1, 5)).collect() == []


def test_absence_clashes_are_resolved_by_kind_then_request_time_then_id(spark):
    undated_request = make.leave("ann", 0, 4, leave_id="A", applied_ts=None)
    tables = {
        "leave_requests": [
            undated_request,
            undated_request,
            make.leave("ann", 4, 6, leave_id="B", applied_ts=at(3, "08:00")),
            make.leave("ann", 0, 9, status="Approved"),
            make.leave("ann", 5, 2),
            make.leave("bo", 0, 9, end_date=None),
        ],
        "travel_bookings": [
            make.trip("ann", 6, 7, booking_id="A"),
            make.trip("ann", 8, 9),
        ],
        "assignments": [
            make.assignment("bo", 0, 0, assignment_id="a", end_date=date.max),
            make.assignment("bo", 3, 3, assignment_id="Z", end_date=date.max),
        ],
        "desk_bookings": [
            make.booking("ann", offset, booking_id="D") for offset in (6, 6)
        ]
        + [make.booking("ann", 10), make.booking("ann", 1, status="cancelled")],
    }
    sources = make.sources(spark, tables)
    absences_df = clashes.collect_absences(sources)
    assert sorted(clashes.absence_clashes(absences_df).collect()) == [
        ("ann", "leave", "B", "leave", "A", day(4), day(4), 1),
        ("ann", "leave", "B", "travel", "A", day(6), day(6), 1),
        (
            "bo",
            "assignment",
            "Z",
            "assignment",
            "a",
            day(3),
            date.max,
            (date.max - day(2)).days,
        ),
    ]
    assert clashes.bookings_during_absence(
        sources["desk_bookings"], absences_df
    ).collect() == [("D", "ann", "W1", 1, day(6), "leave", "B")]
