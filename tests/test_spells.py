"""Test sweep-line operators against a brute-force reference, and absence spells on examples."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from deskledger.functions.literals import create_literal_df
from deskledger.operators.clashes import collect_absences
from deskledger.operators.coverage import merge_spans, span_depths
from deskledger.operators.spells import absence_spells, lendable_desks
from tests import builders as make
from tests.builders import day

SCHEMA = "key string, first bigint, last bigint"


def generate_intervals() -> list[tuple]:
    """Generate intervals around 0: some reversed, open or duplicated, and a third on a hot key."""
    rng, rows = random.Random(8), []
    for _ in range(120):
        start = rng.randrange(-150, 150)
        length = rng.choice([-3, 0, 1, 1, 2, 4, 7, 30])
        rows.append(
            (rng.choice(["hot", "hot", "a", "b", "c", None]), start, start + length - 1)
        )
    return [*rows, *rows[:10], ("a", None, 5), ("a", 5, None), ("d", 1, 4), ("d", 5, 9)]


def reference_spells(rows: list[tuple], max_gap: int | None = None) -> list[tuple]:
    """Return intervals of constant overlap depth, or merged intervals if ``max_gap`` is given."""
    non_null_rows = (row for row in rows if None not in row)
    depths = Counter(
        (key, pos) for key, start, end in non_null_rows for pos in range(start, end + 1)
    )
    runs = []
    for (key, pos), depth in sorted(depths.items()):
        group_key = (key, depth) if max_gap is None else (key,)
        if (
            runs
            and runs[-1][0] == group_key
            and pos - runs[-1][2] <= (max_gap or 0) + 1
        ):
            runs[-1][2] = pos
        else:
            runs.append([group_key, pos, pos])
    return [
        (group_key[0], start, end, *group_key[1:]) for group_key, start, end in runs
    ]


@pytest.fixture
def span(spark):
    return F.col("first"), F.col("last")


@pytest.mark.parametrize(("chunk_bits", "max_gap"), [(2, 0), (10, 3)])
def test_sweep_line_matches_brute_force_reference(
    spark, capsys, span, chunk_bits, max_gap
):
    rows = generate_intervals()
    intervals_df = create_literal_df(spark, rows, SCHEMA)
    depths_df = span_depths(intervals_df, ["key"], span, chunk_bits)
    assert sorted(depths_df.collect()) == reference_spells(rows)
    merged_df = merge_spans(intervals_df, ["key"], span, max_gap, chunk_bits)
    assert sorted(merged_df.collect()) == reference_spells(rows, max_gap)

    depths_df.explain()
    windows = re.findall(r"Window \[.*", capsys.readouterr().out)
    assert windows and all("_chunk" in window for window in windows)


def test_merge_spans_handles_empty_input_and_rejects_negative_gap(spark, span):
    empty_df = create_literal_df(spark, [], SCHEMA)
    assert merge_spans(empty_df, ["key"], span).collect() == []
    with pytest.raises(ValueError, match="negative"):
        merge_spans(empty_df, ["key"], span, -1)


def test_absences_merge_across_weekends_and_make_desks_lendable(spark):
    two_week_leave = make.leave("bo", 10, 23)
    tables = {
        "leave_requests": [
            make.leave("ann", 2, 4),
            make.leave("ann", 7, 13),
            make.leave("ann", 9, 8),
            make.leave("ann", 14, 16, status="pending"),
            make.leave("ann", 17, 18),
            two_week_leave,
            two_week_leave,
            make.leave("sharer", 0, 30),
            make.leave("leaver", 0, 30),
        ],
        "travel_bookings": [make.trip("ann", 0, 2)],
        "assignments": [make.assignment("cy", 0, 0, end_date=date.max)],
        "hr_roster": [
            make.employee("ann"),
            make.employee("bo"),
            make.employee("cy", dept_l4="Voles", hire_date=day(5), term_date=day(40)),
            make.employee("sharer", is_free_sharing=True),
            make.employee("leaver", term_date=day(12)),
        ],
        "desk_allocation": [make.allocation(1)],
    }
    sources = make.sources(spark, tables)
    absences_df = collect_absences(sources)
    assert sorted(absence_spells(absences_df).collect()) == [
        ("ann", day(0), day(13), 14, 2, 1, 0),
        ("ann", day(17), day(18), 2, 1, 0, 0),
        ("bo", day(10), day(23), 14, 1, 0, 0),
        ("cy", day(0), date.max, (date.max - day(0)).days + 1, 0, 0, 1),
        ("leaver", day(0), day(30), 31, 1, 0, 0),
        ("sharer", day(0), day(30), 31, 1, 0, 0),
    ]
    lendable_df = lendable_desks(
        absences_df, sources["hr_roster"], sources["desk_allocation"]
    )
    assert sorted(lendable_df.collect()) == [
        ("Otters", "W1", 1, day(0), day(9), 10, 1, 1),
        ("Otters", "W1", 1, day(10), day(13), 4, 2, 1),
        ("Otters", "W1", 1, day(14), day(23), 10, 1, 1),
        ("Voles", "W1", 1, day(5), day(40), 36, 1, 0),
    ]
