"""Test the as-of join against a brute-force reference, and break detection on hand-written taps."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deskledger import TapHistory
from deskledger.functions.literals import create_literal_df
from deskledger.operators.as_of import as_of_join
from deskledger.operators.breaks import net_presence, visit_breaks
from deskledger.runtime import materialize
from tests import builders as make
from tests.builders import at, day, tap


def generate_timestamped_rows(seed: int) -> list[tuple]:
    """Generate rows with ties, duplicates, nulls and both negative and positive timestamps."""
    rng = random.Random(seed)
    keys = ["hot", "hot", "a", "b", f"only {seed}", None]
    timestamps = [*range(-40, 40, 3), None]
    rows = [
        (rng.choice(keys), rng.choice(timestamps), rng.randrange(5)) for _ in range(90)
    ]
    return rows + rows[:9]


def reference_asof_join(left: list[tuple], right: list[tuple], sign: int) -> Counter:
    joined = Counter()
    for key, left_ts, left_value in left:
        candidates = [
            (sign * right_ts, right_value, right_ts)
            for right_key, right_ts, right_value in right
            if None not in (key, left_ts, right_ts)
            and right_key == key
            and sign * right_ts <= sign * left_ts
        ]
        _, right_value, right_ts = max(candidates, default=(None, None, None))
        joined[key, left_ts, left_value, right_ts, right_value] += 1
    return joined


@pytest.mark.parametrize(
    ("sign", "chunk_bits", "size"), [(1, 2, 99), (-1, 32, 99), (1, 2, 0)]
)
def test_as_of_join_matches_brute_force(
    spark, capsys, as_if_huge, sign, chunk_bits, size
):
    left = generate_timestamped_rows(1)
    right = generate_timestamped_rows(2)[:size]
    joined_df = as_of_join(
        create_literal_df(spark, left, "key string, asked bigint, value bigint"),
        create_literal_df(spark, right, "key string, offered bigint, other bigint"),
        ["key"],
        sign * F.col("asked"),
        sign * F.col("offered"),
        chunk_bits,
    )
    assert Counter(map(tuple, joined_df.collect())) == reference_asof_join(
        left, right, sign
    )
    joined_df.explain()
    plan = capsys.readouterr().out
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert all("_chunk" in window for window in re.findall(r"Window \[.*", plan))


def test_net_presence_subtracts_only_confirmed_breaks(spark):
    def build_taps(badge: str, *events: str) -> list[dict]:
        return [
            tap(badge, at(0, time), direction)
            for time, direction in map(str.split, events)
        ]

    rows = [
        *build_taps(
            "calls",
            "09:00 in",
            "09:20:50 out",
            "09:20:50 out",
            "16:00:10 in",
            "16:10 out",
        ),
        *build_taps(
            "gaps", "09:00 in", "12:00 in", "12:30 denied", "13:00 in", "17:00 out"
        ),
        *build_taps(
            "ties", "09:00 in", "12:00 out", "12:00 in", "13:00 in", "17:00 out"
        ),
        *build_taps(
            "twice",
            "09:00 in",
            "12:00 out",
            "12:30 out",
            "13:00 in",
            "13:01 in",
            "17:00 out",
        ),
        tap("night", at(0, "22:00")),
        tap("night", at(1, "06:00"), "out"),
        tap("night", at(1, "22:00")),
    ]
    sources = make.sources(spark, {"badge_taps": rows, "estate_floor": [make.floor()]})
    history = TapHistory.of(sources, arrivals=False)
    breaks_df = materialize(visit_breaks(history.dated_taps))
    assert sorted(breaks_df.collect()) == [
        ("calls", day(0), at(0, "09:20:50"), "W1", at(0, "16:00:10"), "W1", 400),
        ("twice", day(0), at(0, "12:30"), "W1", at(0, "13:00"), "W1", 30),
    ]
    assert sorted(net_presence(history.visits, breaks_df, 2.5).collect()) == [
        ("calls", day(0), 430 / 60, 1, 400, 0.5, True),
        ("gaps", day(0), 8.0, 0, 0, 8.0, False),
        ("night", day(0), 8.0, 0, 0, 8.0, False),
        ("night", day(1), 0.0, 0, 0, 0.0, False),
        ("ties", day(0), 8.0, 0, 0, 8.0, False),
        ("twice", day(0), 8.0, 1, 30, 7.5, False),
    ]


def test_limiting_as_of_join_to_skewed_badges_preserves_breaks(spark, monkeypatch):
    rows = make.generate_edge_case_taps(5)
    joined_badges = []

    def as_of_join_spy(left_df, *args):
        joined_badges.append({row.emp_id for row in left_df.collect()})
        return as_of_join(left_df, *args)

    monkeypatch.setattr("deskledger.operators.breaks.as_of_join", as_of_join_spy)
    floors_df = make.create_dataframe(spark, "estate_floor", make.MULTI_TIMEZONE_FLOORS)
    taps_df = materialize(
        TapHistory(
            make.create_dataframe(spark, "badge_taps", rows), floors_df
        ).dated_taps
    )
    results = []
    for threshold in (0, 100):
        monkeypatch.setattr("deskledger.operators.breaks.BUSY_BADGE_TAPS", threshold)
        results.append(sorted(visit_breaks(taps_df).collect()))
    assert results[0] == results[1] and len({row.emp_id for row in results[0]}) > 1
    assert joined_badges[0] > joined_badges[1] == {"pass"}
