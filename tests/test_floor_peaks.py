"""Test peak occupancy against a brute-force headcount at each arrival time."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from deskledger.functions.literals import create_literal_df
from deskledger.operators.occupancy import floor_peak_occupancy
from deskledger.operators.presence import VISIT_SCHEMA
from tests import builders as make
from tests.metrics import shuffles


@pytest.mark.parametrize("step", [timedelta(hours=1), timedelta(microseconds=1)])
def test_peak_occupancy_shuffles_arrivals_and_departures_once(spark, tmp_path, step):
    rng = random.Random(2)
    base_ts = datetime(1969, 12, 31, 20)
    num_steps = timedelta(hours=9) // step
    intervals = [
        sorted(base_ts + rng.randrange(num_steps) * step for _ in "ab")
        for _ in range(300)
    ]
    rows = [
        (str(i), base_ts.date(), *interval, 2, "W1", 1, 0.0)
        for i, interval in enumerate(intervals)
    ]
    floors_df = make.create_dataframe(spark, "estate_floor", [make.floor()])
    with shuffles(spark, tmp_path) as shuffle_metrics:
        (peak,) = floor_peak_occupancy(
            create_literal_df(spark, rows, VISIT_SCHEMA), floors_df
        ).collect()
    negated_peak, peak_ts = min(
        (-sum(start <= ts <= end for start, end in intervals), ts)
        for ts, _ in intervals
    )
    assert (peak.visits, peak.peak_present, peak.peak_ts) == (
        len(intervals),
        -negated_peak,
        peak_ts,
    )
    assert 0 < shuffle_metrics.rows < 2.2 * len(intervals)
