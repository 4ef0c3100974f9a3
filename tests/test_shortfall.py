from __future__ import annotations

import math
import random

import numpy as np
import pytest

from deskledger.operators.shortfall import with_shortfalls

SCHEMA = (
    "chances array<struct<chance double, people long>>, allocated_workstations long, "
    "kept_workstations long"
)


def compute_risks(pmf: np.ndarray, allocated: int, retained: int) -> tuple[float, ...]:
    demand = np.arange(len(pmf))
    outcomes = (
        demand,
        demand > allocated,
        demand > retained,
        np.maximum(demand - retained, 0),
    )
    return tuple(pmf @ outcome for outcome in outcomes)


def reference_attendance_distribution(cohorts: list[tuple]) -> np.ndarray:
    pmf = np.ones(1)
    for probability, headcount in cohorts:
        for _ in range(headcount):
            pmf = np.convolve(pmf, [1 - probability, probability])
    return pmf


def test_shortfall_risks_match_reference_convolution(spark):
    rng = random.Random(1)
    units = [([], 0, 0), ([(1.0, 3)], 3, 2), ([(0.5, 1)], 1, 0), ([(0.0, 9)], 0, 0)]
    units += [([(1.0, 5000), (0.5, 2)], 5001, 17), ([(1 / 12, 4000)], 10**9, 0)]
    for _ in range(200):
        max_headcount = rng.choice([2, 8, 60, 400])
        cohorts = [
            (days / 12, rng.randint(1, max_headcount))
            for days in rng.sample(range(13), 5)
        ]
        mean = round(sum(probability * headcount for probability, headcount in cohorts))
        units.append(
            (cohorts, mean + rng.randrange(12), max(mean + rng.randrange(-9, 9), 0))
        )
    for row in with_shortfalls(spark.createDataFrame(units, SCHEMA)).collect():
        cohorts, allocated, retained = units.pop(0)
        assert row[2:] == pytest.approx(
            compute_risks(
                reference_attendance_distribution(cohorts), allocated, retained
            ),
            abs=1e-9,
        )
        assert min(row) >= 0 and max(row.risk_now, row.risk_after) <= 1


def test_shortfall_risks_stay_accurate_for_large_units(spark):
    """Compare with Stirling's approximation of P(X = m) for X ~ Binomial(2m, 0.5)."""
    mean = 20_000_000
    pmf_at_mean = (1 - 1 / (8 * mean)) / math.sqrt(math.pi * mean)
    unit_df = spark.createDataFrame([([(0.5, 2 * mean)], mean - 1, mean)], SCHEMA)
    expected = (
        mean,
        (1 + pmf_at_mean) / 2,
        (1 - pmf_at_mean) / 2,
        mean * pmf_at_mean / 2,
    )
    assert with_shortfalls(unit_df).first()[2:] == pytest.approx(expected, abs=1e-7)
