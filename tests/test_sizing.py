from __future__ import annotations

import numpy as np
import pytest

from deskledger import SizingPolicy
from deskledger.functions.literals import create_literal_df
from deskledger.operators import bootstrap, scenarios, sizing
from deskledger.runtime import materialize
from tests import builders as make
from tests.builders import day

# Per team: allocated desks, and desks used by day offset.
UNITS = {
    "spread": (20, {0: 4, 7: 6, 14: 8, 21: 10, 1: 2}),
    "short": (10, {0: 4, 7: 6, 14: 8, 21: 10}),
    "idle": (0, {0: 0, 7: 0}),
    "steady": (60, {0: 50, 7: 50}),
    "tied": (9, {0: 5, 7: 5, 1: 2, 8: 8}),
    "new": (30, {0: 3, 1: 4}),
}


@pytest.fixture(scope="module")
def demand(spark):
    allocations = [
        make.allocation(desks, dept_l4=team) for team, (desks, _) in UNITS.items()
    ]
    usage_rows = [
        (team, day(offset), desks, True)
        for team, (_, series) in UNITS.items()
        for offset, desks in series.items()
    ]
    usage_df = create_literal_df(
        spark,
        [*usage_rows, ("spread", day(5), 99, False)],
        "dept_l4 string, local_date date, desks_consumed bigint, is_demand_eligible_day boolean",
    )
    usage_df = usage_df.join(
        make.create_dataframe(spark, "desk_allocation", allocations), "dept_l4"
    )
    return materialize(sizing.unit_demand(usage_df))


def collect_sized_units(demand, **policy):
    return {
        row.dept_l4: row
        for row in sizing.size_units(demand, SizingPolicy(**policy)).collect()
    }


def outcome(unit):
    return (
        unit.required_workstations,
        unit.recoverable_workstations,
        unit.monthly_saving,
    )


def test_parametric_sizing(demand):
    units = collect_sized_units(demand)
    assert units["spread"].percentile_demand == pytest.approx(10.309, abs=1e-3)
    assert outcome(units["spread"]) == (12, 8, 4000.0)
    assert outcome(units["short"]) == (12, 0, 0.0) and units["short"].is_undersized
    assert outcome(units["idle"]) == (1, 0, 0.0) and units["idle"].recovery_rate is None
    assert outcome(units["steady"]) == (56, 4, 2000.0)
    assert (units["tied"].peak_weekday, units["tied"].weekday_sd) == (0, 0.0)


def test_empirical_sizing(demand):
    unit = collect_sized_units(demand, estimator="empirical")["spread"]
    assert unit.percentile_demand == 9.4
    assert outcome(unit) == (11, 9, 4500.0)


def test_no_desks_are_recovered_below_min_weeks(demand):
    assert outcome(collect_sized_units(demand)["new"]) == (5, 0, 0.0)
    assert outcome(collect_sized_units(demand, min_weeks=1)["new"]) == (5, 25, 12500.0)


@pytest.mark.parametrize("estimator", ["parametric", "empirical"])
def test_recovery_never_increases_with_percentile_or_buffer(demand, estimator):
    sweep_df = scenarios.sensitivity_sweep(demand, SizingPolicy(estimator=estimator))
    rows = sweep_df.sort("percentile", "buffer").collect()
    desks = np.array([row.recoverable_workstations for row in rows]).reshape(6, 5)
    assert (np.diff(desks, axis=0) <= 0).all() and (np.diff(desks, axis=1) <= 0).all()
    assert desks[0, 0] > desks[-1, -1]


def test_recovery_totals_are_zero_for_empty_input(demand):
    (totals,) = sizing.recovery_totals(demand.limit(0), SizingPolicy()).collect()
    assert (totals.units, totals.monthly_saving, totals.recovery_rate) == (0, 0.0, None)


UNIT_SCHEMA = (
    "city string, recoverable_workstations bigint, allocated_workstations bigint"
)


@pytest.mark.parametrize("blocks", [1, 8])
def test_interval_matches_reference_bootstrap(spark, monkeypatch, blocks):
    monkeypatch.setattr(bootstrap, "BLOCKS", blocks)
    rng = np.random.default_rng(5)
    allocated = rng.integers(0, 12, 150)
    recoverable = rng.integers(0, allocated + 1) * (rng.random(150) < 0.4)
    rows = zip(["Alder"] * 150, recoverable.tolist(), allocated.tolist(), strict=True)
    units_df = create_literal_df(spark, rows, UNIT_SCHEMA)

    interval = bootstrap.recovery_interval(units_df).first()
    sample_indices = rng.integers(0, 150, (40_000, 150))
    rates = recoverable[sample_indices].sum(axis=1) / allocated[sample_indices].sum(
        axis=1
    )
    assert (interval.units, interval.point) == (
        150,
        recoverable.sum() / allocated.sum(),
    )
    assert np.quantile(rates, 0.01) <= interval.low <= np.quantile(rates, 0.05)
    assert np.quantile(rates, 0.95) <= interval.high <= np.quantile(rates, 0.99)
    assert bootstrap.recovery_interval(units_df.repartition(5)).first() == interval


def test_scopes_are_resampled_independently(spark):
    rows = [("Alder", 1, 4), ("Birch", 0, 0), ("Cedar", 0, 10), ("Cedar", 10, 10)]
    units_df = create_literal_df(spark, rows, UNIT_SCHEMA)
    intervals_df = bootstrap.scoped_recovery_intervals(units_df, ("city",))
    assert sorted(row[1:] for row in intervals_df.collect()) == [
        ("Alder", 1, 0.25, 0.25, 0.25),
        ("Birch", 1, 0.0, 0.0, 0.0),
        ("Cedar", 2, 0.5, 0.0, 1.0),
    ]


def test_interval_is_independent_of_other_scope_sizes(spark):
    def compute_alder_interval(other_unit_count):
        rows = [("Alder", n % 7, 10 + n) for n in range(40)]
        rows += [("Birch", 1, 1 + n) for n in range(other_unit_count)]
        units_df = create_literal_df(spark, rows, UNIT_SCHEMA)
        return min(
            bootstrap.scoped_recovery_intervals(
                units_df, ("city",), replicates=200
            ).collect()
        )

    assert compute_alder_interval(0) == compute_alder_interval(2001)


def test_interval_without_units_is_all_zeros(spark):
    empty_df = create_literal_df(spark, [], UNIT_SCHEMA)
    assert bootstrap.recovery_interval(empty_df).first() == (0, 0, 0, 0)
