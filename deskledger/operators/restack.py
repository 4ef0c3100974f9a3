"""Plan team moves that vacate whole floors, since leases are terminated per floor.

Each building is planned independently in a single task. Its input is one narrow row per team and
floor, with no per-employee or per-day data, and its cost is O(rows * floors).
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.functions.numbers import round_half_even, sum_or_zero
from deskledger.operators.joins import lookup
from deskledger.runtime import materialize, task_count, task_function
from deskledger.sources.schemas import FLOOR_KEY, UNIT_KEY


class _Unit(NamedTuple):
    desks: int
    home: int
    team: str
    seat_share: float


class _Building:
    """Mutable planning state for one workplace: floor capacities and unit assignments."""

    def __init__(self, seats: pd.DataFrame, floors: pd.DataFrame) -> None:
        self.built = dict(
            zip(floors["floor"], floors["delivered_workstations"], strict=True)
        )
        self.room = dict(self.built)
        self.occupants: dict[int, set[_Unit]] = {
            floor: set() for floor in sorted(self.built)
        }
        self.team_share = Counter()
        for row in seats.itertuples(index=False):
            self.team_share[row.floor, row.dept_l4] = row.seat_share
            if row.is_allocated and row.floor in self.built:
                unit = _Unit(row.desks_needed, row.floor, row.dept_l4, row.seat_share)
                self.occupants[row.floor].add(unit)
                self.room[row.floor] -= unit.desks

    def _best_floor(self, unit: _Unit, free_desks: dict[int, int]) -> int | None:
        """Pick a floor with capacity: occupied first, then highest team share, then best fit."""
        candidates = [
            (
                not self.occupants[floor],
                -self.team_share[floor, unit.team],
                desks,
                floor,
            )
            for floor, desks in free_desks.items()
            if desks >= unit.desks
        ]
        return min(candidates)[-1] if candidates else None

    def _move(self, unit: _Unit, source: int, destination: int) -> None:
        self.occupants[source].remove(unit)
        self.occupants[destination].add(unit)
        for floor, sign in ((source, -1), (destination, 1)):
            self.room[floor] -= sign * unit.desks
            self.team_share[floor, unit.team] += sign * unit.seat_share

    def relieve(self, floor: int) -> None:
        """Greedily move as little as possible off an over-capacity floor; stop if no unit fits."""
        movable_units = sorted(unit for unit in self.occupants[floor] if unit.desks > 0)
        while (excess := -self.room[floor]) > 0:
            num_fitting = bisect_left(movable_units, (max(self.room.values()) + 1,))
            if not num_fitting:
                return
            smallest_sufficient_idx = bisect_left(movable_units, (excess,))
            unit = movable_units.pop(min(smallest_sufficient_idx, num_fitting - 1))
            self._move(unit, floor, self._best_floor(unit, self.room))

    def try_to_empty(self, floor: int) -> None:
        """Move all of a floor's units to other occupied floors, or none if any does not fit."""
        occupied_floors = [
            other for other, units in self.occupants.items() if units and other != floor
        ]
        free_desks = {other: self.room[other] for other in occupied_floors}
        moves = []
        for unit in sorted(self.occupants[floor], reverse=True):
            destination = self._best_floor(unit, free_desks)
            if destination is None:
                return
            free_desks[destination] -= unit.desks
            moves.append((unit, destination))
        for unit, destination in moves:
            self._move(unit, floor, destination)


def _plan_building(seats: pd.DataFrame, floors: pd.DataFrame) -> pd.DataFrame:
    """Rebalance over-capacity floors, then vacate floors, highest rent per moved desk first."""
    building = _Building(seats, floors)
    for floor in building.occupants:
        building.relieve(floor)
    used_desks = [
        max(building.built[floor] - building.room[floor], 1)
        for floor in floors["floor"]
    ]
    for _, floor in sorted(
        zip(floors["rent"] / used_desks, floors["floor"], strict=True), reverse=True
    ):
        building.try_to_empty(floor)

    within_capacity = {
        floor: free_desks >= 0 for floor, free_desks in building.room.items()
    }
    return pd.DataFrame(
        [
            (
                unit.team,
                workplace,
                unit.home,
                floor,
                not building.occupants[unit.home],
                within_capacity[floor],
            )
            for workplace, floor in zip(
                floors["workplace_code"], floors["floor"], strict=True
            )
            for unit in building.occupants[floor]
        ],
        columns=[*UNIT_KEY, "to_floor", "vacates_floor", "has_room"],
    )


def restack_plan(
    requirements_df: DataFrame, floors: DataFrame, seating_df: DataFrame
) -> DataFrame:
    """Return each allocated unit's floor assignment after the restack.

    A unit moves only to vacate its floor (``vacates_floor``) or to rebalance an over-capacity one.
    It is never split, stays in its building, and only moves to a floor with enough free desks.
    ``has_room`` is false if the floor remains over capacity, and null if the floor is missing from
    ``floors``, in which case its units are not moved.
    """
    requirements_df = materialize(requirements_df)
    seats = (
        requirements_df.unionByName(
            seating_df.select(*UNIT_KEY, "seat_share"), allowMissingColumns=True
        )
        .groupBy(UNIT_KEY)
        .agg(
            F.expr("count(desks_needed) > 0 as is_allocated"),
            sum_or_zero("desks_needed").alias("desks_needed"),
            round_half_even(sum_or_zero("seat_share"), 6).alias("seat_share"),
        )
    )
    rent = F.expr("delivered_workstations * cost_per_workstation_month as rent")
    floors = floors.select(*FLOOR_KEY, "delivered_workstations", rent)

    num_partitions = task_count(requirements_df)
    assignments_df = (
        seats.repartition(num_partitions, "workplace_code")
        .groupBy("workplace_code")
        .cogroup(
            floors.repartition(num_partitions, "workplace_code").groupBy(
                "workplace_code"
            )
        )
        .applyInPandas(
            task_function(_plan_building),
            "dept_l4 string, workplace_code string, floor bigint, to_floor bigint, "
            "vacates_floor boolean, has_room boolean",
        )
    )
    return lookup(requirements_df, assignments_df, UNIT_KEY, "left").selectExpr(
        "dept_l4",
        "workplace_code",
        "floor as from_floor",
        "coalesce(to_floor, floor) as to_floor",
        "desks_needed",
        "(to_floor != floor) is true as is_moved",
        "vacates_floor is true as vacates_floor",
        "has_room",
    )


def floors_after_restack(plan_df: DataFrame, floors: DataFrame) -> DataFrame:
    """Return each registered floor's usage before and after the plan, and rent saved if vacated.

    Rent for a floor that is empty both before and after is reported as ``idle_rent``, not a saving.
    """
    usage_df = (
        plan_df.selectExpr(
            "workplace_code",
            "desks_needed",
            "is_moved",
            "stack(2, from_floor, false, to_floor, true) as (floor, is_after)",
        )
        .groupBy(FLOOR_KEY)
        .agg(
            F.expr("sum(if(is_after, 0, desks_needed)) as desks_before"),
            F.expr("sum(if(is_after, desks_needed, 0)) as desks_after"),
            F.expr("count_if(not is_after) as units_before"),
            F.expr("count_if(is_after) as units_after"),
            F.expr("count_if(is_moved and not is_after) as units_moved_out"),
        )
    )
    rent = round_half_even(
        F.expr("delivered_workstations * cost_per_workstation_month"), 2
    )
    return (
        floors.join(usage_df, FLOOR_KEY, "left")
        .fillna(0, usage_df.drop(*FLOOR_KEY).columns)
        .withColumn("is_vacated", F.expr("units_before > 0 and units_after = 0"))
        .withColumn("stays_empty", F.expr("units_before = 0 and units_after = 0"))
        .select(
            *usage_df.columns,
            "delivered_workstations",
            "is_vacated",
            F.when(F.col("is_vacated"), rent).otherwise(0.0).alias("monthly_saving"),
            F.when(F.col("stays_empty"), rent).otherwise(0.0).alias("idle_rent"),
        )
    )
