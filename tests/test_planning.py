from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

from pyspark.sql import Window
from pyspark.sql import functions as F

from deskledger.functions.literals import create_literal_df
from deskledger.operators import planning, restack
from deskledger.operators.components import connected_components
from deskledger.operators.occupancy import floor_peak_occupancy
from deskledger.operators.presence import VISIT_SCHEMA
from deskledger.operators.ranking import rank_within
from tests import builders as make
from tests.builders import at, day
from tests.comparison import assert_same_rows

DESK_DEMAND_SCHEMA = (
    "dept_l4 string, workplace_code string, floor bigint, desks_needed bigint"
)


def test_distributed_ranking_matches_window_row_number(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr(
        "case when id % 2 = 0 then 'hot' when id % 7 > 0 then string(id % 7) end as city",
        "id % 13 as desks",
        "id",
    )
    order_by = [F.desc("desks"), "id"]
    position = (
        F.row_number()
        .over(Window.partitionBy("city").orderBy(*order_by))
        .alias("position")
    )
    assert_same_rows(
        rank_within(df, "city", order_by), df.select("city", position, "desks", "id")
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    nodes = random.Random(3).sample(range(1000), 160)
    chain = nodes[:100]
    star = nodes[100:150]
    cycle = nodes[150:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle + cycle),
    ]
    roots = connected_components(
        create_literal_df(spark, edges, "a int, b int")
    ).collect()
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert sorted(roots) == sorted(expected)


def test_peak_occupancy_counts_back_to_back_visits_as_overlapping(spark):
    intervals = [
        ("08:00", "12:00"),
        ("12:00", "13:00"),
        ("12:00", "12:00"),
        ("15:00", "16:00"),
    ]
    rows = [
        (f"b{i}", day(0), at(0, start), at(0, end), 2, "W1", 1, 0.0)
        for i, (start, end) in enumerate(intervals)
    ]
    floors_df = make.create_dataframe(
        spark, "estate_floor", [make.floor(delivered_workstations=2)]
    )
    peak = floor_peak_occupancy(
        create_literal_df(spark, rows, VISIT_SCHEMA), floors_df
    ).first()
    assert peak[3:] == (4, 3, at(0, "12:00"), 2, True)


def test_restack_vacates_floor_and_consolidates_team(spark):
    demand_df = create_literal_df(
        spark,
        [
            ("Otters", "W1", 1, 30),
            ("Herons", "W1", 2, 44),
            ("Otters", "W1", 3, 5),
            ("Voles", "W1", 3, 4),
            ("Newts", "W1", 9, 1),
            ("Pikes", "W2", 1, 1),
        ],
        DESK_DEMAND_SCHEMA,
    )
    floors_df = make.create_dataframe(
        spark, "estate_floor", [make.floor(floor=level) for level in (1, 2, 3, 4)]
    )
    seating_df = make.create_dataframe(
        spark, "team_seating", [make.seat(0.9), make.seat(0.1, floor=3)]
    )
    plan_df = restack.restack_plan(demand_df, floors_df, seating_df)
    moves = (
        plan_df.filter("is_moved").select("dept_l4", "from_floor", "to_floor").collect()
    )
    assert sorted(moves) == [("Otters", 3, 1), ("Voles", 3, 2)]
    restacked_df = restack.floors_after_restack(plan_df, floors_df)
    columns = ("floor", "units_moved_out", "is_vacated", "monthly_saving", "idle_rent")
    assert sorted(restacked_df.select(*columns).collect()) == [
        (1, 0, False, 0, 0),
        (2, 0, False, 0, 0),
        (3, 2, True, 25000.0, 0),
        (4, 0, False, 0, 25000.0),
    ]


def test_restack_plans_units_individually_across_whole_building(spark):
    rows = [("Otters", "W1", 1, 44), ("Herons", "W1", 2, 44)]
    rows += [("Team 13", "W1", 3, 5), ("Team 42", "W1", 3, 5)]
    rows += [("Voles", "W2", 63, 5), ("Newts", "W2", 64, 5)]
    rows += [("Voles", "W3", -1, 5), ("Newts", "W3", 1, 5)]
    floors = [
        make.floor(workplace_code=code, floor=level)
        for code, level in {row[1:3] for row in rows}
    ]
    rows += [(f"Team {i}", "W4", i % 3, 1) for i in range(6000)]
    floors += [
        make.floor(workplace_code="W4", floor=level, delivered_workstations=desks)
        for level, desks in enumerate((10, 3000, 3000))
    ]
    plan_df = restack.restack_plan(
        create_literal_df(spark, rows, DESK_DEMAND_SCHEMA),
        make.create_dataframe(spark, "estate_floor", floors),
        make.create_dataframe(spark, "team_seating", []),
    )
    assert sorted(
        plan_df.groupBy("workplace_code", "to_floor").sum("desks_needed").collect()
    ) == [
        ("W1", 1, 49),
        ("W1", 2, 49),
        ("W2", 63, 10),
        ("W3", -1, 10),
        ("W4", 1, 3000),
        ("W4", 2, 3000),
    ]


def test_restack_resolves_over_capacity_before_vacating_floors(spark):
    rows = [
        ("Otters", "W1", 1, 45),
        ("Herons", "W1", 1, 8),
        ("Voles", "W1", 1, 2),
        ("Pikes", "W2", 1, 70),
    ]
    floors = [make.floor(), make.floor(floor=2), make.floor(workplace_code="W2")]
    plan_df = restack.restack_plan(
        create_literal_df(spark, rows, DESK_DEMAND_SCHEMA),
        make.create_dataframe(spark, "estate_floor", floors),
        make.create_dataframe(spark, "team_seating", []),
    )
    assert sorted(
        plan_df.select("dept_l4", "to_floor", "vacates_floor", "has_room").collect()
    ) == [
        ("Herons", 2, False, True),
        ("Otters", 1, False, True),
        ("Pikes", 1, False, False),
        ("Voles", 1, False, True),
    ]


def test_restack_plan_for_whole_estate_is_feasible(estate):
    allocations_df = estate.sources["desk_allocation"]
    floors_df = estate.sources["estate_floor"]
    demand_df = planning.desks_needed(allocations_df, estate.units)
    plan = restack.restack_plan(
        demand_df, floors_df, estate.sources["team_seating"]
    ).collect()
    floor_rows = floors_df.collect()
    capacity = {
        (row.workplace_code, row.floor): row.delivered_workstations
        for row in floor_rows
    }
    demand_after, demand_before = Counter(), Counter()
    for unit in plan:
        demand_before[unit.workplace_code, unit.from_floor] += unit.desks_needed
        demand_after[unit.workplace_code, unit.to_floor] += unit.desks_needed
    moves = [unit for unit in plan if unit.is_moved]
    assert len(plan) == allocations_df.count() and moves
    for unit in moves:
        destination = unit.workplace_code, unit.to_floor
        assert demand_after[destination] <= capacity[destination]
        source = unit.workplace_code, unit.from_floor
        assert unit.vacates_floor == (source not in demand_after)
        assert unit.vacates_floor or demand_before[source] > capacity[source]
