"""Test reports on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import pytest

from deskledger import Estate, Period, SizingPolicy, TapHistory
from deskledger.functions.literals import create_literal_df
from deskledger.operators import grading, marts, planning, roles, scenarios, sizing
from deskledger.operators.shared_desks import shared_desk_demand
from deskledger.operators.spans import assignment_days, travel_days
from deskledger.quality import audits, values
from deskledger.quality.outages import feed_outages
from deskledger.runtime import materialize
from tests import builders as make
from tests.builders import at, day

MONDAYS = (0, 7, 14, 21)
POLICY = SizingPolicy()


def collect_sorted(df, *columns):
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


@pytest.fixture(scope="module")
def office(spark):
    """Build an estate with three units and four weeks of data.

    Otters and Voles are scheduled on Mondays, Herons on Tuesdays. Otters use 1, 1, 3 and 3 of 8
    desks. Herons use 1 of 6, and one of their two employees leaves the company after the first day.
    Voles, the only unit in Birch, have no allocated desks and never attend.
    """
    herons = {"dept_l4": "Herons", "floor": 2}
    birch = {"workplace_code": "W2", "city": "Birch"}
    voles = {"dept_l1": "Sales", "dept_l4": "Voles", **birch}
    taps = (
        make.visits("ann", MONDAYS)
        + make.visits("bo", [14, 21])
        + make.visits("cy", [14, 21])
    )
    taps += (
        make.visits("di", [1, 8, 15, 22])
        + make.visits("ed", [8])
        + make.visits("guest", [3])
    )
    taps += [make.tap(None, at(2, "09:00"), local_date=day(4))]
    taps += [make.tap("ann", at(2, "09:00"), floor=9)]
    floors = [
        make.floor(),
        make.floor(floor=2, workplace_name="Annex"),
        make.floor(**birch),
    ]
    allocations = [
        make.allocation(8),
        make.allocation(6, **herons),
        make.allocation(0, **voles),
    ]
    tables = {
        "badge_taps": taps,
        "estate_floor": floors,
        "hr_roster": [
            *(make.employee(emp_id, "0") for emp_id in ("ann", "bo", "cy")),
            make.employee("di", "1", **herons),
            make.employee("ed", "1", term_date=day(0), **herons),
            make.employee("flo", "0", **voles),
        ],
        "desk_allocation": allocations,
    }
    return Estate(make.sources(spark, tables))


@pytest.fixture(scope="module")
def days(office):
    return materialize(office.labelled_days.coalesce(1))


@pytest.fixture(scope="module")
def unit_days(office, days):
    return materialize(marts.unit_daily_demand(days, office.sources["desk_allocation"]))


@pytest.fixture(scope="module")
def units(unit_days):
    """Otters need ceil((2 + 1.28 * 1.15) * 1.1) = 4 desks, Herons ceil(1.1) = 2 and Voles 1."""
    return materialize(sizing.size_units(sizing.unit_demand(unit_days), POLICY))


def test_workplace_and_employee_dimensions(office):
    workplaces_df = marts.workplace_dimension(office.sources["estate_floor"])
    assert collect_sorted(
        workplaces_df, "workplace_name", "floor_count", "delivered_workstations"
    ) == [
        ("Annex", 2, 100),
        ("Mill House", 1, 50),
    ]
    employees_df = marts.employee_dimension(
        office.sources["hr_roster"], office.weekday_patterns
    )
    assert collect_sorted(
        employees_df, "emp_id", "attended_days", "habitual_weekdays"
    ) == [
        ("ann", 4, "0"),
        ("bo", 2, "0"),
        ("cy", 2, "0"),
        ("di", 4, "1"),
        ("ed", 0, None),
        ("flo", 0, None),
    ]


def test_backtest_detects_shortfall_in_holdout_period(office, unit_days):
    backtest_df = scenarios.sizing_backtest(unit_days, office.period, POLICY)
    assert collect_sorted(backtest_df.drop("workplace_code", "floor")) == [
        ("Herons", 6, 2, 2, 0, 0, 0),
        ("Otters", 8, 2, 2, 2, 2, 1),
        ("Voles", 0, 1, 2, 0, 0, 0),
    ]


def test_one_week_of_history_recovers_no_desks(office, unit_days):
    totals_df = scenarios.sizing_by_history_length(unit_days, office.period, POLICY)
    parametric_df = totals_df.filter("estimator = 'parametric'")
    recovery_by_weeks = collect_sorted(
        parametric_df, "history_weeks", "recoverable_workstations"
    )
    assert recovery_by_weeks == [(1, 0), (2, 10), (3, 8), (4, 8)]


def test_teams_with_different_office_days_can_pool_desks(unit_days):
    assert scenarios.pool_small_units(unit_days, POLICY).collect() == [
        ("W1", 2, 14, 6, 4, 2)
    ]


def test_capacity_waterfall_steps_down_to_mean_demand(office, units):
    floors_df = office.sources["estate_floor"]
    steps = scenarios.capacity_waterfall(units, floors_df).collect()
    assert [step.desks for step in steps] == [150, 14, 7, 4, 3, 8]
    empty_input_steps = scenarios.capacity_waterfall(
        units.limit(0), floors_df.limit(0)
    ).collect()
    assert [step.desks for step in empty_input_steps] == [0] * 6


def test_excess_desks_are_attributed_by_cause(office, unit_days, units):
    headcounts_df = planning.headcount_change(unit_days, office.period)
    stale_df = planning.stale_allocations(headcounts_df, units)
    assert stale_df.collect() == [("Herons", "W1", 2, 2, 1, 0.5, 6, 4, 2000.0)]
    causes_df = planning.attribute_excess_desks(headcounts_df, units)
    causes_df = causes_df.drop("workplace_code", "floor", "city")
    assert collect_sorted(causes_df) == [("Herons", 4, 1, 3, 0), ("Otters", 4, 0, 4, 0)]


def test_utilisation_is_null_for_workplace_without_allocated_desks(unit_days):
    assert collect_sorted(
        planning.regional_peer_benchmark(sizing.unit_demand(unit_days))
    ) == [
        ("EMEA", "W1", 56, 12, 12 / 56, None),
        ("EMEA", "W2", 0, 0, None, 12 / 56),
    ]


def test_only_surplus_floors_are_releasable(office, units):
    required_df = planning.desks_needed(office.sources["desk_allocation"], units)
    floors_df = planning.releasable_floors(office.sources["estate_floor"], required_df)
    assert floors_df.filter("is_releasable").collect() == [
        ("W1", 2, 50, 6, 50, True, 25000.0)
    ]


def test_rankings_break_ties_by_unit_key(units):
    columns = ("dept_l4", "position")
    assert collect_sorted(planning.resize_candidates(units, 4), *columns) == [
        ("Herons", 1),
        ("Otters", 2),
    ]
    assert planning.resize_candidates(units, 5).isEmpty()
    no_show_ranks = collect_sorted(roles.no_show_ranking(units), *columns)
    assert no_show_ranks == [("Herons", 2), ("Otters", 1), ("Voles", 1)]


def test_role_views_and_access_matrix(office, units):
    regional_df = roles.view(roles.REGIONAL_LEAD, units)
    shares = collect_sorted(
        regional_df, "workplace_code", "optimizable_share", "planned_share"
    )
    assert shares == [("W1", 0.286, 0.714), ("W2", None, None)]
    scopes = roles.scope_values(
        office.sources["estate_floor"], office.sources["hr_roster"]
    )
    datasets = {
        "units": sizing.select_sizing_columns(units),
        "cities": sizing.recovery_by_city(units),
    }
    access_df = roles.access_matrix(datasets, scopes).filter("role = 'department_lead'")
    assert collect_sorted(access_df, "dataset", "scope_value", "row_count") == [
        ("cities", "(none)", None),
        ("cities", "Sales", None),
        ("cities", "Works", None),
        ("units", "(none)", None),
        ("units", "Sales", 1),
        ("units", "Works", 2),
    ]


def test_reconciliation_accounts_for_every_tap(office):
    allocations_df = office.sources["desk_allocation"]
    assert collect_sorted(
        audits.reconcile_taps(office.history, office.schedules, allocations_df)
    ) == [
        ("W1", "counted", 24, 0),
        ("W1", "no_badge", 1, 1),
        ("W1", "not_employed", 2, 0),
        ("W1", "unknown_badge", 2, 0),
        ("W1", "unknown_floor", 1, 0),
    ]


def test_shift_recall_is_null_without_ground_truth_shifts(spark):
    rows = [
        ("ann", [0], "P8", "P8"),
        ("ann", [0], "P8", "O1"),
        ("bo", [0, 1], "O1", "P8"),
    ]
    schema = (
        "emp_id string, office_weekdays array<int>, truth_label string, label string"
    )
    assert collect_sorted(
        grading.shift_recall_by_schedule(create_literal_df(spark, rows, schema))
    ) == [
        (1, 1, 2, 1, 1, 0.5, 1.0),
        (2, 1, 0, 1, 0, None, 0.0),
    ]


def test_overlapping_days_are_deduplicated_by_lowest_id(spark):
    trips = [
        make.trip("ann", 0, 1, booking_id="T2"),
        make.trip("ann", 1, 1, booking_id="T1"),
    ] * 2
    trips += [
        make.trip("ann", 5, 4),
        make.trip("ann", 6, 6, booking_status="CONFIRMED"),
    ]
    trips = make.create_dataframe(spark, "travel_bookings", trips)
    daily_bookings = collect_sorted(travel_days(trips), "booking_id", "travel_date")
    assert daily_bookings == [("T1", day(1)), ("T2", day(0))]
    assert values.check_key(trips, ["booking_id"]).first() == (6, 4, 2, False)

    assignments = [
        make.assignment("ann", 0, end, assignment_id=f"A{end}") for end in (0, 1, -1)
    ]
    assignment_days_df = assignment_days(
        make.create_dataframe(spark, "assignments", assignments)
    )
    assert collect_sorted(assignment_days_df, "assignment_id", "assignment_date") == [
        ("A0", day(0)),
        ("A1", day(1)),
    ]


def test_shared_desk_demand_counts_bookings_and_walk_ins(spark):
    floors = [make.floor(free_sharing_workstations=1), make.floor(workplace_code="W2")]
    taps = [make.tap(emp_id, at(0, "09:00")) for emp_id in ("ann", "di", "ed", "fixed")]
    tables = {
        "estate_floor": floors,
        "badge_taps": [*taps, make.tap("bo", at(0, "09:00"), workplace_code="W2")],
        "desk_bookings": [
            make.booking(emp_id, 0) for emp_id in ("ann", "ann", "bo", "cy")
        ],
        "hr_roster": [
            make.employee(e, is_free_sharing=True) for e in ("ann", "bo", "di", "ed")
        ],
    }
    tables["desk_bookings"].append(make.booking("di", 0, status="Confirmed"))
    sources = make.sources(spark, tables)
    demand_df = shared_desk_demand(
        TapHistory.of(sources).visits,
        sources["desk_bookings"],
        sources["hr_roster"],
        marts.workplace_dimension(sources["estate_floor"]),
        Period(day(0), day(0)),
    )
    assert collect_sorted(demand_df) == [
        ("W1", day(0), 1, 3, 1, 1, 1, 2, 2, True),
        ("W2", day(0), 5, 0, 0, 0, 0, 1, 0, False),
    ]


def test_outage_requires_more_than_half_of_daily_taps_to_be_late(spark):
    def make_reported_tap(
        emp_id, event_offset, event_time, reported_offset, **overrides
    ):
        return make.tap(
            emp_id,
            at(event_offset, event_time),
            local_date=day(reported_offset),
            **overrides,
        )

    taps = [make_reported_tap("ann", 0, "21:59", 3)] * 198 + [
        make_reported_tap("bo", 0, "09:00", 3)
    ]
    taps += [
        make_reported_tap("guest", 0, "09:00", 9),
        make_reported_tap("bo", 0, "15:00", 0, workplace_code="W2"),
    ]
    taps += [
        make_reported_tap("ann", 1, "22:00", 4),
        make_reported_tap("bo", 1, "09:00", 4),
    ]
    tables = {
        "badge_taps": taps,
        "estate_floor": [make.floor(), make.floor(workplace_code="W2")],
        "hr_roster": [make.employee("ann"), make.employee("bo")],
    }
    sources = make.sources(spark, tables)
    outages_df = feed_outages(TapHistory.of(sources).local_taps, sources["hr_roster"])
    assert outages_df.collect() == [("W1", day(0), 200, 200, day(3), 1)]
