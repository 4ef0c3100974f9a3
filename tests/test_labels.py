from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from deskledger import Estate, LabelRules, Period, Settings
from deskledger.operators import spans
from tests import builders as make
from tests.builders import at, day, employee, visits

FOUR_WEEKS = range(28)
WORKDAYS = [offset for offset in FOUR_WEEKS if offset % 7 < 5]


@pytest.fixture(scope="module")
def office(spark):
    """Build an estate with one employee per rule. The second day is a holiday in floor 2's country."""
    regulars = [f"regular {i}" for i in range(4)]
    tables = {
        "estate_floor": [make.floor(), make.floor(floor=2, country="XB")],
        "public_holidays": [make.holiday(1, "XB")],
        "hr_roster": [
            employee("brief stay", hire_date=day(1), term_date=day(2)),
            employee("left first", hire_date=day(3), term_date=day(0)),
            employee("away", floor=2),
            employee("no known floor", floor=9),
            employee("part day", "0,1,2"),
            employee("booker", "0,1"),
            employee("remote", "tbd"),
            employee("shifted", "0,1,2", dept_l4="Herons"),
            employee("absent", dept_l4="Voles"),
            *(employee(name, dept_l4="Voles") for name in regulars),
            employee("absent alone", dept_l4="Newts"),
        ],
        "badge_taps": [
            *visits("brief stay", [0, 1, 2, 3]),
            *visits("away", [0, 1, 2, 3, 4]),
            *visits("part day", [0], "11:29:59"),
            *visits("part day", [1, 5], "11:30"),
            *visits("shifted", [offset for offset in WORKDAYS if offset % 7 >= 2]),
            *(row for name in regulars for row in visits(name, WORKDAYS)),
            *visits("absent", [offset for offset in WORKDAYS if 4 <= offset < 25]),
            *visits("stranger", [27]),
        ],
        "leave_requests": [
            make.leave("away", -300, 1),
            make.leave("booker", 0, 1, status="Approved"),
            make.leave("stranger", 0, 1),
        ],
        "travel_bookings": [make.trip("away", 0, 2), make.trip("booker", 1, 0)],
        "assignments": [
            make.assignment("away", 0, 3),
            make.assignment("booker", 0, 1, end_date=None),
        ],
        "desk_bookings": [
            make.booking("booker", 0),
            make.booking("booker", 0, workplace_code="W9"),
            make.booking("booker", 1, status="cancelled"),
            make.booking("booker", 2),
            make.booking("shifted", 7),
        ],
    }
    return Estate(make.sources(spark, tables))


def collect_labels(estate):
    labels_by_employee = defaultdict(list)
    for row in sorted(
        estate.labelled_days.select("local_date", "emp_id", "label").collect()
    ):
        labels_by_employee[row.emp_id].append(row.label)
    return labels_by_employee


@pytest.fixture(scope="module")
def labels(office):
    return collect_labels(office)


def test_every_roster_employee_has_one_label_per_date(office, labels):
    assert set(labels) == {row.emp_id for row in office.sources["hr_roster"].collect()}
    assert {len(daily_labels) for daily_labels in labels.values()} == {len(FOUR_WEEKS)}


@pytest.mark.parametrize(
    ("emp_id", "first_labels"),
    [
        ("brief stay", "P6 ATTENDED ATTENDED P7"),
        ("left first", "P6 P7 P7 P7"),
        ("away", "P1 P2 P3 P4 ATTENDED"),
        ("no known floor", "O1 O1"),
        ("part day", "O3 ATTENDED O1 P5 P5 ATTENDED"),
        ("booker", "O4 O1 P5"),
        ("remote", "P5 P5 P5 P5 P5 P5 P5"),
        ("shifted", "P8 P8 ATTENDED ATTENDED ATTENDED P5 P5 O4 P8"),
        ("absent", "O1 O1 O2 O2 ATTENDED"),
        ("absent alone", "O1 O1 O1 O1 O1"),
    ],
)
def test_labels_follow_precedence_order(labels, emp_id, first_labels):
    expected = first_labels.split()
    assert labels[emp_id][: len(expected)] == expected


def test_no_shows_outside_rolling_window_are_ignored(labels):
    assert labels["absent"][25] == "O1"


def test_thresholds_are_configurable(office):
    rules = LabelRules(
        short_visit_hours=3, min_no_shows=4, shift_min_off_pattern_share=0.7
    )
    labels = collect_labels(office.with_rules(rules))
    assert labels["part day"][:2] == ["O3", "O3"]
    assert labels["absent"][:4] == ["O1", "O1", "O1", "O2"]
    assert "P8" not in labels["shifted"]


def test_explicit_period_overrides_tap_date_range(spark):
    settings = Settings(period=Period(day(-1), day(1)))
    labels = collect_labels(Estate(make.sources(spark, make.small_estate()), settings))
    assert labels["cy"] == ["P5", "ATTENDED", "O1"]


def test_labels_and_units_are_empty_without_taps(spark):
    estate = Estate(make.sources(spark, make.small_estate() | {"badge_taps": []}))
    assert not estate.period
    assert estate.labelled_days.isEmpty() and estate.units.isEmpty()


def test_sources_do_not_expose_ground_truth(office):
    with pytest.raises(KeyError):
        office.sources["employee_day_truth"]


def test_sources_drop_columns_not_in_schema(office):
    roster_df = office.sources["hr_roster"]
    updated_sources = office.sources.replacing(
        hr_roster=roster_df.selectExpr("'XB' as country", "*")
    )
    assert updated_sources["hr_roster"].columns == roster_df.columns


def test_overlapping_leave_days_resolve_to_earliest_request(spark):
    earliest_request = make.leave(
        "ann", 2, 3, leave_id="L2", leave_type=None, applied_ts=at(-20, "08:00")
    )
    requests = [
        make.leave("ann", 0, 2, leave_id="L3"),
        make.leave("ann", 0, 0, leave_id="L1"),
        make.leave("ann", 3, 4, leave_id="L0", applied_ts=None),
        make.leave("ann", 9, 7),
        make.leave("ann", 7, 9, status="pending"),
        earliest_request,
        earliest_request,
    ]
    days_df = spans.leave_days(
        make.create_dataframe(spark, "leave_requests", requests)
    ).sort("leave_date")
    assert [row.leave_id for row in days_df.collect()] == ["L1", "L3", "L2", "L2", "L0"]


def test_open_ended_interval_is_clipped_to_period_before_explode(spark):
    open_ended_df = make.create_dataframe(
        spark, "assignments", [make.assignment("ann", -5, 0, end_date=date.max)]
    )
    days = spans.days_posted(open_ended_df, Period(day(0), day(1))).collect()
    assert [row.local_date for row in days] == [day(0), day(1)]
