"""Tests for aggregating daily facts into one row per employee and exploding them back into days."""

from __future__ import annotations

from deskledger import Period
from deskledger.functions.literals import create_literal_df
from deskledger.operators.timelines import (
    attach_daily_facts,
    employee_days,
    employee_schedules,
)
from tests import builders as make
from tests.builders import day

FACT_SCHEMA = "emp_id string, local_date date, hours double, door string"


def test_daily_facts_map_to_correct_dates_over_four_years(spark):
    tables = {
        "estate_floor": [make.floor()],
        "hr_roster": [make.employee("ann"), make.employee("bo")],
        "public_holidays": [make.holiday(offset) for offset in (-1, 0, 1460, 1461)],
        "leave_requests": [make.leave("ann", -5, 1), make.leave("ann", 1, 2)],
        "desk_bookings": [make.booking("ann", 900), make.booking("ann", 900)],
    }
    facts = [
        (1460, 3.0, "east"),
        (-1, 9.0, "west"),
        (0, 1.0, None),
        (700, None, "north"),
    ]
    facts = [
        ("ann", day(offset), *rest) for offset, *rest in [*facts, (1461, 9.0, "west")]
    ]
    schedules_df = employee_schedules(
        make.sources(spark, tables), Period(day(0), day(1460))
    )
    timelines_df = attach_daily_facts(
        schedules_df, create_literal_df(spark, facts, FACT_SCHEMA)
    )
    rows = employee_days(timelines_df).collect()

    def get_truthy_values(column):
        return {
            (r.emp_id, (r.local_date - day(0)).days): r[column]
            for r in rows
            if r[column]
        }

    assert len(rows) == 2 * 1461
    assert get_truthy_values("hours") == {("ann", 0): 1.0, ("ann", 1460): 3.0}
    assert get_truthy_values("door") == {("ann", 700): "north", ("ann", 1460): "east"}
    assert set(get_truthy_values("is_on_leave")) == {("ann", 0), ("ann", 1), ("ann", 2)}
    assert set(get_truthy_values("has_desk_booking")) == {("ann", 900)}
    assert set(get_truthy_values("is_public_holiday")) == {
        (e, offset) for e in ("ann", "bo") for offset in (0, 1460)
    }
    assert {row.is_on_travel for row in rows} == {False}
