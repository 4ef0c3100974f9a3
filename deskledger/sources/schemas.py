"""Schemas for the ten source extracts and the two audited ground truth tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

FLOOR_KEY = ["workplace_code", "floor"]
UNIT_KEY = ["dept_l4", "workplace_code", "floor"]
EMPLOYEE_DAY_KEY = ["emp_id", "local_date"]
DEPARTMENT_COLUMNS = ["dept_l1", "dept_l2", "dept_l3", "dept_l4"]

REGIONS = ("AMER", "EMEA", "APAC")


@dataclass(frozen=True)
class TableSpec:
    """Expected schema and constraints for an input table.

    Attributes:
        ddl: column names and Spark types.
        key: primary key columns; empty for an event log.
        allowed: allowed values per string column.
        optional: nullable columns.
    """

    ddl: str
    key: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))


SOURCES = {
    "badge_taps": TableSpec(
        "emp_id string, workplace_code string, floor bigint, tap_ts_utc timestamp_ntz, "
        "direction string, local_date date",
        allowed={"direction": ("in", "out")},
    ),
    "estate_floor": TableSpec(
        "workplace_code string, workplace_name string, city string, country string, "
        "region string, timezone string, floor bigint, cost_per_workstation_month double, "
        "delivered_workstations bigint, free_sharing_workstations bigint",
        key=tuple(FLOOR_KEY),
        allowed={"region": REGIONS},
    ),
    "hr_roster": TableSpec(
        "emp_id string, employee_type string, dept_l1 string, dept_l2 string, dept_l3 string, "
        "dept_l4 string, workplace_code string, city string, region string, floor bigint, "
        "hire_date date, term_date date, is_free_sharing boolean, team_scheduled_weekdays string",
        key=("emp_id",),
        allowed={"region": REGIONS},
        optional=("term_date",),
    ),
    "public_holidays": TableSpec(
        "country string, holiday_date date, holiday_name string",
        key=("country", "holiday_date"),
    ),
    "leave_requests": TableSpec(
        "leave_id string, emp_id string, leave_type string, start_date date, end_date date, "
        "status string, applied_ts timestamp_ntz",
        key=("leave_id",),
        allowed={
            "leave_type": ("annual", "sick", "parental", "unpaid", "comp"),
            "status": ("approved", "pending", "cancelled"),
        },
    ),
    "travel_bookings": TableSpec(
        "booking_id string, emp_id string, origin_city string, destination_city string, "
        "depart_date date, return_date date, booking_status string",
        key=("booking_id",),
        allowed={"booking_status": ("confirmed", "cancelled")},
    ),
    "assignments": TableSpec(
        "assignment_id string, emp_id string, assignment_city string, start_date date, "
        "end_date date",
        key=("assignment_id",),
    ),
    "desk_bookings": TableSpec(
        "booking_id string, emp_id string, workplace_code string, floor bigint, "
        "booking_date date, created_ts timestamp_ntz, status string",
        key=("booking_id",),
    ),
    "desk_allocation": TableSpec(
        "dept_l4 string, dept_l3 string, dept_l2 string, dept_l1 string, workplace_code string, "
        "city string, region string, floor bigint, allocated_workstations bigint, "
        "cost_per_workstation_month double",
        key=tuple(UNIT_KEY),
        allowed={"region": REGIONS},
    ),
    "team_seating": TableSpec(
        "dept_l1 string, dept_l2 string, dept_l3 string, dept_l4 string, workplace_code string, "
        "city string, region string, floor bigint, seat_share double",
        key=tuple(UNIT_KEY),
        allowed={"region": REGIONS},
    ),
}

TRUTH = {
    "employee_day_truth": TableSpec(
        "emp_id string, local_date date, truth_label string",
        key=tuple(EMPLOYEE_DAY_KEY),
    ),
    "allocation_truth": TableSpec(
        f"{SOURCES['desk_allocation'].ddl}, truth_required_workstations bigint, "
        "truth_excess_workstations bigint, truth_excess_cause string",
        key=tuple(UNIT_KEY),
    ),
}
