"""Test data builders for source rows. All people, teams and locations are fictional."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from deskledger import Sources
from deskledger.sources.schemas import SOURCES, TRUTH

MONDAY = date(2025, 6, 2)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_LOCATION = {
    "workplace_code": "W1",
    "floor": 1,
    "city": "Alder",
    "region": "EMEA",
}
_DEFAULT_DEPARTMENTS = {
    "dept_l1": "Works",
    "dept_l2": "Works A",
    "dept_l3": "Works A1",
    "dept_l4": "Otters",
}
_ids = count(1)


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def at(offset: int, time_of_day: str) -> datetime:
    return datetime.fromisoformat(f"{day(offset)} {time_of_day}")


def floor(**overrides) -> dict:
    workplace = {"workplace_name": "Mill House", "country": "XA", "timezone": "UTC"}
    capacity = {"delivered_workstations": 50, "free_sharing_workstations": 5}
    return {
        **_DEFAULT_LOCATION,
        **workplace,
        **capacity,
        "cost_per_workstation_month": 500.0,
        **overrides,
    }


def employee(emp_id: str, weekdays: str = "0,1,2,3,4", **overrides) -> dict:
    employment = {
        "employee_type": "permanent",
        "hire_date": day(-400),
        "is_free_sharing": False,
    }
    row = {"emp_id": emp_id, "team_scheduled_weekdays": weekdays}
    return {
        **row,
        **_DEFAULT_LOCATION,
        **_DEFAULT_DEPARTMENTS,
        **employment,
        **overrides,
    }


def allocation(n_desks: int = 10, **overrides) -> dict:
    row = {"allocated_workstations": n_desks, "cost_per_workstation_month": 500.0}
    return {**_DEFAULT_LOCATION, **_DEFAULT_DEPARTMENTS, **row, **overrides}


def seat(share: float = 1.0, **overrides) -> dict:
    return {
        **_DEFAULT_LOCATION,
        **_DEFAULT_DEPARTMENTS,
        "seat_share": share,
        **overrides,
    }


def tap(
    emp_id: str | None, ts_utc: datetime, direction: str | None = "in", **overrides
) -> dict:
    row = {
        "emp_id": emp_id,
        "tap_ts_utc": ts_utc,
        "direction": direction,
        "local_date": ts_utc.date(),
    }
    return {**row, "workplace_code": "W1", "floor": 1, **overrides}


def visits(emp_id: str, offsets: Iterable[int], exit_time: str = "17:00") -> list[dict]:
    daily_taps = (("09:00", "in"), (exit_time, "out"))
    return [
        tap(emp_id, at(offset, time_of_day), direction)
        for offset in offsets
        for time_of_day, direction in daily_taps
    ]


def leave(emp_id: str, start_offset: int, end_offset: int, **overrides) -> dict:
    row = {
        "emp_id": emp_id,
        "start_date": day(start_offset),
        "end_date": day(end_offset),
    }
    request = {
        "leave_type": "annual",
        "status": "approved",
        "applied_ts": at(-9, "12:00"),
    }
    return {"leave_id": f"L{next(_ids):05}", **row, **request, **overrides}


def trip(emp_id: str, start_offset: int, end_offset: int, **overrides) -> dict:
    row = {
        "emp_id": emp_id,
        "depart_date": day(start_offset),
        "return_date": day(end_offset),
    }
    route = {
        "origin_city": "Alder",
        "destination_city": "Birch",
        "booking_status": "confirmed",
    }
    return {"booking_id": f"T{next(_ids):05}", **row, **route, **overrides}


def assignment(emp_id: str, start_offset: int, end_offset: int, **overrides) -> dict:
    row = {
        "emp_id": emp_id,
        "start_date": day(start_offset),
        "end_date": day(end_offset),
    }
    return {
        "assignment_id": f"A{next(_ids):05}",
        "assignment_city": "Birch",
        **row,
        **overrides,
    }


def booking(emp_id: str, offset: int, **overrides) -> dict:
    reservation = {"workplace_code": "W1", "floor": 1, "booking_date": day(offset)}
    metadata = {"created_ts": at(offset - 1, "12:00"), "status": "confirmed"}
    return {
        "booking_id": f"D{next(_ids):05}",
        "emp_id": emp_id,
        **reservation,
        **metadata,
        **overrides,
    }


def holiday(offset: int, country: str = "XA") -> dict:
    return {
        "country": country,
        "holiday_date": day(offset),
        "holiday_name": "Founders' Day",
    }


def small_estate() -> dict[str, list[dict]]:
    """Build two weeks of clean data for three employees in one unit with allocated desks."""
    weekdays = [offset for offset in range(12) if offset % 7 < 5]
    return {
        "estate_floor": [floor()],
        "hr_roster": [employee("ann"), employee("bo"), employee("cy")],
        "badge_taps": visits("ann", weekdays)
        + visits("bo", weekdays)
        + visits("cy", [0]),
        "desk_allocation": [allocation()],
        "team_seating": [seat()],
    }


# Time zones covering a DST transition, a 45-minute offset and a large offset from UTC.
MULTI_TIMEZONE_FLOORS = [
    floor(workplace_code="W1", floor=1, timezone="Europe/London"),
    floor(workplace_code="W1", floor=2, timezone="Europe/London"),
    floor(workplace_code="W2", floor=1, timezone="Asia/Kathmandu"),
    floor(workplace_code="W3", floor=1, timezone="Pacific/Auckland"),
]


def generate_edge_case_taps(seed: int, size: int = 900) -> list[dict]:
    """Generate taps around a DST change with ties, duplicates and nulls; a third share a badge."""
    rng = random.Random(seed)
    badges = ["pass"] * 20 + [None] + [f"b{i}" for i in range(40)]
    locations = [
        (row["workplace_code"], row["floor"]) for row in MULTI_TIMEZONE_FLOORS
    ] * 3
    rows = []
    for _ in range(size):
        ts_utc = datetime(2025, 10, 22) + timedelta(
            hours=3 * rng.randrange(80), milliseconds=rng.choice([0, 0, 1, 59_999])
        )
        workplace, floor_number = rng.choice([*locations, ("w1", 1), ("W1", None)])
        direction = rng.choice(["in", "in", "out", "out", "IN", None])
        local_date = ts_utc.date() + timedelta(days=rng.choice([0, 0, 0, 6]))
        overrides = {
            "workplace_code": workplace,
            "floor": floor_number,
            "local_date": local_date,
        }
        rows.append(tap(rng.choice(badges), ts_utc, direction, **overrides))
    return rows + rng.sample(rows, size // 10)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    column_types = (SOURCES | TRUTH)[name].types
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in column_types.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), (SOURCES | TRUTH)[name].ddl)


def sources(spark: SparkSession, tables: Mapping[str, list[dict]]) -> Sources:
    """Build ``Sources`` from the given rows. Omitted tables are empty."""
    return Sources(
        spark, lambda name: create_dataframe(spark, name, tables.get(name, []))
    )


def write_tables(directory: Path, tables: Mapping[str, list[dict]]) -> str:
    directory.mkdir(exist_ok=True)
    for name in {*SOURCES, *tables}:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def data_files(directory: str | Path) -> set[Path]:
    """List Parquet files recursively. Spark never reuses a file name, so rewrites are detectable."""
    return set(Path(directory).rglob("*.parquet"))
