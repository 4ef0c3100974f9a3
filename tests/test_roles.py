from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskledger.functions.literals import create_literal_df
from deskledger.jobs import exports
from deskledger.jobs.role_reports import RoleReports
from deskledger.operators import roles, sizing
from deskledger.operators.roles import (
    DEPARTMENT_LEAD,
    EXECUTIVE,
    REGIONAL_LEAD,
    SPACE_PLANNER,
)
from deskledger.runtime import materialize
from tests import builders as make
from tests.builders import data_files, day
from tests.comparison import assert_same_rows

# Synthetic names that exercise edge cases in file paths, CSV and JSON.
EDGE_CASE_CITIES = [
    "Alder",
    "ALDER",
    "a/b=c",
    ' São, "Velmar" ',
    "",
    "two\r\nlines\\",
    "007",
]


@pytest.fixture(scope="module")
def profiles(estate):
    city_index = F.pmod(F.hash("dept_l4"), len(EDGE_CASE_CITIES))
    return materialize(
        estate.unit_profiles.withColumn("city", F.lit(EDGE_CASE_CITIES)[city_index])
    )


@pytest.fixture
def dataset(spark):
    rows = [
        ("Alder", "Works", 1, 0.5),
        ("Alder", "Sales", 2, 0.5),
        ("Birch", "Works", 3, 0.5),
    ]
    schema = "city string, dept_l1 string, recoverable_workstations bigint, private_score double"
    return create_literal_df(spark, rows, schema)


def test_role_sees_only_permitted_rows_and_columns(dataset):
    assert DEPARTMENT_LEAD.serve(dataset, "Works").collect() == [
        ("Works", 1),
        ("Works", 3),
    ]
    assert DEPARTMENT_LEAD.serve(dataset, "works").isEmpty()
    assert EXECUTIVE.serve(dataset).columns == ["city", "recoverable_workstations"]


def test_unenforceable_scope_raises_permission_error(dataset):
    with pytest.raises(PermissionError, match="must name one dept_l1"):
        DEPARTMENT_LEAD.serve(dataset)
    with pytest.raises(PermissionError, match="has no region"):
        REGIONAL_LEAD.serve(dataset, "EMEA")


def planner_scopes(spark, cities):
    rows = [(SPACE_PLANNER.name, city) for city in cities]
    return create_literal_df(spark, rows, "role string, scope_value string")


def test_reports_isolate_edge_case_scope_values(spark, store, profiles):
    cities = [*EDGE_CASE_CITIES[:-1], "Nowhere", "Nowhere else"]
    reports = RoleReports(store, day(0))
    reports.publish(profiles, planner_scopes(spark, cities), preview_rows=3)

    city_counts = dict(profiles.groupBy("city").count().collect())
    index_rows = reports.index().filter(F.col("role") == SPACE_PLANNER.name).collect()
    assert {row.scope_value: row.row_count for row in index_rows} == {
        city: city_counts.get(city, 0) for city in cities
    }
    assert_same_rows(
        reports.read(SPACE_PLANNER, "ALDER"), SPACE_PLANNER.serve(profiles, "ALDER")
    )
    assert reports.read(SPACE_PLANNER, EDGE_CASE_CITIES[-1]).isEmpty()
    assert (
        dict(reports.headlines(SPACE_PLANNER, "a/b=c").collect())["units"]
        == city_counts["a/b=c"]
    )

    planner_files = data_files(reports.published().path("rows/role=space_planner"))
    assert len({file.parent for file in planner_files}) == len(cities)

    recoverable_desc = sorted(
        row.recoverable_workstations for row in reports.read(EXECUTIVE).collect()
    )[::-1]
    preview = reports.preview(EXECUTIVE).collect()
    assert [row.recoverable_workstations for row in preview] == recoverable_desc[:3]
    for role in (EXECUTIVE, SPACE_PLANNER):
        files = data_files(reports.published().path(f"rows/role={role.name}"))
        assert {tuple(pq.read_schema(file).names) for file in files} == {role.columns}


def test_rerun_overwrites_only_its_report_date(spark, store, profiles):
    last_week = RoleReports(store, day(0))
    this_week = RoleReports(store, day(7))
    last_week.publish(profiles, planner_scopes(spark, ["Alder"]))
    last_week_files = data_files(store.root)
    this_week.publish(profiles, planner_scopes(spark, ["Alder", "007"]))
    this_week.publish(profiles, planner_scopes(spark, ["007"]))
    assert last_week_files <= data_files(store.root)
    assert {row.scope_value for row in this_week.index().collect()} == {
        roles.WHOLE_ESTATE,
        "007",
    }
    assert this_week.read(SPACE_PLANNER, "Alder").isEmpty()


def test_csv_export_preserves_city_names(store, profiles):
    exports.export_city_recovery(store, profiles.limit(1))
    exported_df = exports.export_city_recovery(store, profiles)
    assert_same_rows(exported_df, sizing.recovery_by_city(profiles))
    desk_counts = [row.recoverable_workstations for row in exported_df.collect()]
    assert desk_counts == sorted(desk_counts, reverse=True)


def test_truth_summary_preserves_city_names(spark, store):
    truth_fields = {"truth_excess_workstations": 2, "truth_excess_cause": "O6"}
    truth_rows = [
        make.allocation(city=city, **truth_fields) for city in EDGE_CASE_CITIES
    ]
    summary_df = exports.export_truth_summary(
        store,
        make.create_dataframe(spark, "employee_day_truth", []),
        make.create_dataframe(spark, "allocation_truth", truth_rows),
    )
    assert set(summary_df.collect()) == {
        *(("city", city, 2, None, 1000.0) for city in EDGE_CASE_CITIES),
        ("cause", "O6", 14, None, None),
        ("total", "all", 14, None, 7000.0),
    }
