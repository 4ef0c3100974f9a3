"""Tests for the data quality checks, using deliberately invalid rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskledger import LabelRules
from deskledger.functions.literals import create_literal_df
from deskledger.quality import audits, values
from deskledger.quality.schema import check_schema, conform
from deskledger.sources.schemas import SOURCES, TableSpec
from tests import builders as make
from tests.builders import at, day

SPEC = TableSpec("id bigint, day date, seen timestamp_ntz, note string")


def test_schema_violations_are_reported_together(spark):
    rows = [(1.0, "2025-06-02", "x"), (1.5, "soon", "x"), (None, None, None)]
    raw_df = create_literal_df(spark, rows, "id double, day string, surprise string")
    assert check_schema(raw_df, SPEC).first() == ("note,seen", "surprise", 2, False)
    assert conform(raw_df, SPEC).take(2) == [(1, day(0), None, None), (None,) * 4]


def test_values_of_incompatible_types_are_uncoercible(spark):
    raw_df = spark.sql("select array(1) as id, true as day, 1.5D as seen, 7 as note")
    assert check_schema(raw_df, SPEC).first() == ("", "", 3, False)


def test_timestamps_are_conformed_to_utc_in_any_session_timezone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    raw_df = spark.sql("select timestamp '2025-06-02 11:00:00+02:00' as seen")
    assert conform(raw_df, SPEC).first().seen == at(0, "09:00")


@pytest.mark.parametrize("seen", ["1748854800000L", "1748854800000000123L"])
def test_integers_are_not_coerced_to_dates_or_timestamps(spark, seen):
    raw_df = spark.sql(f"select 1L as id, 20250602L as day, {seen} as seen, '' as note")
    assert check_schema(raw_df, SPEC).first().uncoercible_values == 2


def test_strings_are_cast_only_when_lossless_and_unambiguous(spark):
    rows = [
        ("2025-06-02 00:00", "2025-06-02T09:00:00.5Z"),
        ("2025", "2025-06-02 09:00:00+02:00"),
    ]
    rows += [("2025-06-02 09:00", "09:00"), ("2025-02-30", "2025-06-02")]
    raw_df = create_literal_df(spark, rows, "day string, seen string")
    assert conform(raw_df, SPEC).select("day", "seen").collect() == [
        (day(0), at(0, "09:00:00.5")),
        (None, None),
        (None, None),
        (None, at(0, "00:00")),
    ]


def test_schema_check_reads_correctly_typed_columns(spark):
    failing_df = spark.range(2).selectExpr(
        "if(id = 1, raise_error('bad page'), id) as id"
    )
    with pytest.raises(Exception, match="bad page"):
        check_schema(failing_df, SPEC).collect()


def test_each_invalid_value_violates_exactly_one_rule(spark):
    rows = [
        make.seat(0.0),
        make.seat(float("nan")),
        make.seat(40.0),
        make.seat(None),
        make.seat(region="emea"),
        make.seat(region=None),
        make.seat(floor=0),
        make.seat(city=""),
    ]
    seating_df = make.create_dataframe(spark, "team_seating", rows)
    spec = SOURCES["team_seating"]
    failed_checks = (
        values.check_values(seating_df, spec)
        .filter("not passed")
        .drop("passed")
        .collect()
    )
    assert sorted(failed_checks) == [
        ("floor", "positive", 1),
        ("region", "allowed", 1),
        ("region", "not_null", 1),
        ("seat_share", "not_null", 1),
        ("seat_share", "zero_to_one", 2),
    ]
    assert seating_df.filter(values.is_invalid(spec)).count() == 6


def test_seat_share_totals_pass_within_tolerance(spark):
    shares = {"low": 0.999, "high": 1.001, "too low": 0.9989, "percent": 100.0}
    rows = [make.seat(share, dept_l4=team) for team, share in shares.items()]
    checks_df = values.check_seat_shares(
        make.create_dataframe(spark, "team_seating", rows)
    )
    assert {row.dept_l4 for row in checks_df.filter("passed").collect()} == {
        "low",
        "high",
    }


def test_audit_detects_corrupted_labels(estate):
    relabel_expr = "decode(label, 'O3', 'P5', 'P5', 'O4', 'P3', null, label)"
    corrupted_df = estate.labelled_days.withColumn("label", F.expr(relabel_expr))
    checks = audits.label_checks(audits.audit_labels(corrupted_df, LabelRules()))
    assert {check.name: check.blocking for check in checks if not check.passed} == {
        "labelled": True,
        "presence_over_schedule": False,
        "booking": False,
        "office_day": False,
        "class": False,
    }
