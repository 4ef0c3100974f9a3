"""Null, allowed-value, range and key uniqueness checks, run on every source row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskledger.sources.readers import Sources
from deskledger.sources.schemas import SOURCES, TableSpec

# Range rules by column name, applied to every source that has the column.
_RANGES = {
    "floor": ("positive", "> 0"),
    "cost_per_workstation_month": ("positive", "> 0"),
    "allocated_workstations": ("positive", "> 0"),
    "delivered_workstations": ("non_negative", ">= 0"),
    "free_sharing_workstations": ("non_negative", ">= 0"),
    "seat_share": ("zero_to_one", "between 0 and 1"),
}


class ValueRule(NamedTuple):
    column: str
    name: str
    broken_when: str


def value_rules(spec: TableSpec) -> list[ValueRule]:
    """Build a table's value rules. Null violates only ``not_null``; NaN fails every range rule."""
    rules = []
    for column in spec.types:
        if column not in spec.optional:
            rules.append(ValueRule(column, "not_null", f"{column} is null"))
        if column in spec.allowed:
            allowed_values = ", ".join(f"'{value}'" for value in spec.allowed[column])
            rules.append(
                ValueRule(column, "allowed", f"{column} not in ({allowed_values})")
            )
        if column in _RANGES:
            name, bound = _RANGES[column]
            rules.append(
                ValueRule(column, name, f"isnan({column}) or not {column} {bound}")
            )
    return rules


def is_invalid(spec: TableSpec) -> Column:
    """Return a predicate that is true for rows that violate at least one rule."""
    return F.expr(
        f"({' or '.join(rule.broken_when for rule in value_rules(spec))}) is true"
    )


def rule_violations(spec: TableSpec) -> Column:
    """Build an aggregate expression that lists each of a table's rules with its violation count."""
    aggregates = (
        f"struct('{rule.column}' as column_name, '{rule.name}' as rule, "
        f"count_if({rule.broken_when}) as violations)"
        for rule in value_rules(spec)
    )
    return F.expr(f"array({', '.join(aggregates)}) as findings")


def check_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the violations of each of a table's rules in a single scan."""
    findings = df.select(rule_violations(spec)).selectExpr("inline(findings)")
    return findings.selectExpr("*", "violations = 0 as passed")


def check_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a one-row report of whether ``key_columns`` form a unique key for the table."""
    return (
        df.groupBy(*key_columns)
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) as row_count",
            "count(*) as distinct_keys",
            "count_if(count > 1) as repeated_keys",
            "count_if(count > 1) = 0 as passed",
        )
    )


def union_findings(findings: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union per-table findings, adding each table's name in the column ``name_col``."""
    tagged_dfs = (
        df.select(F.lit(name).alias(name_col), "*") for name, df in findings.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def check_source_values(sources: Sources) -> DataFrame:
    findings = {
        name: check_values(sources[name], spec) for name, spec in SOURCES.items()
    }
    return union_findings(findings, "source")


def check_source_keys(sources: Sources) -> DataFrame:
    keys = {name: spec.key for name, spec in SOURCES.items() if spec.key}
    return union_findings(
        {name: check_key(sources[name], key) for name, key in keys.items()}, "dataset"
    )


def check_seat_shares(seating: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Check that each team's seat shares across floors sum to one, within ``tolerance``."""
    shares = seating.groupBy("dept_l4").agg(
        F.count("*").alias("units"), F.round(F.sum("seat_share"), 6).alias("share_sum")
    )
    return shares.withColumn(
        "passed", F.round(F.abs(F.col("share_sum") - 1), 6) <= tolerance
    )
