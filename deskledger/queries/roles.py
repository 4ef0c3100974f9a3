"""Queries for role-based access control, views and reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskledger.jobs.role_reports import RoleReports
from deskledger.operators import marts, roles, sizing
from deskledger.plans.estate import Estate
from deskledger.runtime import materialize
from deskledger.sources.readers import read_source
from deskledger.sources.store import Store


def role_scope_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid scope values for each role."""
    workplaces = marts.workplace_dimension(read_source(spark, data_dir, "estate_floor"))
    return roles.scope_values(workplaces, read_source(spark, data_dir, "hr_roster"))


def enforce_role_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the access decision and data served per request for the unit and city datasets."""
    units = materialize(
        sizing.select_sizing_columns(Estate.open(spark, data_dir).units)
    )
    datasets = {"units": units, "cities": sizing.recovery_by_city(units)}
    return roles.access_matrix(datasets, role_scope_values(spark, data_dir))


def executive_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capacity and financial metrics per city, without team-level detail."""
    return roles.view(roles.EXECUTIVE, Estate.open(spark, data_dir).units)


def regional_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return desk counts, savings and avoidable absence metrics per workplace."""
    return roles.view(roles.REGIONAL_LEAD, Estate.open(spark, data_dir).unit_profiles)


def department_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team desk utilization, without financial or employee-level data."""
    return roles.view(roles.DEPARTMENT_LEAD, Estate.open(spark, data_dir).unit_profiles)


def planner_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units to resize, with the size and risk of each change."""
    return roles.view(roles.SPACE_PLANNER, Estate.open(spark, data_dir).units)


def no_show_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the units in each division by no-show days."""
    return roles.no_show_ranking(Estate.open(spark, data_dir).unit_profiles)


def role_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics for every role's reports."""
    profiles = materialize(Estate.open(spark, data_dir).unit_profiles)
    return roles.all_headlines(profiles, role_scope_values(spark, data_dir))


def weekly_role_reports(
    spark: SparkSession, data_dir: str, report_date: date | None = None
) -> DataFrame:
    """Publish a report for every role and scope value, and return the report index."""
    estate = Estate.open(spark, data_dir)
    reports = RoleReports(
        Store.scratch(spark, "reports"), report_date or estate.period.last
    )
    reports.publish(estate.unit_profiles, role_scope_values(spark, data_dir))
    return reports.index()
