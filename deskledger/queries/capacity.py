"""Desk capacity queries: demand, sizing, savings, uncertainty and space planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskledger.operators import (
    bootstrap,
    marts,
    planning,
    restack,
    scenarios,
    shortfall,
    sizing,
)
from deskledger.plans.estate import Estate
from deskledger.settings import ESTIMATORS, PARAMETRIC, Settings, SizingPolicy
from deskledger.sources.readers import read_source
from deskledger.sources.schemas import UNIT_KEY
from deskledger.taxonomy import AVOIDABLE_COUNTS


def workplace_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the floor table to one row per workplace."""
    return marts.workplace_dimension(read_source(spark, data_dir, "estate_floor"))


def unit_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allocated and used desks per allocation unit and date."""
    return Estate.open(spark, data_dir).unit_days


def unit_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each unit's demand and avoidable absence over the days its office was open."""
    return Estate.open(spark, data_dir).unit_profiles.select(
        *UNIT_KEY,
        *sizing.UNIT_ATTRIBUTES,
        "headcount",
        "eligible_days",
        "weeks_observed",
        "mean_demand",
        "peak_demand",
        *AVOIDABLE_COUNTS,
    )


def peak_weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's peak weekday and its high-percentile demand under both estimators."""
    policies = scenarios.policies_per_estimator(SizingPolicy())
    estimates = (
        F.expr(
            f"max(if(estimator = '{name}', percentile_demand, null)) as {name}_demand"
        )
        for name in ESTIMATORS
    )
    return (
        sizing.compute_required_desks(Estate.open(spark, data_dir).demand, *policies)
        .groupBy(*UNIT_KEY, "peak_weekday", "weekday_n", "weekday_mean", "weekday_sd")
        .agg(*estimates)
    )


def size_units(
    spark: SparkSession, data_dir: str, policy: SizingPolicy | None = None
) -> DataFrame:
    """Size each unit for its peak weekday and compute the savings from its recoverable desks."""
    estate = Estate.open(spark, data_dir, Settings(sizing=policy or SizingPolicy()))
    return sizing.select_sizing_columns(estate.units)


def compare_estimators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size every unit with both estimators."""
    policies = scenarios.policies_per_estimator(SizingPolicy())
    return sizing.size_units(Estate.open(spark, data_dir).demand, *policies).select(
        "estimator",
        *UNIT_KEY,
        "percentile_demand",
        "required_workstations",
        "recoverable_workstations",
        "monthly_saving",
        "is_undersized",
    )


def recovery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estate-wide totals of allocated, required and recoverable desks and monthly savings."""
    return sizing.recovery_totals(Estate.open(spark, data_dir).demand, SizingPolicy())


def top_recovery_cities(
    spark: SparkSession, data_dir: str, count: int = 6
) -> DataFrame:
    """Return the cities with the most recoverable desks."""
    return sizing.top_cities(Estate.open(spark, data_dir).units, count)


def behavioural_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the desk cost of no-shows and unused bookings, separately from recovery savings."""
    return sizing.behavioural_opportunity(Estate.open(spark, data_dir).unit_profiles)


def recovery_rate_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap interval for the estate's recovery rate."""
    return bootstrap.recovery_interval(Estate.open(spark, data_dir).units)


def scoped_recovery_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap interval for the recovery rate of each region, division and city."""
    return bootstrap.scoped_recovery_intervals(Estate.open(spark, data_dir).units)


def sensitivity_sweep(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[float] = scenarios.SWEEP_PERCENTILES,
    buffers: Sequence[float] = scenarios.SWEEP_BUFFERS,
    estimator: str = PARAMETRIC,
) -> DataFrame:
    """Compute recoverable desks and savings across a grid of percentiles and buffers."""
    policy = SizingPolicy(estimator=estimator)
    demand = Estate.open(spark, data_dir).demand
    return scenarios.sensitivity_sweep(demand, policy, percentiles, buffers)


def sizing_by_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the sizing after each week of data to show how much history a decision needs."""
    estate = Estate.open(spark, data_dir)
    return scenarios.sizing_by_history_length(
        estate.desk_use, estate.period, SizingPolicy()
    )


def sizing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size units on the first half of the period and measure shortfalls in the second half."""
    estate = Estate.open(spark, data_dir)
    return scenarios.sizing_backtest(estate.desk_use, estate.period, SizingPolicy())


def pool_small_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the desks each workplace would save by pooling its small units."""
    return scenarios.pool_small_units(
        Estate.open(spark, data_dir).desk_use, SizingPolicy()
    )


def capacity_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a waterfall from installed desk capacity to average daily usage."""
    estate = Estate.open(spark, data_dir)
    return scenarios.capacity_waterfall(estate.units, estate.sources["estate_floor"])


def resize_candidates(
    spark: SparkSession, data_dir: str, min_desks: int = 3
) -> DataFrame:
    """Rank the candidate units for resizing within each city."""
    return planning.resize_candidates(Estate.open(spark, data_dir).units, min_desks)


def stale_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units whose headcount fell by at least 10% with no change in desk allocation."""
    estate = Estate.open(spark, data_dir)
    headcounts = planning.headcount_change(estate.desk_use, estate.period)
    return planning.stale_allocations(headcounts, estate.units)


def attribute_excess_desks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each unit's recoverable desks by cause: stale, oversupplied or off-schedule."""
    estate = Estate.open(spark, data_dir)
    headcounts = planning.headcount_change(estate.desk_use, estate.period)
    return planning.attribute_excess_desks(headcounts, estate.units)


def regional_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each workplace's desk utilisation with that of its regional peers."""
    return planning.regional_peer_benchmark(Estate.open(spark, data_dir).demand)


def _get_desks_needed(estate: Estate) -> DataFrame:
    return planning.desks_needed(estate.sources["desk_allocation"], estate.units)


def releasable_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole floors that each workplace could release."""
    estate = Estate.open(spark, data_dir)
    return planning.releasable_floors(
        estate.sources["estate_floor"], _get_desks_needed(estate)
    )


def floor_restack_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign resized units to floors so that whole floors can be vacated."""
    estate = Estate.open(spark, data_dir)
    floors = estate.sources["estate_floor"]
    seating = estate.sources["team_seating"]
    return restack.restack_plan(_get_desks_needed(estate), floors, seating)


def restack_floor_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each floor before and after the restack plan, including the rent saved."""
    floors = read_source(spark, data_dir, "estate_floor")
    return restack.floors_after_restack(floor_restack_plan(spark, data_dir), floors)


def seating_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams connected by shared floors, since their moves must be planned together."""
    return planning.seating_clusters(read_source(spark, data_dir, "team_seating"))


def desk_shortfall_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each unit's probability of a desk shortfall before and after releasing desks."""
    estate = Estate.open(spark, data_dir)
    roster = estate.sources["hr_roster"]
    return shortfall.desk_shortfall_risk(estate.units, roster, estate.weekday_tallies)
