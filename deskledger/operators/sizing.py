"""Capacity model for the number of required and recoverable desks per unit.

A unit is sized on its peak weekday. Pooling all weekdays would let low-attendance days lower the
percentile and leave the unit short of desks on the same day every week.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskledger.functions.dates import week_start
from deskledger.functions.literals import create_literal_df, literal_struct_array
from deskledger.functions.numbers import (
    sum_money,
    quantile_of_sorted,
    ratio,
    round_half_even,
    sum_or_zero,
)
from deskledger.operators import ranking
from deskledger.period import Period
from deskledger.settings import PARAMETRIC, SizingPolicy
from deskledger.sources.schemas import UNIT_KEY
from deskledger.taxonomy import AVOIDABLE_COUNTS

POLICY_KEYS = ["percentile", "buffer", "estimator"]
DESK_COUNTS = [
    "allocated_workstations",
    "required_workstations",
    "recoverable_workstations",
]
UNIT_ATTRIBUTES = [
    "dept_l1",
    "dept_l2",
    "dept_l3",
    "city",
    "region",
    "allocated_workstations",
    "cost_per_workstation_month",
]

_POLICY_SCHEMA = (
    "percentile double, buffer double, estimator string, min_weeks int, "
    "z double, numerator bigint, denominator bigint"
)


def _collect_by_weekday(value_sql: str) -> Column:
    collect_exprs = (
        f"collect_list(if(weekday(local_date) = {day}, {value_sql}, null))"
        for day in range(7)
    )
    return F.expr(f"array({', '.join(collect_exprs)})")


def _with_peak_weekday_stats(df: DataFrame) -> DataFrame:
    """Replace ``series``, one demand array per weekday, with statistics for the peak weekday."""
    means = "transform(series, s -> try_divide(aggregate(s, 0L, (sum, x) -> sum + x), size(s)))"
    sum_of_squares = (
        "aggregate(weekday_demands, 0D, (sum, x) -> sum + pow(x - weekday_mean, 2))"
    )
    return df.selectExpr(
        "*",
        f"{means} as means",
        "array_max(means) as weekday_mean",
        "int(array_position(means, weekday_mean) - 1) as peak_weekday",
        "sort_array(series[peak_weekday]) as weekday_demands",
        "bigint(size(weekday_demands)) as weekday_n",
        f"sqrt({sum_of_squares} / greatest(weekday_n - 1, 1)) as weekday_sd",
    ).drop("series", "means")


def demand_statistics(daily_demand: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise daily ``desks_consumed`` per key, overall and on its peak weekday.

    Ties on the mean resolve to the earliest weekday. ``headcount`` and the avoidable absence counts
    are also aggregated if present. The collected arrays hold one entry per week.
    """
    optional_aggs = [
        f"sum({name}) as {name}"
        for name in AVOIDABLE_COUNTS
        if name in daily_demand.columns
    ]
    if "headcount" in daily_demand.columns:
        optional_aggs.append("max(headcount) as headcount")
    return _with_peak_weekday_stats(
        daily_demand.groupBy(*keys).agg(
            F.count("*").alias("eligible_days"),
            F.size(F.collect_set(week_start("local_date")))
            .cast("long")
            .alias("weeks_observed"),
            F.avg("desks_consumed").alias("mean_demand"),
            F.max("desks_consumed").alias("peak_demand"),
            _collect_by_weekday("desks_consumed").alias("series"),
            *map(F.expr, optional_aggs),
        )
    )


def demand_after_each_week(
    daily_demand: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Compute the :func:`demand_statistics` needed for sizing over an expanding window of weeks.

    Each key's days are collected into one row, then filtered to the first 1, 2, ...
    ``history_weeks``.
    """
    with_week = daily_demand.withColumn("week", period.week_number("local_date"))
    history_sql = (
        "array_compact(filter(s, day -> day.week <= history_weeks).desks_consumed)"
    )
    collected = with_week.groupBy(*keys).agg(
        F.collect_set("week").alias("weeks"),
        _collect_by_weekday("struct(week, desks_consumed)").alias("days"),
    )
    history_lengths = F.sequence(F.array_min("weeks"), F.lit(len(period.mondays())))
    return _with_peak_weekday_stats(
        collected.withColumn("history_weeks", F.explode(history_lengths)).selectExpr(
            *keys,
            "history_weeks",
            "bigint(size(filter(weeks, week -> week <= history_weeks))) as weeks_observed",
            f"transform(days, s -> {history_sql}) as series",
        )
    )


def unit_demand(unit_days: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Compute :func:`demand_statistics` per unit over the days its office was open."""
    eligible_days = unit_days.filter("is_demand_eligible_day")
    # A unit has at most one row per date, so map-side aggregation would save little.
    repartitioned = (
        eligible_days.repartition(num_partitions, *UNIT_KEY)
        if num_partitions
        else eligible_days.repartition(*UNIT_KEY)
    )
    return demand_statistics(repartitioned, [*UNIT_KEY, *UNIT_ATTRIBUTES])


def _policy_row(policy: SizingPolicy) -> tuple:
    z = NormalDist().inv_cdf(policy.percentile)
    fraction = Fraction(policy.percentile).limit_denominator(10**6).as_integer_ratio()
    return (
        policy.percentile,
        policy.buffer,
        policy.estimator,
        policy.min_weeks,
        z,
        *fraction,
    )


def policy_frame(spark: SparkSession, policies: Sequence[SizingPolicy]) -> DataFrame:
    return create_literal_df(spark, map(_policy_row, policies), _POLICY_SCHEMA).select(
        POLICY_KEYS
    )


def compute_required_desks(demand: DataFrame, *policies: SizingPolicy) -> DataFrame:
    """Compute percentile demand and required desks for each demand row and policy."""
    parametric = F.expr("weekday_mean + z * weekday_sd")
    empirical = quantile_of_sorted(
        *map(F.col, ("weekday_demands", "numerator", "denominator"))
    )
    estimate = F.when(F.col("estimator") == PARAMETRIC, parametric).otherwise(empirical)
    return (
        demand.select(
            "*",
            F.inline(literal_struct_array(map(_policy_row, policies), _POLICY_SCHEMA)),
        )
        .withColumn("percentile_demand", estimate)
        .selectExpr(
            "* except (min_weeks, z, numerator, denominator, weekday_demands)",
            "greatest(ceil(percentile_demand * (1 + buffer)), 1) as required_workstations",
            "weeks_observed >= min_weeks as has_sufficient_evidence",
        )
    )


def size_units(demand: DataFrame, *policies: SizingPolicy) -> DataFrame:
    """Compare each unit's required desks with its allocation under each policy.

    Recovery is floored at 0 per unit, so one unit's shortfall never offsets another's surplus. A
    unit with insufficient history keeps all its desks.
    """
    surplus = "greatest(allocated_workstations - required_workstations, 0)"
    sized_units = compute_required_desks(demand, *policies).selectExpr(
        "*", f"if(has_sufficient_evidence, {surplus}, 0) as recoverable_workstations"
    )
    saving = F.expr("recoverable_workstations * cost_per_workstation_month")
    return sized_units.withColumns(
        {
            "monthly_saving": round_half_even(saving, 2),
            "recovery_rate": ratio(
                "recoverable_workstations", "allocated_workstations", 4
            ),
            "is_undersized": F.expr("required_workstations > allocated_workstations"),
        }
    )


def select_sizing_columns(units: DataFrame) -> DataFrame:
    """Select the :func:`size_units` columns needed for a resizing decision."""
    return units.select(
        *UNIT_KEY,
        "dept_l1",
        "city",
        "region",
        "allocated_workstations",
        "percentile_demand",
        "required_workstations",
        "has_sufficient_evidence",
        "recoverable_workstations",
        "monthly_saving",
        "recovery_rate",
        "is_undersized",
    )


def recovery_by(
    units: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate sized units by key. The recovery rate is a ratio of sums, not a mean of rates."""
    totals = units.groupBy(*keys).agg(
        F.count("dept_l4").alias("units"),
        F.count_if("has_sufficient_evidence").alias("units_with_evidence"),
        *(sum_or_zero(name).alias(name) for name in DESK_COUNTS),
        sum_money("monthly_saving").alias("monthly_saving"),
        F.count_if("is_undersized").alias("undersized_units"),
        *extra_aggs,
    )
    rate = ratio("recoverable_workstations", "allocated_workstations", 4)
    return totals.withColumn("recovery_rate", rate)


def recovery_per_scenario(units: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compute :func:`recovery_by` for each row of ``scenarios``, with zeros if it has no units."""
    return recovery_by(
        units.unionByName(scenarios, allowMissingColumns=True), scenarios.columns
    )


def recovery_by_city(units: DataFrame) -> DataFrame:
    return recovery_by(units, ["city"]).drop("units_with_evidence")


def top_cities(units: DataFrame, n: int = 6) -> DataFrame:
    """Return the top ``n`` cities by recoverable desks, in descending order."""
    metric_cols = ("recoverable_workstations", "monthly_saving", "recovery_rate")
    cities = recovery_by_city(units).select("city", *metric_cols)
    return ranking.top_n(cities, [F.desc("recoverable_workstations"), "city"], n)


def recovery_totals(demand: DataFrame, *policies: SizingPolicy) -> DataFrame:
    """Return estate-wide totals, one row per policy. Demand is computed once for all policies."""
    scenarios = policy_frame(demand.sparkSession, policies)
    return recovery_per_scenario(size_units(demand, *policies), scenarios).select(
        *POLICY_KEYS,
        "units",
        "units_with_evidence",
        *DESK_COUNTS,
        "recovery_rate",
        "monthly_saving",
        "undersized_units",
    )


def behavioural_opportunity(
    profiles: DataFrame,
    no_show_fraction: float = 0.35,
    unused_booking_fraction: float = 0.5,
) -> DataFrame:
    """Estimate the desks per day that reducing no-shows and unused bookings could free up.

    No-shows already lower the demand that units are sized on, so adding these desks to the
    recoverable ones would double-count them.
    """
    no_shows = ratio("o1_no_show", "eligible_days")
    unused_bookings = ratio("o4_booked_not_used", "eligible_days")
    desks = no_show_fraction * no_shows + unused_booking_fraction * unused_bookings
    monthly_value = round_half_even(desks * F.col("cost_per_workstation_month"), 2)
    return profiles.select(
        *UNIT_KEY,
        "city",
        "o1_no_show",
        "o4_booked_not_used",
        desks.alias("behavioural_desks"),
        monthly_value.alias("behavioural_monthly_value"),
    )
