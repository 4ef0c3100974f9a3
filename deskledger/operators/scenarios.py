"""What-if analysis for the capacity model: policy sensitivity, history length and desk pooling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.functions.literals import create_literal_df
from deskledger.functions.numbers import sum_or_zero
from deskledger.operators import sizing
from deskledger.period import Period
from deskledger.runtime import materialize
from deskledger.settings import ESTIMATORS, SizingPolicy
from deskledger.sources.schemas import UNIT_KEY

SWEEP_PERCENTILES = (0.75, 0.80, 0.85, 0.90, 0.95, 0.99)
SWEEP_BUFFERS = (0.0, 0.05, 0.10, 0.15, 0.20)


def policies_per_estimator(policy: SizingPolicy) -> list[SizingPolicy]:
    return [replace(policy, estimator=estimator) for estimator in ESTIMATORS]


def sensitivity_sweep(
    demand_df: DataFrame,
    policy: SizingPolicy,
    percentiles: Sequence[float] = SWEEP_PERCENTILES,
    buffers: Sequence[float] = SWEEP_BUFFERS,
) -> DataFrame:
    """Compute estate-wide totals for each percentile and buffer, using ``policy``'s estimator."""
    param_grid = dict.fromkeys(product(percentiles, buffers))
    policies = [
        replace(policy, percentile=percentile, buffer=buffer)
        for percentile, buffer in param_grid
    ]
    return sizing.recovery_totals(demand_df, *policies).select(
        "percentile",
        "buffer",
        "recoverable_workstations",
        "recovery_rate",
        "monthly_saving",
        "undersized_units",
    )


def sizing_by_history_length(
    unit_days_df: DataFrame, period: Period, policy: SizingPolicy
) -> DataFrame:
    """Compute estate-wide totals as of the end of each week, for both estimators."""
    num_weeks = len(period.mondays())
    eligible_days_df = unit_days_df.filter("is_demand_eligible_day").repartition(
        *UNIT_KEY
    )
    demand_df = sizing.demand_after_each_week(
        eligible_days_df, [*UNIT_KEY, *sizing.UNIT_ATTRIBUTES], period
    )
    scenarios_df = create_literal_df(
        unit_days_df.sparkSession,
        product(range(1, num_weeks + 1), ESTIMATORS),
        "history_weeks int, estimator string",
    )
    units_df = sizing.size_units(demand_df, *policies_per_estimator(policy))
    totals_df = sizing.recovery_per_scenario(units_df, scenarios_df)
    return totals_df.drop("allocated_workstations", "recovery_rate")


def sizing_backtest(
    unit_days_df: DataFrame, period: Period, policy: SizingPolicy
) -> DataFrame:
    """Size units on the first half of the weeks and measure shortfalls on the held-out half."""
    is_training_day = (
        period.week_number("local_date") <= (len(period.mondays()) + 1) // 2
    )
    keys = [*UNIT_KEY, "allocated_workstations"]
    eligible_days_df = materialize(
        unit_days_df.filter("is_demand_eligible_day").select(
            *keys, "local_date", "desks_consumed"
        )
    )
    requirements_df = sizing.compute_required_desks(
        sizing.demand_statistics(eligible_days_df.filter(is_training_day), keys), policy
    )
    shortfall = F.expr("greatest(desks_consumed - required_workstations, 0)")
    return (
        requirements_df.join(eligible_days_df.filter(~is_training_day), keys, "left")
        .groupBy(*keys, "required_workstations")
        .agg(
            F.count("local_date").alias("test_days"),
            F.count_if(shortfall > 0).alias("overflow_days"),
            F.sum(shortfall).alias("desk_days_short"),
            F.max(shortfall).alias("worst_shortfall"),
        )
    )


def pool_small_units(
    unit_days_df: DataFrame, policy: SizingPolicy, max_headcount: int = 6
) -> DataFrame:
    """Compute desks saved per workplace by pooling small units instead of buffering each one."""
    unit_headcount_expr = f"max(if(is_demand_eligible_day, headcount, null)) over (partition by {', '.join(UNIT_KEY)})"
    small_unit_days_df = materialize(
        unit_days_df.selectExpr("*", f"{unit_headcount_expr} as unit_headcount").filter(
            F.col("unit_headcount") <= max_headcount
        )
    )
    unpooled_df = (
        sizing.compute_required_desks(sizing.unit_demand(small_unit_days_df), policy)
        .groupBy("workplace_code")
        .agg(
            F.count("*").alias("units"),
            F.sum("allocated_workstations").alias("allocated_workstations"),
            F.sum("required_workstations").alias("required_separately"),
        )
        .filter("units >= 2")
    )
    pool_days_df = (
        small_unit_days_df.groupBy("workplace_code", "local_date")
        .agg(
            F.sum("desks_consumed").alias("desks_consumed"),
            F.bool_or("is_demand_eligible_day").alias("is_open"),
        )
        .filter("is_open")
    )
    pooled_df = sizing.compute_required_desks(
        sizing.demand_statistics(pool_days_df, ["workplace_code"]), policy
    )
    pooled_df = pooled_df.selectExpr(
        "workplace_code", "required_workstations as required_pooled"
    )
    return unpooled_df.join(pooled_df, "workplace_code").selectExpr(
        "*", "required_separately - required_pooled as desks_saved"
    )


def capacity_waterfall(units_df: DataFrame, floors_df: DataFrame) -> DataFrame:
    """Return desk totals for each waterfall step, from delivered capacity to mean daily demand."""
    step_cols = {
        "delivered": "delivered_workstations",
        "allocated": "allocated_workstations",
        "required": "required_workstations",
        "peak_demand": "percentile_demand",
        "mean_demand": "mean_demand",
        "recoverable": "recoverable_workstations",
    }
    # Decimal sums are order-independent. Round to 9 places first so 1/3 + 1/6 is exactly 0.5.
    totals_df = units_df.unionByName(
        floors_df.select("delivered_workstations"), allowMissingColumns=True
    ).agg(
        *(
            F.bround(F.round(sum_or_zero(F.col(col_name).cast("decimal(38,18)")), 9))
            .cast("long")
            .alias(step)
            for step, col_name in step_cols.items()
        )
    )
    stack_args = ", ".join(
        f"{order}, '{step}', {step}" for order, step in enumerate(step_cols, start=1)
    )
    return totals_df.selectExpr(
        f"stack({len(step_cols)}, {stack_args}) as (step_order, step, desks)"
    )
