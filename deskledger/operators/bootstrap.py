"""Percentile bootstrap confidence intervals for the recovery rate, resampling allocation units.

When sampling n of n units with replacement, the rate depends only on how often each distinct pair
of recoverable and allocated desks is drawn, and those frequencies are multinomial. Spark therefore
aggregates the units to a count per pair, so resampling a million identical units costs the same as
resampling one. Each scope's pairs are hash-partitioned into blocks resampled in separate tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.functions.numbers import coalesce_zero, ratio, sum_or_zero
from deskledger.runtime import materialize, task_count, task_function

# The block count is fixed so that a scope's samples depend only on its own units.
BLOCKS = 8
_MAX_CELLS_PER_BATCH = 1 << 22
SCOPE_KEYS = ["scope_column", "scope_value"]


def _resample_block(block: pd.DataFrame, replicates: int) -> pd.DataFrame:
    """Compute one block's contribution to the numerator and denominator of every replicate.

    All blocks in a scope split the n draws using the same seed, so they compute the same split
    without coordination between tasks.
    """
    block = block.sort_values(["recoverable", "allocated"])
    first_row = block.iloc[0]
    units_per_block = np.asarray(first_row["units_per_block"])
    total_units = units_per_block.sum()
    draws_per_block = np.random.default_rng(first_row["seed"]).multinomial(
        total_units, units_per_block / total_units, size=replicates
    )
    draws = draws_per_block[:, list(first_row["blocks"]).index(first_row["block"])]
    block_rng = np.random.default_rng([first_row["seed"], first_row["block"] + 1])
    weights = block["units"] / block["units"].sum()
    desks = block[["recoverable", "allocated"]]
    batches = np.array_split(draws, 1 + replicates * len(block) // _MAX_CELLS_PER_BATCH)
    sums = np.vstack(
        [block_rng.multinomial(n, weights) @ desks.to_numpy() for n in batches]
    )
    return pd.DataFrame(
        {
            "scope_column": first_row["scope_column"],
            "scope_value": first_row["scope_value"],
            "replicate": np.arange(replicates),
            "recoverable": sums[:, 0],
            "allocated": sums[:, 1],
        }
    )


def _compute_replicate_rates(
    pair_counts: DataFrame, replicates: int, seed: int
) -> DataFrame:
    bucketed = pair_counts.withColumn(
        "block", F.pmod(F.xxhash64("recoverable", "allocated"), BLOCKS)
    )
    block_layouts = (
        bucketed.groupBy(*SCOPE_KEYS, "block")
        .agg(F.sum("units").alias("units"))
        .groupBy(SCOPE_KEYS)
        .agg(F.expr("sort_array(collect_list(struct(block, units))) as layout"))
        .selectExpr(
            *SCOPE_KEYS,
            "layout.block as blocks",
            "layout.units as units_per_block",
            f"shiftrightunsigned(xxhash64(scope_column, scope_value, {int(seed)}), 1) as seed",
        )
    )
    resample = task_function(_resample_block)
    return (
        bucketed.join(block_layouts, SCOPE_KEYS)
        .repartition(task_count(pair_counts), *SCOPE_KEYS, "block")
        .groupBy(*SCOPE_KEYS, "block")
        .applyInPandas(
            lambda block: resample(block, replicates),
            "scope_column string, scope_value string, replicate bigint, "
            "recoverable bigint, allocated bigint",
        )
        .groupBy(*SCOPE_KEYS, "replicate")
        .agg(
            coalesce_zero(ratio(F.sum("recoverable"), F.sum("allocated"))).alias("rate")
        )
    )


def _bootstrap_intervals(
    scoped_units: DataFrame,
    keys: list[str],
    replicates: int,
    confidence: float,
    seed: int,
) -> DataFrame:
    if replicates < 1 or not 0 < confidence < 1:
        raise ValueError(
            "the bootstrap needs at least one replicate and a level between 0 and 1"
        )
    pair_counts = materialize(
        scoped_units.groupBy(
            *SCOPE_KEYS,
            F.col("recoverable_workstations").alias("recoverable"),
            F.col("allocated_workstations").alias("allocated"),
        ).agg(F.count("*").alias("units"))
    )
    rates = _compute_replicate_rates(pair_counts, replicates, seed)
    point_estimate = ratio(
        F.expr("sum(recoverable * units)"), F.expr("sum(allocated * units)")
    )
    tail_probability = (1 - confidence) / 2
    return (
        pair_counts.unionByName(rates, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            sum_or_zero("units").alias("units"),
            coalesce_zero(point_estimate).alias("point"),
            coalesce_zero(F.percentile("rate", tail_probability)).alias("low"),
            coalesce_zero(F.percentile("rate", 1 - tail_probability)).alias("high"),
        )
    )


def recovery_interval(
    units: DataFrame, replicates: int = 2000, confidence: float = 0.95, seed: int = 7
) -> DataFrame:
    """Return one row with the overall recovery rate (``point``) and its ``low``/``high`` bounds."""
    scoped_units = units.selectExpr(
        "*", "'estate' as scope_column", "'all' as scope_value"
    )
    return _bootstrap_intervals(scoped_units, [], replicates, confidence, seed)


def scoped_recovery_intervals(
    units: DataFrame,
    scope_columns: tuple[str, ...] = ("region", "dept_l1", "city"),
    replicates: int = 2000,
    confidence: float = 0.95,
    seed: int = 7,
) -> DataFrame:
    """Compute :func:`recovery_interval` independently for every value of each scope column."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in scope_columns)
    scoped_units = units.selectExpr(
        "*", f"stack({len(scope_columns)}, {stack_args}) as (scope_column, scope_value)"
    )
    return _bootstrap_intervals(scoped_units, SCOPE_KEYS, replicates, confidence, seed)
