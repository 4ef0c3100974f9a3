"""Space planning recommendations derived from unit sizing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskledger.functions.numbers import ratio, sum_or_zero
from deskledger.operators.components import connected_components
from deskledger.operators.joins import lookup
from deskledger.operators.ranking import rank_within
from deskledger.operators.sizing import DESK_COUNTS
from deskledger.period import Period
from deskledger.sources.schemas import FLOOR_KEY, UNIT_KEY

STALE_DECLINE = 0.10


def resize_candidates(units_df: DataFrame, min_desks: int = 3) -> DataFrame:
    """Rank units with at least ``min_desks`` recoverable desks within each city, highest first."""
    candidates_df = units_df.filter(F.col("recoverable_workstations") >= min_desks)
    candidates_df = candidates_df.select(
        "city", *UNIT_KEY, *DESK_COUNTS, "monthly_saving"
    )
    return rank_within(
        candidates_df, "city", [F.desc("recoverable_workstations"), *UNIT_KEY]
    )


def headcount_change(unit_days_df: DataFrame, period: Period) -> DataFrame:
    """Return each unit's headcount at the start and end of the period, and its relative decline."""
    start_date, end_date = period.bounds()
    local_date = F.col("local_date")
    headcount = F.col("headcount")
    return (
        unit_days_df.filter(local_date.isin(start_date, end_date))
        .groupBy(*UNIT_KEY, "allocated_workstations")
        .agg(
            F.max(F.when(local_date == start_date, headcount)).alias("first_headcount"),
            F.max(F.when(local_date == end_date, headcount)).alias("last_headcount"),
        )
        .withColumn(
            "decline",
            ratio(F.expr("first_headcount - last_headcount"), "first_headcount"),
        )
        .select(
            *UNIT_KEY,
            "first_headcount",
            "last_headcount",
            "decline",
            "allocated_workstations",
        )
    )


def stale_allocations(
    headcounts_df: DataFrame, units_df: DataFrame, min_decline: float = STALE_DECLINE
) -> DataFrame:
    """Return units whose headcount fell by at least ``min_decline``, with potential savings."""
    declining_df = headcounts_df.filter(F.col("decline") >= min_decline)
    return declining_df.join(
        units_df.select(*UNIT_KEY, "recoverable_workstations", "monthly_saving"),
        UNIT_KEY,
        "left",
    )


def attribute_excess_desks(
    headcounts_df: DataFrame, units_df: DataFrame, min_decline: float = STALE_DECLINE
) -> DataFrame:
    """Attribute each unit's recoverable desks to three causes, each needing a different action.

    Desks are attributed first to headcount decline (O7), then to allocation above one desk per
    person (O6). The remainder is due to employees never all attending at the same time (O5).
    """
    headcount_drop = F.expr("first_headcount - last_headcount")
    stale_desks = F.when(F.col("decline") >= min_decline, headcount_drop).otherwise(0)
    oversupply_expr = (
        "greatest(allocated_workstations - stale_desks - last_headcount, 0)"
    )
    return (
        units_df.filter("recoverable_workstations > 0")
        .join(headcounts_df.drop("allocated_workstations"), UNIT_KEY)
        .withColumn("stale_desks", F.least(stale_desks, "recoverable_workstations"))
        .selectExpr("*", "recoverable_workstations - stale_desks as unexplained")
        .selectExpr(
            *UNIT_KEY,
            "city",
            "recoverable_workstations",
            "stale_desks",
            f"least({oversupply_expr}, unexplained) as oversupplied_desks",
            f"greatest(unexplained - {oversupply_expr}, 0) as off_schedule_desks",
        )
    )


def regional_peer_benchmark(demand_df: DataFrame) -> DataFrame:
    """Compare each workplace's desk-day utilisation with the other workplaces in its region."""
    workplaces_df = demand_df.groupBy("region", "workplace_code").agg(
        F.expr("sum(allocated_workstations * eligible_days) as desk_days_held"),
        F.expr("sum(bigint(rint(mean_demand * eligible_days))) as desk_days_used"),
    )
    regions_df = workplaces_df.groupBy("region").agg(
        F.sum("desk_days_held").alias("region_held"),
        F.sum("desk_days_used").alias("region_used"),
    )
    peer_utilisation = ratio(
        F.expr("region_used - desk_days_used"), F.expr("region_held - desk_days_held")
    )
    return lookup(workplaces_df, regions_df, ["region"]).select(
        *workplaces_df.columns,
        ratio("desk_days_used", "desk_days_held").alias("utilisation"),
        peer_utilisation.alias("peer_utilisation"),
    )


def desks_needed(allocations_df: DataFrame, units_df: DataFrame) -> DataFrame:
    """Return each unit's required desks, or its current allocation if evidence is insufficient."""
    requirements_df = units_df.filter("has_sufficient_evidence").select(
        *UNIT_KEY, "required_workstations"
    )
    return allocations_df.join(requirements_df, UNIT_KEY, "left").select(
        *UNIT_KEY,
        F.coalesce("required_workstations", "allocated_workstations").alias(
            "desks_needed"
        ),
    )


def releasable_floors(floors_df: DataFrame, requirements_df: DataFrame) -> DataFrame:
    """Flag the floors each workplace can release, top floor first, assuming teams can be split."""
    totals_df = requirements_df.groupBy("workplace_code").agg(
        F.sum("desks_needed").alias("desks_needed")
    )
    # Window partitions stay small: one row per floor, regardless of headcount or team count.
    lower_floors_window = (
        Window.partitionBy("workplace_code")
        .orderBy("floor")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        floors_df.withColumn(
            "desks_below", F.sum("delivered_workstations").over(lower_floors_window)
        )
        .join(totals_df, "workplace_code", "left")
        .fillna(0, ["desks_below", "desks_needed"])
        .selectExpr("*", "desks_below >= desks_needed as is_releasable")
        .selectExpr(
            *FLOOR_KEY,
            "delivered_workstations",
            "desks_needed",
            "desks_below",
            "is_releasable",
            "if(is_releasable, delivered_workstations * cost_per_workstation_month, 0)"
            " as monthly_saving",
        )
    )


def seating_clusters(seating_df: DataFrame) -> DataFrame:
    """Cluster teams into connected components, where teams that share a floor are connected."""
    seats_df = seating_df.filter("seat_share > 0").select(UNIT_KEY)
    # Link each team to the lowest team ID on its floor to avoid generating all pairwise edges.
    floors_df = seats_df.groupBy(FLOOR_KEY).agg(F.min("dept_l4").alias("first_team"))
    edges_df = lookup(seats_df, floors_df, FLOOR_KEY).select("dept_l4", "first_team")
    components_df = connected_components(edges_df).toDF("dept_l4", "root")

    seats_df = lookup(seats_df, components_df, ["dept_l4"], "left")
    seats_df = seats_df.withColumn("cluster_id", F.coalesce("root", "dept_l4"))
    teams_df = seats_df.select("dept_l4", "cluster_id").distinct()
    team_counts_df = teams_df.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_teams")
    )
    location_counts_df = (
        seats_df.groupBy("cluster_id", "workplace_code")
        .agg(F.count_distinct("floor").alias("floors"))
        .groupBy("cluster_id")
        .agg(
            sum_or_zero("floors").alias("cluster_floors"),
            F.count("*").alias("cluster_workplaces"),
        )
    )
    return lookup(
        teams_df, team_counts_df.join(location_counts_df, "cluster_id"), ["cluster_id"]
    ).select(
        "dept_l4", "cluster_id", "cluster_teams", "cluster_floors", "cluster_workplaces"
    )
