"""Compare each workplace's shared desk capacity with bookings and actual attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.operators.joins import lookup
from deskledger.operators.spans import IS_EFFECTIVE
from deskledger.period import Period
from deskledger.sources.schemas import EMPLOYEE_DAY_KEY

_SITE_DAY_KEYS = ["workplace_code", "local_date"]


def shared_desk_demand(
    visits: DataFrame,
    bookings: DataFrame,
    roster: DataFrame,
    workplaces: DataFrame,
    period: Period,
) -> DataFrame:
    """Count the employees who booked or needed a shared desk, per workplace and date.

    ``came`` counts bookers whose visit that day began at the booked workplace. ``walk_ins`` counts
    employees without an assigned desk whose visit began there without a booking. Bookings are
    deduplicated by employee, workplace and date.
    """
    confirmed_bookings = (
        bookings.filter(
            F.expr(IS_EFFECTIVE["desk_bookings"]) & period.covers("booking_date")
        )
        .selectExpr("emp_id", "workplace_code", "booking_date as local_date")
        .distinct()
    )
    arrivals = visits.select(*EMPLOYEE_DAY_KEY, "tap_workplace")
    outcomes = lookup(
        confirmed_bookings, arrivals.hint("merge"), EMPLOYEE_DAY_KEY, "left"
    )
    booking_counts = outcomes.groupBy(_SITE_DAY_KEYS).agg(
        F.expr("count(*) as bookers"),
        F.expr("count_if(tap_workplace = workplace_code) as came"),
        F.expr("count_if(tap_workplace != workplace_code) as went_elsewhere"),
        F.expr("count_if(tap_workplace is null) as stayed_away"),
    )
    walk_in_counts = (
        arrivals.withColumnRenamed("tap_workplace", "workplace_code")
        .join(roster.filter("is_free_sharing"), "emp_id", "left_semi")
        .join(confirmed_bookings, ["emp_id", *_SITE_DAY_KEYS], "left_anti")
        .groupBy(_SITE_DAY_KEYS)
        .agg(F.count("*").alias("walk_ins"))
    )
    dates = F.explode(F.sequence(*period.bounds())).alias("local_date")
    return (
        workplaces.select("workplace_code", dates, "free_sharing_workstations")
        .join(booking_counts, _SITE_DAY_KEYS, "left")
        .join(walk_in_counts, _SITE_DAY_KEYS, "left")
        .fillna(0)
        .selectExpr(
            "*",
            "greatest(came + walk_ins - free_sharing_workstations, 0) as desks_short",
            "bookers > free_sharing_workstations as is_overbooked",
        )
    )
