"""Assign business dates to localised taps and sessionise them into visits.

A tap takes the date of the badge's latest entry, so a night shift counts as one visit. A per-badge
window over raw taps would send a hot key, such as a shared visitor pass, to a single task. To avoid
this skew, taps are pre-aggregated to one row per badge and calendar day, which combines map-side,
and the window runs over those rows only. Raw taps are joined back only for the few badge-days that
start with an exit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskledger.functions.dates import epoch_micros, hours_between
from deskledger.functions.numbers import sum_or_zero
from deskledger.operators.joins import estimate_row_bytes, sparse_lookup
from deskledger.operators.places import PLACE_BITS, FloorIndex
from deskledger.period import Period
from deskledger.runtime import materialize, task_count
from deskledger.sources.schemas import EMPLOYEE_DAY_KEY

# Any other direction, including null, is treated as an exit.
IS_ENTRY = "direction <=> 'in'"
FIRST_ENTRY = f"min(if({IS_ENTRY}, tap_ts_local, null)) as first_entry_ts"
OPENS_WITH_EXIT = "not first_tap_ts <=> first_entry_ts"

TAP_COLUMNS = [
    "emp_id",
    "workplace_code",
    "floor",
    "direction",
    "tap_ts_utc",
    "tap_ts_local",
    "local_date",
]
VISIT_SCHEMA = (
    "emp_id string, local_date date, first_tap_ts timestamp_ntz, last_tap_ts timestamp_ntz, "
    "tap_count bigint, tap_workplace string, tap_floor bigint, hours_present double"
)

_MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class BadgeDays:
    """Taps aggregated to one row per badge and local calendar day.

    Attributes:
        rows: the checkpointed badge-day rows.
        period: the local date range of all taps, including those with a null badge.
        carried_bytes: the estimated size of the keys of badge-days that start with an exit.
        places: the floor index, or ``None`` if the rows do not include the arrival floor.
        count: the number of rows.
    """

    rows: DataFrame
    period: Period
    carried_bytes: int
    places: FloorIndex | None
    count: int


def _aggregate_taps(
    taps_df: DataFrame,
    keys: list[str],
    floor_index: FloorIndex | None,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate taps by ``keys``, using only fixed-width buffers to avoid sort-based aggregation."""
    agg_exprs = [
        *extra_aggs,
        F.expr("min(tap_ts_local) as first_tap_ts"),
        F.expr("max(tap_ts_local) as last_tap_ts"),
        F.expr("count(*) as tap_count"),
    ]
    if floor_index:
        # Use the day's first entry, falling back to its first exit. Break ties by lowest floor key.
        time_of_day = F.pmod(epoch_micros("tap_ts_local"), F.lit(_MICROS_PER_DAY))
        sort_key = time_of_day + F.expr(f"if({IS_ENTRY}, 0, {_MICROS_PER_DAY})")
        packed_arrival = F.min(F.shiftleft(sort_key, PLACE_BITS) + F.col("place"))
        agg_exprs.append((packed_arrival % (1 << PLACE_BITS)).alias("place"))
        taps_df = floor_index.numbered(taps_df)
    return taps_df.groupBy(keys).agg(*agg_exprs)


def badge_day_rows(
    local_taps_df: DataFrame, floor_index: FloorIndex | None = None
) -> DataFrame:
    return _aggregate_taps(
        local_taps_df, EMPLOYEE_DAY_KEY, floor_index, F.expr(FIRST_ENTRY)
    )


def summarise_badge_days(
    local_taps_df: DataFrame, floors_df: DataFrame | None = None
) -> BadgeDays:
    """Aggregate taps per badge and calendar day.

    To include arrival floors, pass ``floors_df``, which must cover every floor in the taps.
    """
    floor_index = None if floors_df is None else FloorIndex.of(floors_df)
    badge_days_df = materialize(badge_day_rows(local_taps_df, floor_index))
    carried_row_bytes = F.when(
        F.expr(OPENS_WITH_EXIT), estimate_row_bytes(*EMPLOYEE_DAY_KEY, "first_tap_ts")
    )
    agg_exprs = (
        F.min("local_date"),
        F.max("local_date"),
        sum_or_zero(carried_row_bytes),
        F.count("emp_id"),
    )
    start_date, end_date, carried_bytes, row_count = badge_days_df.agg(
        *agg_exprs
    ).first()
    return BadgeDays(
        badge_days_df.filter("emp_id is not null"),
        Period(start_date, end_date),
        carried_bytes,
        floor_index,
        row_count,
    )


def assign_business_dates(local_taps_df: DataFrame, badge_days: BadgeDays) -> DataFrame:
    """Add ``business_date``, the date of the badge's latest entry, and drop taps with no badge."""
    prior_days_window = (
        Window.partitionBy("emp_id")
        .orderBy("local_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    entry_date = F.expr("if(first_entry_ts is not null, local_date, null)")
    carryover_df = (
        badge_days.rows.withColumn(
            "carried_to", F.max(entry_date).over(prior_days_window)
        )
        .filter(OPENS_WITH_EXIT)
        .select(*EMPLOYEE_DAY_KEY, "first_entry_ts", "carried_to")
    )
    business_date = F.when(
        F.expr("tap_ts_local >= first_entry_ts"), F.col("local_date")
    )
    badged_taps_df = local_taps_df.filter("emp_id is not null")
    return (
        sparse_lookup(
            badged_taps_df,
            carryover_df,
            EMPLOYEE_DAY_KEY,
            "left",
            badge_days.carried_bytes,
        )
        .withColumn(
            "business_date", F.coalesce(business_date, "carried_to", "local_date")
        )
        .drop("first_entry_ts", "carried_to")
    )


def _split_at_first_entry(local_taps_df: DataFrame, badge_days: BadgeDays) -> DataFrame:
    """Split each badge-day at its first entry, so each segment belongs to one business day."""
    split_days_df = badge_days.rows.filter("first_tap_ts < first_entry_ts")
    split_days_df = split_days_df.select(*EMPLOYEE_DAY_KEY, "first_entry_ts")
    exits_df = local_taps_df.filter(f"not {IS_ENTRY}")
    exits_df = sparse_lookup(
        exits_df, split_days_df, EMPLOYEE_DAY_KEY, "inner", badge_days.carried_bytes
    )
    leading_exits_df = _aggregate_taps(
        exits_df.filter("tap_ts_local < first_entry_ts"),
        ["emp_id", "first_entry_ts"],
        badge_days.places,
    ).selectExpr(
        "*", "cast(first_entry_ts as date) as local_date", "false as has_entry"
    )
    rest_of_day_df = badge_days.rows.withColumns(
        {
            "has_entry": F.expr("first_entry_ts is not null"),
            "first_tap_ts": F.expr("coalesce(first_entry_ts, first_tap_ts)"),
        }
    )
    segments_df = rest_of_day_df.unionByName(leading_exits_df).drop("first_entry_ts")
    return segments_df.repartition(
        task_count(badge_days.rows, badge_days.count), "emp_id"
    )


def daily_presence(local_taps_df: DataFrame, badge_days: BadgeDays) -> DataFrame:
    """Return one visit per badge and business day (``local_date``), with tap times and dwell time.

    Includes ``tap_workplace`` and ``tap_floor`` when ``badge_days`` has a floor index.
    """
    badge_window = Window.partitionBy("emp_id").orderBy("local_date", "has_entry")
    latest_entry_date = F.expr("max(if(has_entry, local_date, null))").over(
        badge_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # A day's tap count still includes its leading exits, which form the preceding segment.
    # Subtract them to avoid double counting.
    leading_exit_count = F.when(
        F.lag("local_date").over(badge_window) == F.col("local_date"),
        F.lag("tap_count").over(badge_window),
    ).otherwise(0)
    segments_df = _split_at_first_entry(local_taps_df, badge_days).withColumns(
        {
            "local_date": F.coalesce(latest_entry_date, "local_date"),
            "tap_count": F.col("tap_count") - leading_exit_count,
        }
    )
    agg_exprs = [
        "min(first_tap_ts) as first_tap_ts",
        "max(last_tap_ts) as last_tap_ts",
        "sum(tap_count) as tap_count",
    ]
    if badge_days.places:
        agg_exprs.append("min_by(place, first_tap_ts) as place")
    visits_df = segments_df.groupBy(EMPLOYEE_DAY_KEY).agg(*map(F.expr, agg_exprs))
    if badge_days.places:
        visits_df = badge_days.places.named(visits_df, "tap_workplace", "tap_floor")
    return visits_df.withColumn(
        "hours_present", hours_between("first_tap_ts", "last_tap_ts")
    )
