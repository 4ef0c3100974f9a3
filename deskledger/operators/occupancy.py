"""Workplace and floor occupancy metrics derived from badge taps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskledger.functions.dates import (
    epoch_micros,
    from_epoch_micros,
    hour_start,
    iso_year_week,
    week_start,
)
from deskledger.sources.schemas import FLOOR_KEY

# A theta sketch with 2^13 entries has a standard error near 1% and is exact below that cardinality.
SKETCH_BITS = 13
QUANTILE_ACCURACY = 1000
# Each time bucket spans 2^32 microseconds, or about 72 minutes.
_TIME_CHUNK_BITS = 32


def deliveries_per_site(taps_df: DataFrame) -> DataFrame:
    """Return tap count, distinct badges and time range per ``dt`` partition and workplace."""
    return taps_df.groupBy("dt", "workplace_code").agg(
        F.count("*").alias("taps"),
        F.count_distinct("emp_id").alias("badges"),
        F.min("tap_ts_utc").alias("first_tap_utc"),
        F.max("tap_ts_utc").alias("last_tap_utc"),
    )


def hourly_floor_traffic(local_taps_df: DataFrame) -> DataFrame:
    """Count taps, entries and exits per floor and local hour, for batch or streaming input."""
    return local_taps_df.groupBy(
        *FLOOR_KEY, hour_start("tap_ts_local").alias("hour_start")
    ).agg(
        F.expr("count(*) as taps"),
        F.expr("count_if(direction = 'in') as entries"),
        F.expr("count_if(direction = 'out') as exits"),
    )


def floor_peak_occupancy(
    visits_df: DataFrame, floors_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return peak concurrent occupancy and its timestamp per floor and business day.

    To limit skew, the running sum of arrivals and departures is computed within time buckets of
    about an hour, then offset by the net change of all earlier buckets. This spreads a busy
    floor-day across tasks. If ``num_partitions`` is omitted, Spark chooses the partition count.
    """
    floor_day_keys = [*FLOOR_KEY, "local_date"]
    bucket_keys = [*floor_day_keys, "spell"]
    # Encode each event as 2 * timestamp, plus 1 for departures. Arrivals sort first on ties, so
    # a person still counts as present at their departure timestamp.
    encoded_events = F.array(
        2 * epoch_micros("first_tap_ts"), 2 * epoch_micros("last_tap_ts") + 1
    )
    floor_cols = F.col("tap_workplace").alias("workplace_code"), F.col(
        "tap_floor"
    ).alias("floor")
    events_df = visits_df.select(
        *floor_cols, "local_date", F.explode(encoded_events).alias("move")
    )
    events_df = events_df.withColumn(
        "spell", F.shiftright("move", _TIME_CHUNK_BITS + 1)
    )
    events_df = (
        events_df.repartition(num_partitions, *bucket_keys)
        if num_partitions
        else events_df.repartition(*bucket_keys)
    )
    # The leading hash does not affect grouping. It lets the sorts compare longs instead of strings.
    bucket_window = Window.partitionBy(F.xxhash64(*bucket_keys), *bucket_keys).orderBy(
        "move"
    )
    bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    day_window = Window.partitionBy(
        F.xxhash64(*floor_day_keys), *floor_day_keys
    ).orderBy("spell")
    peak_sort_key = f"shiftleft(-present, {_TIME_CHUNK_BITS})"
    buckets_df = (
        events_df.selectExpr(
            "*", "1 - 2 * (move & 1) as step", "shiftright(move, 1) as instant"
        )
        .withColumn("present", F.sum("step").over(bucket_window))
        .groupBy(bucket_keys)
        .agg(
            F.expr("count_if(step > 0) as visits"),
            F.expr("sum(step) as change"),
            F.expr("max(present) as present"),
            F.expr(f"min_by(instant, {peak_sort_key} + instant) as instant"),
        )
    )
    bucket_offset = F.sum("change").over(day_window) - F.col("change")
    return (
        (
            buckets_df.repartition(num_partitions, *floor_day_keys)
            if num_partitions
            else buckets_df
        )
        .withColumn("present", F.col("present") + bucket_offset)
        .groupBy(floor_day_keys)
        .agg(
            F.expr("sum(visits) as visits"),
            F.expr("max(present) as peak_present"),
            from_epoch_micros(
                F.expr(f"min_by(instant, {peak_sort_key} + spell)")
            ).alias("peak_ts"),
        )
        .join(floors_df.select(*FLOOR_KEY, "delivered_workstations"), FLOOR_KEY)
        .selectExpr("*", "peak_present > delivered_workstations as is_over_capacity")
    )


def approx_distinct_badges(local_taps_df: DataFrame) -> DataFrame:
    """Estimate distinct badges per workplace, city and region, by ISO week and overall.

    Builds one theta sketch per workplace and week, then unions the sketches for all six
    scope/period combinations. A merged sketch depends only on the set of badges, so duplicates
    and row order do not affect the estimates.
    """
    sketches_df = (
        local_taps_df.filter("emp_id is not null")
        .groupBy(
            "workplace_code", "city", "region", week_start("local_date").alias("monday")
        )
        .agg(
            F.count("*").alias("taps"),
            F.theta_sketch_agg(F.xxhash64("emp_id"), SKETCH_BITS).alias("sketch"),
        )
    )
    stack_expr = (
        "stack(3, 'workplace_code', workplace_code, 'city', city, 'region', region)"
    )
    return (
        sketches_df.withColumn(
            "period", F.explode(F.array(iso_year_week("monday"), F.lit("all")))
        )
        .selectExpr(
            f"{stack_expr} as (scope_column, scope_value)", "period", "taps", "sketch"
        )
        .groupBy("scope_column", "scope_value", "period")
        .agg(
            F.sum("taps").alias("taps"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                "badges"
            ),
        )
    )


def approx_dwell_quantiles(
    visits_df: DataFrame, floors_df: DataFrame, short_visit_hours: float
) -> DataFrame:
    """Return approximate dwell-time percentiles and short-visit counts per city and weekday."""
    cities_df = floors_df.selectExpr(
        "workplace_code as tap_workplace", "floor as tap_floor", "city"
    )
    quantiles = F.percentile_approx("hours_present", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        visits_df.join(cities_df, ["tap_workplace", "tap_floor"])
        .groupBy("city", F.weekday("local_date").alias("weekday_mon0"))
        .agg(
            F.count("*").alias("visits"),
            F.count_if(F.col("hours_present") < short_visit_hours).alias(
                "short_visits"
            ),
            quantiles[0].alias("p10_hours"),
            quantiles[1].alias("p50_hours"),
            quantiles[2].alias("p90_hours"),
        )
    )
