"""Convert tap timestamps from UTC to the local time of the tapped floor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskledger.functions.dates import epoch_micros, from_epoch_micros
from deskledger.sources.schemas import FLOOR_KEY

# Limits the size of the generated code. Additional zones use a slower path with the same results.
_NAMED_ZONES = 24


def get_validated_zones(floors: DataFrame) -> list[str]:
    """Return the floors' time zones, most common first. Raise if any is unknown, even if unused."""
    is_valid_expr = "try_make_timestamp(2000, 1, 1, 0, 0, 0, timezone) is not null"
    zone_counts = floors.dropna(subset="timezone").groupBy("timezone").count()
    zones = sorted(
        zone_counts.selectExpr("-count", "timezone", is_valid_expr).collect()
    )
    if unknown := sorted(zone for _, zone, is_valid in zones if not is_valid):
        raise ValueError(f"the floor register names unknown time zones: {unknown}")
    return [zone for _, zone, _ in zones]


def _local_micros(common_zones: list[str]) -> Column:
    """Convert ``instant`` to local time, in microseconds since the epoch.

    A per-row time zone lookup costs more than all other processing of a tap combined. Spark
    resolves a literal zone only once, so each common zone gets its own ``when`` branch.
    """
    local_ts = F.when(
        F.col("zone_number") == 0, F.from_utc_timestamp("instant", F.col("timezone"))
    )
    for zone_number, zone in enumerate(common_zones, 1):
        in_zone = F.expr(f"zone_number = {zone_number}")
        local_ts = local_ts.when(in_zone, F.from_utc_timestamp("instant", zone))
    return F.unix_micros(local_ts)


def localize(taps: DataFrame, floors: DataFrame) -> DataFrame:
    """Add ``tap_ts_local`` and the tapped floor's city, region and country.

    ``local_date`` is recomputed in the site's time zone, and the feed's original value is kept as
    ``filed_date``. Taps on floors missing from the register are dropped.
    """
    zones = get_validated_zones(floors)[:_NAMED_ZONES]
    zone_number = F.array_position(
        F.lit(zones).cast("array<string>"), F.col("timezone")
    )
    site_cols = [
        "timezone",
        zone_number.alias("zone_number"),
        "city",
        "region",
        "country",
    ]
    # The generator blocks predicate pushdown on this column. Each pushed filter would duplicate all
    # the branches, and the JVM does not JIT-compile methods larger than 8,000 bytes.
    local_time = F.explode_outer(F.array(from_epoch_micros(_local_micros(zones))))
    return (
        taps.join(floors.select(*FLOOR_KEY, *site_cols), FLOOR_KEY)
        .withColumn("instant", F.timestamp_micros(epoch_micros("tap_ts_utc")))
        .select(
            "*",
            F.col("local_date").alias("filed_date"),
            local_time.alias("tap_ts_local"),
        )
        .withColumn("local_date", F.expr("cast(tap_ts_local as date)"))
        .drop("timezone", "zone_number", "instant")
    )


def taps_on_unknown_floors(taps: DataFrame, floors: DataFrame) -> DataFrame:
    """Return the taps with no matching floor, which :func:`localize` drops."""
    return taps.join(floors, FLOOR_KEY, "left_anti")
