"""Feed outage detection: site-days where late-arriving taps made the initial report unreliable."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskledger.sources.schemas import EMPLOYEE_DAY_KEY

_SITE_DAY_KEYS = ["workplace_code", "local_date"]


def _exceeds_share(count: Column, threshold: float, total: Column) -> Column:
    """Test ``count / total > threshold`` in integer arithmetic, so 1/200 does not exceed 0.005."""
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    return count * denominator > total * numerator


def feed_outages(
    local_taps: DataFrame,
    roster: DataFrame,
    deadline_hours: float = 50,
    max_overdue_share: float = 0.5,
    max_missing_share: float = 0.005,
) -> DataFrame:
    """Return the workplaces and local dates with more than ``max_overdue_share`` of taps overdue.

    A tap is overdue if midnight UTC on its ``filed_date`` is more than ``deadline_hours`` after
    its timestamp. ``complete_on`` is the first ``filed_date`` after which at most
    ``max_missing_share`` of the taps were still outstanding. ``hidden_employees`` counts employees
    who tapped at the site but initially appeared absent, because all their taps for that date,
    across all sites, were overdue.
    """
    deadline = F.make_dt_interval(secs=F.lit(round(deadline_hours * 3600)))
    taps = local_taps.withColumn(
        "is_overdue",
        F.col("filed_date").cast("timestamp_ntz") > F.col("tap_ts_utc") + deadline,
    )
    tap_counts = taps.groupBy(*_SITE_DAY_KEYS, "filed_date").agg(
        F.count("*").alias("filed"), F.count_if("is_overdue").alias("overdue")
    )
    site_day_window = Window.partitionBy(_SITE_DAY_KEYS)
    total = F.sum("filed").over(site_day_window)
    outstanding = total - F.sum("filed").over(site_day_window.orderBy("filed_date"))
    outages = (
        tap_counts.withColumn(
            "is_complete", ~_exceeds_share(outstanding, max_missing_share, total)
        )
        .groupBy(_SITE_DAY_KEYS)
        .agg(
            F.sum("filed").alias("taps"),
            F.sum("overdue").alias("overdue_taps"),
            F.expr("min(if(is_complete, filed_date, null)) as complete_on"),
        )
        .filter(_exceeds_share(F.col("overdue_taps"), max_overdue_share, F.col("taps")))
    )
    hidden_employee_counts = (
        taps.groupBy("emp_id", *_SITE_DAY_KEYS)
        .agg(F.bool_and("is_overdue").alias("is_overdue"))
        .join(roster, "emp_id", "left_semi")
        .withColumn(
            "is_hidden",
            F.bool_and("is_overdue").over(Window.partitionBy(EMPLOYEE_DAY_KEY)),
        )
        .groupBy(_SITE_DAY_KEYS)
        .agg(F.count_if("is_hidden").alias("hidden_employees"))
    )
    return outages.join(hidden_employee_counts, _SITE_DAY_KEYS, "left").fillna(
        0, ["hidden_employees"]
    )
