"""Detect badges seen at two workplaces within an implausibly short time.

A shared badge can appear at many workplaces in any half hour, so a self-join of its sightings would
take quadratic time. Instead, sightings are sorted within short time bins, each overlapping the end
of the previous bin. The latest sighting at another workplace is then the one immediately before
the current run of consecutive sightings at the same workplace.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskledger.functions.dates import time_slot

CONFLICT_MINUTES = 30
SIGHTING_KEYS = ["emp_id", "workplace_code", "tap_ts_utc"]
BADGE_BIN_KEYS = ["emp_id", "bin"]
STEPS_PER_BIN = 12


@dataclass(frozen=True)
class ConflictWindow:
    """The maximum gap in ``minutes`` between conflicting sightings, and the derived time bins."""

    minutes: float = CONFLICT_MINUTES

    def __post_init__(self) -> None:
        if self.minutes < 0:
            raise ValueError(f"minutes must not be negative, not {self.minutes}")

    @property
    def window(self) -> timedelta:
        return timedelta(minutes=self.minutes)

    @property
    def step(self) -> timedelta:
        return max(2 * self.window / STEPS_PER_BIN, timedelta(seconds=1))

    @property
    def reach(self) -> timedelta:
        """How long after a sighting any sighting in the same step can still cause a conflict."""
        return self.window + self.step

    def own_bin(self) -> Column:
        return time_slot("tap_ts_utc", STEPS_PER_BIN * self.step)

    def in_bins(self, sightings: DataFrame) -> DataFrame:
        """Assign each sighting to its ``bin``, replicating it to the next if within ``reach``."""
        last_bin = time_slot(
            F.col("tap_ts_utc") + F.lit(self.reach), STEPS_PER_BIN * self.step
        )
        return sightings.withColumn(
            "bin", F.explode(F.sequence(self.own_bin(), last_bin))
        )


def sightings(local_taps: DataFrame) -> DataFrame:
    return local_taps.filter("emp_id is not null").select(SIGHTING_KEYS)


def conflicts_in_bins(binned: DataFrame, conflict_window: ConflictWindow) -> DataFrame:
    """Compute :func:`badge_conflicts` for complete bins from :meth:`ConflictWindow.in_bins`."""
    bin_window = Window.partitionBy(BADGE_BIN_KEYS)
    ordered_window = bin_window.orderBy("tap_ts_utc", F.desc("workplace_code"))
    current = F.struct("workplace_code", "tap_ts_utc")
    previous_if_moved = F.expr(
        "if(previous.workplace_code != workplace_code, previous, null)"
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same_ts_window = ordered_window.rangeBetween(
        Window.currentRow, Window.currentRow
    ).orderBy("tap_ts_utc")
    other_sighting = "if(at_once.workplace_code != workplace_code, at_once, before_run)"
    return (
        binned.withColumn("previous", F.lag(current).over(ordered_window))
        .withColumn(
            "before_run",
            F.last(previous_if_moved, ignorenulls=True).over(running_window),
        )
        .filter(
            ~current.eqNullSafe(F.col("previous"))
            & (F.col("bin") == conflict_window.own_bin())
        )
        .withColumn("at_once", F.min(current).over(same_ts_window))
        .selectExpr(
            *SIGHTING_KEYS,
            f"{other_sighting}.workplace_code as other_workplace",
            f"{other_sighting}.tap_ts_utc as other_ts_utc",
        )
        .filter(
            F.col("tap_ts_utc") <= F.col("other_ts_utc") + F.lit(conflict_window.window)
        )
    )


def badge_conflicts(
    local_taps: DataFrame, minutes: float = CONFLICT_MINUTES
) -> DataFrame:
    """Return sightings whose badge was seen at another workplace 0 to ``minutes`` earlier.

    A sighting is a distinct badge, workplace and timestamp. ``other_workplace`` and
    ``other_ts_utc`` identify the latest sighting elsewhere, breaking ties by lowest workplace code.
    """
    window = ConflictWindow(minutes)
    return conflicts_in_bins(window.in_bins(sightings(local_taps).distinct()), window)


def nearest_conflicts(pairs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``pairs`` to each sighting's nearest conflict in time, plus any ``extra_aggs``."""
    sort_key = "struct(tap_ts_utc - other_ts_utc as gap, other_workplace, other_ts_utc)"
    nearest = F.expr(f"min(if(other_workplace != workplace_code, {sort_key}, null))")
    nearest_cols = (
        nearest[name].alias(name) for name in ("other_workplace", "other_ts_utc")
    )
    return pairs.groupBy(SIGHTING_KEYS).agg(*nearest_cols, *extra_aggs)
