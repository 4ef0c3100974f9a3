"""Datasets derived from the badge tap feed."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from deskledger.operators import presence
from deskledger.operators.local_time import localize
from deskledger.period import Period
from deskledger.sources.readers import Sources


class TapHistory:
    """Local times, business dates and visits derived from a table of raw taps.

    Pass ``arrivals=False`` to skip the cost of computing each visit's arrival location.
    """

    def __init__(
        self, taps: DataFrame, floors: DataFrame, arrivals: bool = True
    ) -> None:
        self.taps = taps
        self.floors = floors
        self._arrivals = arrivals

    @classmethod
    def of(cls, sources: Sources, arrivals: bool = True) -> TapHistory:
        return cls(sources["badge_taps"], sources["estate_floor"], arrivals)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, arrivals: bool = True
    ) -> TapHistory:
        return cls.of(Sources.open(spark, data_dir), arrivals)

    @cached_property
    def local_taps(self) -> DataFrame:
        return localize(self.taps, self.floors)

    @cached_property
    def _narrow_taps(self) -> DataFrame:
        return self.local_taps.select(*presence.TAP_COLUMNS, "filed_date")

    @cached_property
    def badge_days(self) -> presence.BadgeDays:
        floors = self.floors if self._arrivals else None
        return presence.summarise_badge_days(self._narrow_taps, floors)

    @property
    def period(self) -> Period:
        """The site-local date range from the first tap to the last."""
        return self.badge_days.period

    @cached_property
    def dated_taps(self) -> DataFrame:
        return presence.assign_business_dates(self._narrow_taps, self.badge_days)

    @cached_property
    def visits(self) -> DataFrame:
        return presence.daily_presence(self._narrow_taps, self.badge_days)
