"""The reporting period of a run, and related date helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_distinct_dates(df: DataFrame, column: str) -> set[date]:
    """Collect the distinct dates in a date or timestamp column."""
    return set(df.agg(F.collect_set(F.col(column).cast("date"))).first()[0])


def dates_around(dates: Iterable[date], margin: timedelta) -> set[date]:
    """Expand ``dates`` in both directions by ``margin``, rounded up to whole days."""
    margin_days = math.ceil(margin / timedelta(days=1))
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(-margin_days, margin_days + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. Both are ``None`` in an empty period."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if (self.first is None) != (self.last is None) or (
            self.first and self.last < self.first
        ):
            raise ValueError(f"{self.first} to {self.last} is not a range of dates")

    @classmethod
    def spanning(cls, df: DataFrame, column: str) -> Period:
        """Create a period from the minimum and maximum of a date or timestamp column."""
        return cls(
            *df.agg(F.min(column).cast("date"), F.max(column).cast("date")).first()
        )

    @classmethod
    def from_json(cls, bounds: list[str]) -> Period:
        return cls(*map(date.fromisoformat, bounds))

    def to_json(self) -> list[str]:
        return [self.first.isoformat(), self.last.isoformat()] if self else []

    def __len__(self) -> int:
        return 0 if self.first is None else (self.last - self.first).days + 1

    def dates(self) -> list[date]:
        return [self.first + timedelta(offset) for offset in range(len(self))]

    def mondays(self) -> list[date]:
        """Return the Monday of each ISO week that overlaps the period."""
        return sorted({day - timedelta(day.weekday()) for day in self.dates()})

    def tail(self, days: int) -> Period:
        """Return the last ``days`` days, or the whole period if it is shorter."""
        return (
            self
            if len(self) <= days
            else Period(self.last - timedelta(days - 1), self.last)
        )

    def including(self, other: Period) -> Period:
        """Return the shortest period that covers both this period and ``other``."""
        bounds = [
            day for day in (self.first, self.last, other.first, other.last) if day
        ]
        return Period(min(bounds, default=None), max(bounds, default=None))

    def bounds(self) -> tuple[Column, Column]:
        """Return both bounds as date literals. An empty period gives nulls, so no date matches."""
        return F.lit(self.first).cast("date"), F.lit(self.last).cast("date")

    def covers(self, column: str) -> Column:
        return F.col(column).between(*self.bounds())

    def week_number(self, column: str) -> Column:
        """Return the 1-based index of a date's ISO week within the period."""
        weekday_offset = self.first.weekday() if self else 0
        return (
            F.floor((F.datediff(column, self.bounds()[0]) + weekday_offset) / 7) + 1
        ).cast("int")
