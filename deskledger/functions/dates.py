"""Date and timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SATURDAY = 5
MICROSECOND = timedelta(microseconds=1)

_EPOCH = "timestamp_ntz '1970-01-01'"


def week_start(day: Column | str) -> Column:
    """Return the Monday of a date's ISO week."""
    return F.date_sub(day, F.weekday(day))


def is_on_dates(column: str, dates: Iterable[date]) -> Column:
    """Return whether a date or timestamp column falls on one of ``dates``."""
    date_literals = ", ".join(f"date '{day.isoformat()}'" for day in sorted(dates))
    return F.expr(
        f"cast({column} as date) in ({date_literals})" if date_literals else "false"
    )


def iso_year_week(day: Column | str) -> Column:
    """Format the ISO week as ``2026-W01``, using the year of the week's Thursday."""
    year = F.year(F.date_add(week_start(day), 3)).cast("string")
    return F.concat(year, F.lit("-W"), F.lpad(F.weekofyear(day).cast("string"), 2, "0"))


def hour_start(timestamp: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour; ``date_trunc`` would add a time zone."""
    midnight = F.col(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def minutes_between(start: str, end: str) -> Column:
    """Return wall-clock minutes between ``timestamp_ntz`` values, each truncated to the minute."""

    def to_minutes_sql(timestamp: str) -> str:
        return f"bigint({timestamp} - timestamp_ntz '0001-01-01') div 60"

    return F.expr(f"{to_minutes_sql(end)} - {to_minutes_sql(start)}")


def hours_between(start: str, end: str) -> Column:
    """Return :func:`minutes_between` converted to hours."""
    return minutes_between(start, end) / 60


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return microseconds between NTZ timestamps; ``timestamp_diff`` would add a time zone."""
    start, end = (F.col(col) if isinstance(col, str) else col for col in (start, end))
    return F.call_function("div", end - start, F.lit(MICROSECOND))


def epoch_micros(timestamp: Column | str) -> Column:
    return micros_between(F.expr(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    return F.expr(_EPOCH) + micros * F.lit(MICROSECOND)


def time_slot(timestamp: Column | str, width: timedelta) -> Column:
    """Return the fixed-width time bucket index, counted from the epoch and negative before it."""
    micros = epoch_micros(timestamp)
    width_micros = F.lit(width // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, width_micros), width_micros)


def parse_weekdays(column: str) -> Column:
    """Parse the distinct weekdays from a string such as ``"0, 2,4,"``, ignoring invalid tokens."""
    digits = F.regexp_extract_all(column, F.lit(r"(?:\A|,) *([0-6]) *(?=,|\z)"), 1)
    return F.array_distinct(digits).cast("array<int>")
