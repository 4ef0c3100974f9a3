"""Ratios, rounding and sums that are deterministic regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimal places using half-even (banker's) rounding."""
    return F.rint(_to_column(value) * 10.0**digits) / 10.0**digits


def ratio(
    numerator: Column | str, denominator: Column | str, digits: int | None = None
) -> Column:
    """Divide, returning null for a zero denominator and rounding half-even if ``digits`` is set.

    Scaling before dividing avoids floating-point error on exact ties such as 17 / 800 = 0.02125.
    """
    if digits is None:
        return F.try_divide(numerator, denominator)
    return (
        F.rint(F.try_divide(_to_column(numerator) * 10.0**digits, denominator))
        / 10.0**digits
    )


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce_zero(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    """Sum two-decimal amounts, accumulating in whole cents to avoid floating-point error."""
    return sum_or_zero(F.rint(_to_column(amount) * 100.0)) / 100.0


def quantile_of_sorted(
    values: Column, numerator: Column, denominator: Column
) -> Column:
    """Return the linearly interpolated ``numerator / denominator`` quantile of sorted integers.

    Uses integer arithmetic until the final division, so floating-point error cannot push an
    integer result slightly higher and cause it to be rounded up to an extra desk.
    """
    position = numerator * (F.size(values) - 1)
    remainder = position % denominator
    index = F.call_function("div", position, denominator).cast("int")
    lower = F.get(values, index)
    delta = F.coalesce(F.get(values, index + 1), lower) - lower
    return (lower * denominator + delta * remainder) / denominator
