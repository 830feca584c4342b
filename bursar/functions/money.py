"""Exact decimal arithmetic and currency formatting."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    expr,
    format_number,
    lit,
    nullifzero,
)

from bursar.schema import MONEY_TOTAL


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0. The literal is a tinyint to avoid widening the result type."""
    return coalesce(value, expr("0Y"))


def ratio(
    dividend: Column | str, divisor: Column | str, precision: int, scale: int
) -> Column:
    """Return the quotient as ``decimal(precision, scale)``, or null if the divisor is 0.

    Ties round away from zero. Decimal division already rounds, so casting its result can cause
    double-rounding errors on large totals. Integer division with one guard digit truncates
    instead, so the result is rounded only once.
    """
    guard_scale = scale + 1
    scaled_dividend = _to_column(dividend) * Decimal(10**guard_scale)
    truncated = call_function("div", scaled_dividend, nullifzero(divisor))
    return (truncated * Decimal(1).scaleb(-guard_scale)).cast(
        f"decimal({precision},{scale})"
    )


def percent(
    part: Column | str, whole: Column | str, precision: int, scale: int
) -> Column:
    """Return ``part`` as a percentage of ``whole``, with the same rounding as :func:`ratio`."""
    return ratio(_to_column(part) * 100, whole, precision, scale)


def format_rupees(amount: Column | str, prefix: str) -> Column:
    """Format an amount as whole rupees with half-even rounding and comma thousands separators."""
    return concat(lit(prefix), format_number(amount, 0))
