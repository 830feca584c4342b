"""Column expressions for business dates and calendar months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, lit, month, to_timestamp_ntz, year


def midnight_timestamp(today: date) -> Column:
    """Return midnight on ``today`` for timestamping changed rows, regardless of session time zone."""
    return to_timestamp_ntz(lit(today.isoformat()))


def days_since(date_col: Column | str, today: date) -> Column:
    """Return the number of days from ``date_col`` to ``today``, negative for future dates."""
    return datediff(lit(today), date_col)


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, which is cheaper to group and increment than a string."""
    return year(date_col) * 12 + month(date_col) - 1


def format_month(index_col: str) -> Column:
    """Format a column of :func:`month_index` values as ``yyyy-MM``."""
    return expr(
        f"format_string('%04d-%02d', {index_col} div 12, pmod({index_col}, 12) + 1)"
    )
