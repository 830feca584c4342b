"""Column expressions that map conditions and thresholds to labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    lit,
    when,
)


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> Column:
    """Return the first label whose SQL condition is true, or ``otherwise`` if none is."""
    labels = (when(expr(condition), label) for label, condition in conditions.items())
    return coalesce(*labels, lit(otherwise))


def explode_matching_labels(conditions: Mapping[str, str]) -> Column:
    """Explode into one row per label whose SQL condition is true."""
    labels = (when(expr(condition), label) for label, condition in conditions.items())
    return explode(array_compact(array(*labels)))


def bucketize(
    column: str,
    thresholds: Sequence[tuple[Decimal | int, str]],
    otherwise: str | None = None,
) -> Column:
    """Return the label of the highest threshold met, or ``otherwise`` for null or lower values."""
    descending = sorted(thresholds, reverse=True)
    return first_matching_label(
        {label: f"{column} >= {bound}" for bound, label in descending}, otherwise
    )


def enum_sort_key(column: str, choices: Sequence[str]) -> Column:
    """Return a sort key that orders an enum column by declaration order."""
    return array_position(lit(list(choices)), col(column))
