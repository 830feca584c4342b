"""Forecast monthly collections from bills, which are known in advance.

Each bill is distributed over the months around its due month, using lag shares fitted to historical data.
This gives each month an exposure, which captures the growth of each program. The collection rate per
unit of exposure is also learned from history, as the mean of two estimates:

- The program's own rate for that calendar month, which captures its seasonality but is noisy.
- The pooled rate of all programs for that calendar month, scaled by the program's level over all months.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
    when,
)

from bursar.functions.dates import format_month, month_index
from bursar.functions.money import sum_or_zero
from bursar.ledger import Ledger
from bursar.plans.frames import union_all
from bursar.plans.workspace import materialize

# Offsets from the due month, in months, at which a bill may be paid.
_LAGS = range(-4, 7)
_FIT_ITERATIONS = 500


def collections_forecast(ledger: Ledger, first_month: date, months: int) -> DataFrame:
    """Return ``forecast``, ``actual`` and ``baseline`` per program and month, starting at ``first_month``.

    The model is not trained on payments from the forecast period. The baseline is the same month of the
    previous year, and is the fallback forecast when there is no training data.
    """
    start = month_index(lit(first_month))
    end = start + (months - 1)
    is_training = (col("month") < start) & (col("exposure") > 0)

    def training_ratio(expected_column: str, *partition_columns: str) -> Column:
        def training_sum(column: str) -> Column:
            decimal_value = when(is_training, col(column).cast("decimal(28,6)"))
            return (
                F.sum(decimal_value)
                .over(Window.partitionBy(*partition_columns))
                .cast("double")
            )

        return try_divide(training_sum("actual"), training_sum(expected_column))

    program_estimate = col("exposure") * training_ratio("exposure", "program", "season")
    pooled_estimate = col("seasonal") * coalesce(
        training_ratio("seasonal", "program"), lit(1.0)
    )
    estimate_sql = "coalesce((own + shared) / 2, shared, baseline)"
    totals = materialize(_monthly_totals(ledger))
    return materialize(
        _aggregate_monthly_metrics(
            ledger, totals, fit_lag_shares(totals, first_month), sequence(start, end)
        )
        .withColumn("season", expr("pmod(month, 12)"))
        .withColumn("seasonal", col("exposure") * training_ratio("exposure", "season"))
        .withColumns({"own": program_estimate, "shared": pooled_estimate})
        .filter(col("month").between(start, end))
        .select(
            "program",
            format_month("month").alias("forecast_month"),
            "actual",
            "baseline",
            expr(f"round(greatest({estimate_sql}, 0), 2) AS forecast"),
        )
    )


def sum_absolute_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the ``model`` and the ``baseline``."""
    return forecast.selectExpr(
        "sum(abs(forecast - actual)) AS model",
        "double(sum(abs(baseline - actual))) AS baseline",
    )


def fit_lag_shares(totals: DataFrame, first_month: date) -> dict[int, float]:
    """Fit the share of a bill paid at each lag, using non-negative least squares on earlier months.

    ``totals`` has columns ``program, month, billed, paid``. With one row per program and month, it is safe to collect.
    """
    rows = totals.withColumn(
        "is_past", col("month") < month_index(lit(first_month))
    ).collect()
    billed = {(row.program, row.month): float(row.billed or 0) for row in rows}
    training_rows = sorted((row for row in rows if row.is_past), key=str)
    lagged_bills = np.array(
        [
            [billed.get((row.program, row.month - lag), 0) for row in training_rows]
            for lag in _LAGS
        ]
    )
    gram = lagged_bills @ lagged_bills.T
    rhs = lagged_bills @ [float(row.paid or 0) for row in training_rows]
    shares = np.zeros(len(_LAGS))
    for _ in range(_FIT_ITERATIONS):
        for i in np.flatnonzero(gram.diagonal()):
            shares[i] = max(0, shares[i] + (rhs[i] - gram[i] @ shares) / gram[i, i])
    return dict(zip(_LAGS, (shares / (shares.sum() or 1)).tolist()))


def _monthly_totals(ledger: Ledger) -> DataFrame:
    entries = union_all(
        [
            ledger["dues"].selectExpr(
                "student_id", "due_date AS day", "total_fee AS billed"
            ),
            ledger["payments"].selectExpr(
                "student_id", "payment_date AS day", "amount_paid AS paid"
            ),
        ]
    )
    sums = [F.sum("billed").alias("billed"), F.sum("paid").alias("paid")]
    return (
        entries.groupBy("student_id", month_index("day").alias("month"))
        .agg(*sums)
        .join(ledger["students"], "student_id")
        .groupBy("program", "month")
        .agg(*sums)
    )


def _aggregate_monthly_metrics(
    ledger: Ledger,
    totals: DataFrame,
    lag_shares: dict[int, float],
    forecast_months: Column,
) -> DataFrame:
    """Return ``actual``, ``baseline`` and ``exposure`` per program, for months with data or in ``forecast_months``."""
    # Each month contributes to the exposure of nearby months, and to the baseline 12 months later.
    map_entries_sql = ", ".join(
        f"{lag}, {share:.4f}" for lag, share in {**lag_shares, 12: 0}.items()
    )
    lagged_totals = totals.selectExpr(
        "*", f"explode(map({map_entries_sql})) AS (lag, share)"
    ).withColumn("month", expr("month + lag"))
    month_spine = (
        ledger["students"]
        .select("program")
        .distinct()
        .withColumn("month", explode(forecast_months))
    )
    return (
        union_all([lagged_totals, month_spine])
        .groupBy("program", "month")
        .agg(
            sum_or_zero(expr("IF(lag = 0, paid, NULL)")).alias("actual"),
            sum_or_zero(expr("IF(lag = 12, paid, NULL)")).alias("baseline"),
            sum_or_zero(expr("billed * share")).alias("exposure"),
        )
    )
