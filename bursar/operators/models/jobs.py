"""Job entry points for the models. Evaluation metrics are logged where available."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bursar.operators.models import anomalies, forecast, late_risk, segments
from bursar.sources.tables import open_ledger

log = logging.getLogger(__name__)


def late_payment_risk(
    spark: SparkSession,
    source: str,
    first_day: date = date(2024, 9, 1),
    last_day: date = date(2025, 3, 31),
    most_weight_per_student: int = late_risk.MAX_WEIGHT_PER_STUDENT,
) -> DataFrame:
    """Predict the late-payment probability of each due in a period, based on the preceding history."""
    ledger = open_ledger(spark, source)
    scored = late_risk.late_payment_risk(
        ledger, first_day, last_day, most_weight_per_student
    )
    log.info(
        "mean squared error: %s",
        late_risk.compute_mean_squared_errors(scored).first().asDict(),
    )
    return scored


def collections_forecast(
    spark: SparkSession,
    source: str,
    first_month: date = date(2024, 10, 1),
    months: int = 6,
) -> DataFrame:
    """Forecast each program's monthly collections and return them alongside the actuals."""
    predictions = forecast.collections_forecast(
        open_ledger(spark, source), first_month, months
    )
    log.info(
        "summed absolute error: %s",
        forecast.sum_absolute_errors(predictions).first().asDict(),
    )
    return predictions


def payer_segments(
    spark: SparkSession,
    source: str,
    count: int = 4,
    grid_steps: int = segments.GRID_STEPS,
) -> DataFrame:
    """Segment students by payment behaviour, so that outreach can be tailored to each segment."""
    segmented = segments.payer_segments(open_ledger(spark, source), count, grid_steps)
    for segment in segments.summarize_segments(segmented).collect():
        log.info("%s", segment.asDict())
    return segmented


def payment_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank all payments for audit review by anomaly score, with the main reason for each."""
    return anomalies.payment_anomaly_scores(open_ledger(spark, source))
