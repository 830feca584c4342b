"""Entry points that replay a stored feed through its stream and return the final state.

Rerunning a job with the same ``target`` resumes where it stopped. To consume a live inbox instead,
pass the same stream to :func:`bursar.streaming.feeds.start_stream`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bursar.operators.intake import loading
from bursar.operators.posting import awards, edits, payments
from bursar.policy import BUSINESS_DATE
from bursar.schema import AWARD_REQUESTS, DUE_UPDATES, LOAD_LINES, PAYMENT_REQUESTS
from bursar.sources.store import open_store
from bursar.sources.tables import open_for_update, open_ledger, read_feed
from bursar.streaming import daily_totals, posting, sessions
from bursar.streaming.feeds import REPLAY_BATCHES, replay


def payment_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
    corrected: bool = False,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Post payment requests as they arrive; return each request's outcome and the resulting due."""
    requests = read_feed(spark, feeds or source, PAYMENT_REQUESTS)
    stream = posting.payment_stream(today, corrected)
    ledger = replay(open_for_update(spark, source, target), stream, requests, batches)
    return ledger[payments.JOURNAL].drop("student_id", "message")


def award_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
    corrected: bool = False,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Award scholarships as requests arrive; return each scheme's totals."""
    requests = read_feed(spark, feeds or source, AWARD_REQUESTS)
    stream = posting.award_stream(today, corrected)
    ledger = replay(open_for_update(spark, source, target), stream, requests, batches)
    return awards.summarize_schemes(ledger, ledger[awards.JOURNAL])


def overdue_alert_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Merge clerks' edits as they arrive; return an alert for each due that became Overdue as a result."""
    updates = read_feed(spark, feeds or source, DUE_UPDATES)
    stream = posting.edit_stream(today)
    ledger = replay(open_for_update(spark, source, target), stream, updates, batches)
    return ledger[edits.ALERTS_TABLE]


def load_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Load raw lines as they arrive; return a summary of lines and new ids by table and outcome."""
    lines = read_feed(spark, feeds or source, LOAD_LINES)
    stream = posting.load_stream(today)
    ledger = replay(open_for_update(spark, source, target), stream, lines, batches)
    return loading.summarize_outcomes(ledger[loading.JOURNAL])


def collections_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Aggregate payments as they arrive; return the totals by day, department and method."""
    ledger = open_ledger(spark, source)
    stream = daily_totals.totals_stream(ledger["students"])
    snapshot = replay(open_store(spark, target), stream, ledger["payments"], batches)
    return snapshot[daily_totals.TOTALS_TABLE]


def payment_session_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    gap_minutes: int = sessions.GAP_MINUTES,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Sessionize payment attempts as they arrive to reveal bursts of retries."""
    requests = read_feed(spark, source, PAYMENT_REQUESTS)
    stream = sessions.session_stream(gap_minutes)
    snapshot = replay(open_store(spark, target), stream, requests, batches)
    return snapshot[sessions.SESSIONS_TABLE]
