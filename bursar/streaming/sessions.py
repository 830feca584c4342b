"""Sessionization of payment attempts. Late-arriving requests can extend or merge sessions at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bursar.functions.money import sum_or_zero
from bursar.ledger import Change
from bursar.plans.frames import semi_join
from bursar.schema import PAYMENT_REQUESTS
from bursar.sources.store import Snapshot
from bursar.streaming.feeds import Stream

SESSIONS_TABLE = "payment_sessions"
JOURNAL = "payment_session_requests"

GAP_MINUTES = 30


def session_stream(gap_minutes: int = GAP_MINUTES) -> Stream:
    """Build a stream that merges each batch's new requests into the stored sessions."""

    def update_sessions(store: Snapshot, requests: DataFrame) -> Change:
        return Change(
            upsert={
                SESSIONS_TABLE: sessionize_requests(
                    store.get(SESSIONS_TABLE), requests, gap_minutes
                )
            },
            append={JOURNAL: requests.select("request_id").distinct()},
        )

    return Stream.journaled(JOURNAL, PAYMENT_REQUESTS, update_sessions)


def sessionize_requests(
    sessions: DataFrame | None, requests: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return all sessions of the students with new requests. A gap over ``gap_minutes`` starts a new session.

    Requests in the same ``gap_minutes`` time bucket always share a session, so they are pre-aggregated.
    This limits skew: the busiest account feeds the window one row per bucket instead of one per request.
    """
    epoch_minute = "unix_date(date(requested_at)) * 1440L + hour(requested_at) * 60 + minute(requested_at)"
    spans = _aggregate_spans(
        requests.filter("student_id IS NOT NULL")
        .distinct()
        .selectExpr(
            "student_id",
            f"floor(({epoch_minute}) / {gap_minutes}) AS part",
            "requested_at AS first_at",
            "requested_at AS last_at",
            "1L AS request_count",
            "amount AS requested_amount",
        )
    )
    if sessions is not None:
        spans = spans.unionByName(semi_join(sessions, requests, "student_id"))
    return _merge_spans(spans, gap_minutes)


def _merge_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each student's spans that overlap or are at most ``gap_minutes`` apart."""
    window = Window.partitionBy("student_id").orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_index = expr(f"count_if(first_at > reach + INTERVAL {gap_minutes} MINUTES)")
    return _aggregate_spans(
        spans.withColumn("reach", prev_max_end).withColumn(
            "part", session_index.over(window)
        )
    )


def _aggregate_spans(spans: DataFrame) -> DataFrame:
    return (
        spans.groupBy("student_id", "part")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("request_count").alias("request_count"),
            sum_or_zero("requested_amount").alias("requested_amount"),
        )
        .drop("part")
    )
