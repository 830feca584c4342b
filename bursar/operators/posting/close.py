"""Daily close: apply edits, payments, awards and fines in that order, then publish atomically."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bursar.functions.money import coalesce_zero, sum_or_zero
from bursar.operators.accounts import get_approved_awards
from bursar.operators.posting import awards, edits, fines, payments
from bursar.operators.rows import with_computed_columns
from bursar.plans.frames import union_all
from bursar.schema import DUES
from bursar.sources.journal import (
    get_outcomes,
    post_idempotently,
    get_unprocessed_requests,
)
from bursar.sources.store import Snapshot

log = logging.getLogger(__name__)

_CLOSED_DAYS_KEY = "closed_days"


@dataclass(frozen=True)
class DayFeeds:
    """Input feeds received since the last close."""

    due_updates: DataFrame
    payment_requests: DataFrame
    award_requests: DataFrame


def close_day(ledger: Snapshot, feeds: DayFeeds, today: date) -> Snapshot:
    """Run any remaining stages of the close for ``today`` and return the closed snapshot.

    Stages are committed to a draft that is not visible to readers and serves as the checkpoint for
    an interrupted run. Each day is closed only once: late-arriving requests are deferred to the
    next day's close, and their count is logged as a warning.
    """
    stages = (
        (edits.update_dues, edits.JOURNAL, feeds.due_updates),
        (payments.record_payments, payments.JOURNAL, feeds.payment_requests),
        (awards.award_scholarships, awards.JOURNAL, feeds.award_requests),
    )
    closed_days = ledger.notes.get(_CLOSED_DAYS_KEY, {})
    if str(today) in closed_days:
        pending_count = sum(
            get_unprocessed_requests(ledger, journal, feed).distinct().count()
            for _, journal, feed in stages
        )
        if pending_count:
            log.warning(
                "%s is closed already; %d requests wait for a later day's close",
                today,
                pending_count,
            )
        return ledger.at(closed_days[str(today)])

    draft = ledger.draft(f"close-{today}")
    for operator, journal, requests in stages:
        log.info("closing %s: %s", today, operator.__name__)
        draft = post_idempotently(
            draft, journal, requests, partial(operator, today=today)
        )
    if not draft.notes.get("fined"):
        log.info("closing %s: late fines", today)
        draft = draft.commit(
            fines.impose(fines.assess_late_fines(draft, today)), fined=True
        )
    closed_days = {**closed_days, str(today): ledger.version + 1}
    return ledger.publish(draft.tables, **{_CLOSED_DAYS_KEY: closed_days})


def summarize_close(snapshot: Snapshot, feeds: DayFeeds) -> DataFrame:
    """Return post-close due and award totals per department, with the close's payment and fine counts."""
    posted_payments = get_outcomes(
        snapshot, payments.JOURNAL, feeds.payment_requests
    ).filter("outcome = 'OK'")
    entries = union_all(
        [
            with_computed_columns(snapshot["dues"], DUES),
            posted_payments.selectExpr("student_id", "true AS is_posted"),
            snapshot[fines.FINED_DUES_TABLE].selectExpr(
                "student_id", "true AS is_fined"
            ),
            get_approved_awards(snapshot).select("student_id", "awarded_amount"),
        ]
    )
    metrics = {
        "due_count": "count(due_id)",
        "overdue_count": "count_if(status = 'Overdue')",
        "total_expected": "sum(total_fee)",
        "total_collected": "sum(amount_paid)",
        "total_outstanding": "sum(balance)",
        "total_fines": "sum(late_fine)",
        "payments_posted": "count(is_posted)",
        "dues_fined": "count(is_fined)",
        "total_awarded": "sum(awarded_amount)",
    }
    student_metrics = entries.groupBy("student_id").agg(
        *(expr(f"{agg_sql} AS {name}") for name, agg_sql in metrics.items())
    )
    totals = (
        (
            sum_or_zero(name)
            if name.startswith("total_")
            else coalesce_zero(F.sum(name))
        ).alias(name)
        for name in metrics
    )
    return (
        snapshot["students"]
        .join(student_metrics, "student_id", "left")
        .groupBy("department")
        .agg(*totals)
    )
