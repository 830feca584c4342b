"""Entry points that post to the ledger. Each job publishes its changes atomically.

Feeds are read from the ``feeds`` directory, which defaults to ``source``. For ``target``, see
:func:`bursar.sources.tables.open_for_update`. Rerunning a job on the same target skips requests
that were already processed and returns their stored outcomes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from bursar.ledger import Change
from bursar.operators.posting import (
    adjustments,
    awards,
    billing,
    close,
    edits,
    fines,
    payments,
    statuses,
)
from bursar.operators.rows import with_computed_columns
from bursar.plans.workspace import materialize
from bursar.policy import (
    BUSINESS_DATE,
    LATE_FINE_PER_DAY,
    NEXT_ACADEMIC_YEAR,
    NEXT_DUE_DATE,
)
from bursar.schema import AWARD_REQUESTS, DUE_UPDATES, DUES, PAYMENT_REQUESTS
from bursar.sources.journal import get_outcomes, post_idempotently
from bursar.sources.store import open_store
from bursar.sources.tables import open_for_update, open_ledger, read_feed

log = logging.getLogger(__name__)


def record_payments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
    corrected: bool = False,
) -> DataFrame:
    """Post the payment requests and return the outcome of each."""
    requests = read_feed(spark, feeds or source, PAYMENT_REQUESTS)
    post_fn = partial(payments.record_payments, today=today, corrected=corrected)
    ledger = post_idempotently(
        open_for_update(spark, source, target), payments.JOURNAL, requests, post_fn
    )
    return get_outcomes(ledger, payments.JOURNAL, requests).select(
        "request_id", "outcome", "balance_after", "message"
    )


def dues_after_payments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
    corrected: bool = False,
) -> DataFrame:
    """Post the payment requests and return all dues with the number of payments posted to each."""
    requests = read_feed(spark, feeds or source, PAYMENT_REQUESTS)
    post_fn = partial(payments.record_payments, today=today, corrected=corrected)
    ledger = post_idempotently(
        open_for_update(spark, source, target), payments.JOURNAL, requests, post_fn
    )
    posted_payments = get_outcomes(ledger, payments.JOURNAL, requests).filter(
        "outcome = 'OK'"
    )
    return _add_outcome_count(ledger["dues"], posted_payments, "payments_posted").drop(
        "due_date"
    )


def dues_after_payments_corrected(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Post the payment requests, marking only fully settled dues as Paid and clearing their fines."""
    return dues_after_payments(spark, source, target, feeds, today, corrected=True)


def sync_due_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = BUSINESS_DATE,
    after_payment_id: int | None = None,
) -> DataFrame:
    """Reconcile the status of each due that has payments with its stored paid amount.

    To process only newly loaded payments, pass the highest payment id from before the load as
    ``after_payment_id``.
    """
    ledger = open_for_update(spark, source, target)
    is_new = (
        lit(True) if after_payment_id is None else col("payment_id") > after_payment_id
    )
    synced_dues = materialize(
        statuses.compute_synced_statuses(
            ledger, ledger["payments"].filter(is_new), today
        )
    )
    ambiguous_count = ledger.commit(statuses.build_status_change(synced_dues))[
        statuses.AMBIGUOUS_BILLS_TABLE
    ].count()
    if ambiguous_count:
        log.warning(
            "%d bills have several dues; see the table %s",
            ambiguous_count,
            statuses.AMBIGUOUS_BILLS_TABLE,
        )
    return synced_dues.select(
        "due_id", "outcome", "amount_paid", "status", "late_fine", "last_updated"
    )


def apply_late_fines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rate: Decimal = LATE_FINE_PER_DAY,
    today: date = BUSINESS_DATE,
    corrected: bool = False,
) -> DataFrame:
    """Mark open dues past their due date as Overdue, apply late fines and return all dues."""
    ledger = open_for_update(spark, source, target)
    assessed_dues = fines.assess_late_fines(ledger, today, rate, corrected)
    log.info(
        "%d dues fined",
        ledger.commit(fines.impose(assessed_dues))[fines.FINED_DUES_TABLE].count(),
    )
    return assessed_dues.select(
        "due_id", "fined", "days_late", "status", "late_fine", "last_updated"
    )


def apply_late_fines_corrected(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rate: Decimal = LATE_FINE_PER_DAY,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Apply late fines using ``rate`` instead of the fixed Overdue transition rate."""
    return apply_late_fines(spark, source, target, rate, today, corrected=True)


def award_scholarships(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
    corrected: bool = False,
) -> DataFrame:
    """Evaluate and post the scholarship requests, and return the outcome of each."""
    requests = read_feed(spark, feeds or source, AWARD_REQUESTS)
    post_fn = partial(awards.award_scholarships, today=today, corrected=corrected)
    ledger = post_idempotently(
        open_for_update(spark, source, target), awards.JOURNAL, requests, post_fn
    )
    return get_outcomes(ledger, awards.JOURNAL, requests).select(
        "request_id", "outcome", "awarded_amount", "message"
    )


def award_scholarships_corrected(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Evaluate and post the scholarship requests, rejecting students with no GPA or no bill."""
    return award_scholarships(spark, source, target, feeds, today, corrected=True)


def applications_after_awards(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
    corrected: bool = False,
) -> DataFrame:
    """Evaluate and post the scholarship requests, and return all applications with ``change_kind``."""
    requests = read_feed(spark, feeds or source, AWARD_REQUESTS)
    post_fn = partial(awards.award_scholarships, today=today, corrected=corrected)
    ledger = post_idempotently(
        open_for_update(spark, source, target), awards.JOURNAL, requests, post_fn
    )
    outcomes = get_outcomes(ledger, awards.JOURNAL, requests)
    return awards.with_change_kind(ledger["scholarship_applications"], outcomes)


def update_dues(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Merge the clerks' edits and return all dues with the number of edits that changed each."""
    updates = read_feed(spark, feeds or source, DUE_UPDATES)
    post_fn = partial(edits.update_dues, today=today)
    ledger = post_idempotently(
        open_for_update(spark, source, target), edits.JOURNAL, updates, post_fn
    )
    changes = get_outcomes(ledger, edits.JOURNAL, updates).filter("outcome = 'CHANGED'")
    return _add_outcome_count(ledger["dues"], changes, "change_count")


def adjust_dues_by_rule(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: Sequence[adjustments.Rule] = adjustments.CLEANUP_RULES,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Apply each rule in order to the dues that match its condition, and return all dues."""
    ledger = open_for_update(spark, source, target)
    adjusted_dues = adjustments.apply_adjustment_rules(ledger["dues"], rules, today)
    ledger.commit(Change(replace={"dues": DUES.conform(adjusted_dues)}))
    value_columns = ("amount_paid", "balance", "due_date", "late_fine", "status")
    return adjusted_dues.select(
        "due_id", *value_columns, "rules_matched", "change_count", "last_updated"
    )


def overdue_transition_fine(
    spark: SparkSession,
    source: str,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Preview the resulting fine for each edit to Overdue, without changing the ledger."""
    updates = read_feed(spark, feeds or source, DUE_UPDATES)
    return edits.overdue_transition_fine(open_ledger(spark, source), updates, today)


def due_status_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
) -> DataFrame:
    """Write and return the SCD Type 2 status history of each due, derived from the clerks' edits."""
    updates = read_feed(spark, feeds or source, DUE_UPDATES)
    history = edits.due_status_history(open_ledger(spark, source), updates)
    snapshot = open_store(spark, target).commit(
        Change(replace={"due_status_history": history})
    )
    return snapshot["due_status_history"]


def term_billing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    academic_year: str = NEXT_ACADEMIC_YEAR,
    due_date: date = NEXT_DUE_DATE,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Bill active students for their next semester and return the outcome for each."""
    ledger = open_for_update(spark, source, target)
    change_set = billing.term_billing(ledger, academic_year, due_date, today)
    return ledger.commit(change_set)[billing.OUTCOMES_TABLE]


def daily_close(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Atomically post the day's edits, payments, awards and fines, and return totals per department."""
    daily_feeds = close.DayFeeds(
        due_updates=read_feed(spark, feeds or source, DUE_UPDATES),
        payment_requests=read_feed(spark, feeds or source, PAYMENT_REQUESTS),
        award_requests=read_feed(spark, feeds or source, AWARD_REQUESTS),
    )
    snapshot = close.close_day(
        open_for_update(spark, source, target), daily_feeds, today
    )
    return close.summarize_close(snapshot, daily_feeds)


def _add_outcome_count(dues: DataFrame, outcomes: DataFrame, name: str) -> DataFrame:
    """Return each due's values, with its number of matching ``outcomes`` rows in column ``name``."""
    counts = outcomes.groupBy("due_id").agg(count("*").alias(name))
    dues_with_counts = with_computed_columns(dues, DUES).join(counts, "due_id", "left")
    return dues_with_counts.selectExpr(
        "due_id",
        "total_fee",
        "amount_paid",
        "balance",
        "due_date",
        "late_fine",
        "status",
        f"coalesce({name}, 0) AS {name}",
        "last_updated",
    )
