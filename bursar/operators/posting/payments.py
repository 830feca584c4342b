"""Post payments against dues.

The result is equivalent to processing the requests sequentially. Each gets the first matching outcome:

- ``AMBIGUOUS_DUE``: multiple dues match the request's student and fee.
- ``NO_DUE``: no due matches, or the due's balance is null.
- ``EXCEEDS_BALANCE``: the amount exceeds the outstanding balance, excluding fines.
- ``INVALID``: the amount, method or receipt violates a constraint of the payments table.
- ``DUPLICATE_RECEIPT``: a stored payment or an earlier accepted request has the same receipt.
- ``OK``: the only outcome that reduces the balance and marks the receipt as used.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, max_by, struct

from bursar.functions.dates import midnight_timestamp
from bursar.functions.labels import first_matching_label
from bursar.functions.rules import ColumnRuleSql, violated_rule_sql
from bursar.functions.text import canonical_choice, fold_text
from bursar.ledger import Change, Ledger, highest_id
from bursar.operators.rows import (
    to_table_rows,
    prefilter_by_keys,
    with_computed_columns,
)
from bursar.plans.claims import granted_claims
from bursar.plans.frames import run_concurrently, repartition_for_skew_join, union_all
from bursar.plans.numbering import assign_sequential_ids
from bursar.plans.running import OrderedGroups, preceding_sum, preceding_last_value
from bursar.plans.sieve import BloomFilter
from bursar.plans.workspace import materialize
from bursar.schema import BILL_KEY, DUES, MONEY, PAYMENT_METHODS, PAYMENTS

JOURNAL = "payment_outcomes"

BY_REQUEST_TIME = ("requested_at", "request_id")
BY_ARRIVAL = ("request_id",)

# Messages shown to cashiers. Other outcomes have a null message.
_MESSAGE_SQL = """
    CASE outcome
        WHEN 'NO_DUE' THEN 'ERROR: No due record found for this student/fee combination.'
        WHEN 'EXCEEDS_BALANCE' THEN 'ERROR: Payment amount exceeds outstanding balance.'
        WHEN 'OK' THEN 'SUCCESS: Payment of Rs. ' || amount || ' recorded for student ID ' || student_id
    END
"""


def record_payments(
    ledger: Ledger,
    requests: DataFrame,
    today: date,
    corrected: bool = False,
    order: Sequence[str] = BY_REQUEST_TIME,
) -> Change:
    """Append the accepted requests as payments, update their dues and journal every outcome.

    By default a due is marked Paid once its latest payment is at least the balance remaining after
    it, and its fine is kept. With ``corrected=True``, it is Paid only when fully settled, which also
    clears the fine.
    """
    validated = materialize(_validate_requests(ledger, requests))
    claims = validated.filter(
        "due_id IS NOT NULL AND is_valid AND NOT is_receipt_stored"
    ).selectExpr(
        "request_id AS claim_id",
        f"struct({', '.join(order)}) AS turn",
        "due_id AS pool",
        "bigint(opening_balance * 100) AS capacity",
        "bigint(amount * 100) AS amount",
        "receipt_key AS token",
    )
    matched = validated.filter("due_id IS NOT NULL")
    tasks = {
        "grants": partial(granted_claims, claims),
        "queues": partial(OrderedGroups, matched, ["due_id"], order),
    }
    grants, queues = run_concurrently(requests.sparkSession, tasks).values()
    evaluated = validated.join(
        grants.selectExpr("claim_id AS request_id", "true AS is_accepted"),
        "request_id",
        "left",
    )
    accepted = evaluated.filter("is_accepted")
    new_payments = assign_sequential_ids(
        accepted, highest_id(ledger, "payments"), "payment_id", order
    ).withColumns({"amount_paid": col("amount"), "payment_date": lit(today)})
    return Change(
        upsert={
            "dues": _apply_payments_to_dues(ledger, accepted, order, today, corrected)
        },
        append={
            "payments": to_table_rows(new_payments, PAYMENTS, today),
            JOURNAL: _build_outcomes(evaluated, queues, corrected),
        },
    )


def _validate_requests(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add the lookups and checks that do not depend on other requests.

    ``due_id`` is set only if the request matches exactly one due, with a non-null balance. The ledger
    is prefiltered by the request keys, so a small batch scans it but does not shuffle it.
    """
    bills = (
        prefilter_by_keys(ledger, "dues", requests, *BILL_KEY)
        .groupBy(*BILL_KEY)
        .agg(
            expr("count(*) AS due_count"),
            expr("min(due_id) AS due_id"),
            expr("min(total_fee - amount_paid) AS opening_balance"),
            expr("min(status) AS opening_status"),
        )
    )
    # A non-nullable join key avoids the join's null check, which would normalize each receipt again.
    # Normalized text has no uppercase, so the placeholders match no receipt; they are salted to avoid skew.
    keyed_requests = requests.withColumn(
        "receipt_key",
        coalesce(fold_text("receipt_no"), concat_ws("", lit("NONE"), "request_id")),
    )
    stored_receipts = ledger["payments"].select(
        coalesce(fold_text("receipt_no"), lit("NULL")).alias("receipt_key")
    )
    candidate_duplicates = (
        BloomFilter(keyed_requests, "receipt_key")
        .passed(stored_receipts, "receipt_key")
        .distinct()
        .withColumn("is_reused", lit(True))
    )
    columns_to_validate = {
        "amount_paid": "amount",
        "payment_method": "method",
        "receipt_no": "receipt_no",
    }
    violations_sql = ", ".join(
        violated_rule_sql(ColumnRuleSql.of(PAYMENTS[name]), source_col, source_col)
        for name, source_col in columns_to_validate.items()
    )
    return (
        keyed_requests.distinct()
        .join(repartition_for_skew_join(bills, *BILL_KEY), BILL_KEY, "left")
        .join(
            repartition_for_skew_join(candidate_duplicates, "receipt_key"),
            "receipt_key",
            "left",
        )
        .withColumn("method", canonical_choice("payment_method", PAYMENT_METHODS))
        .selectExpr(
            "request_id",
            "requested_at",
            *BILL_KEY,
            "amount",
            "method AS payment_method",
            "receipt_no",
            "receipt_key",
            f"coalesce({violations_sql}) IS NULL AS is_valid",
            "is_reused IS NOT NULL AS is_receipt_stored",
            "due_count",
            "IF(due_count = 1 AND opening_balance IS NOT NULL, due_id, NULL) AS due_id",
            "opening_balance",
            "opening_status",
        )
    )


def _build_status_sql(balance: str, last_amount: str, corrected: bool) -> str:
    """Build the SQL for a due's status, given its last payment amount and remaining balance."""
    return f"IF({balance} <= {'0' if corrected else last_amount}, 'Paid', 'Partial')"


def _build_outcomes(
    evaluated: DataFrame, queues: OrderedGroups, corrected: bool
) -> DataFrame:
    """Build the journal rows, deriving balances from a running sum of the accepted requests."""
    matched = evaluated.filter("due_id IS NOT NULL").selectExpr(
        "*", "IF(is_accepted, amount, NULL) AS posted"
    )
    matched = queues.look_back(
        matched,
        posted_before=preceding_sum("posted"),
        last_posted=preceding_last_value("posted"),
    )
    outcome = first_matching_label(
        {
            "AMBIGUOUS_DUE": "due_count > 1",
            "NO_DUE": "due_id IS NULL",
            "EXCEEDS_BALANCE": "amount > opening_balance - posted_before",
            "INVALID": "NOT is_valid",
            "OK": "is_accepted",
        },
        otherwise="DUPLICATE_RECEIPT",
    )
    balance_sql = "opening_balance - posted_before - coalesce(posted, 0)"
    last_amount_sql = "coalesce(posted, last_posted)"
    status_sql = _build_status_sql(balance_sql, last_amount_sql, corrected)
    return (
        union_all([matched, evaluated.filter("due_id IS NULL").drop("opening_status")])
        .withColumn("outcome", outcome)
        .selectExpr(
            "request_id",
            "student_id",
            "outcome",
            "due_id",
            f"try_cast({balance_sql} AS {MONEY}) AS balance_after",
            f"IF({last_amount_sql} IS NULL, opening_status, {status_sql}) AS status_after",
            f"{_MESSAGE_SQL} AS message",
        )
    )


def _apply_payments_to_dues(
    ledger: Ledger,
    accepted: DataFrame,
    order: Sequence[str],
    today: date,
    corrected: bool,
) -> DataFrame:
    payment_totals = accepted.groupBy("due_id").agg(
        F.sum("amount").alias("posted"),
        max_by("amount", struct(*order)).alias("last_posted"),
    )
    balance_sql = "total_fee - amount_paid - posted"
    column_updates = {
        "amount_paid": expr("amount_paid + posted"),
        "status": expr(_build_status_sql(balance_sql, "last_posted", corrected)),
        "last_updated": midnight_timestamp(today),
    }
    if corrected:
        column_updates["late_fine"] = expr(f"IF({balance_sql} <= 0, 0, late_fine)")
    updated_dues = (
        prefilter_by_keys(ledger, "dues", accepted, "due_id")
        .join(payment_totals, "due_id")
        .withColumns(column_updates)
    )
    return DUES.conform(with_computed_columns(updated_dues, DUES))
