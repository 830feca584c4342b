"""Sync due statuses after payments were inserted directly, bypassing posting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from bursar.functions.dates import midnight_timestamp
from bursar.functions.labels import first_matching_label
from bursar.ledger import Change, Ledger
from bursar.operators.rows import prefilter_by_keys
from bursar.plans.frames import semi_join, repartition_for_skew_join
from bursar.schema import BILL_KEY, DUES

AMBIGUOUS_BILLS_TABLE = "ambiguous_bills"


def compute_synced_statuses(
    ledger: Ledger, new_payments: DataFrame, today: date
) -> DataFrame:
    """Return dues matching a new payment, with ``outcome`` CHANGED, UNCHANGED or AMBIGUOUS_DUE.

    Status is derived only from the due's stored paid amount, which is never modified. Fully paid
    dues become Paid and have their fine cleared; partially paid dues become Partial. Dues with a
    duplicate bill key (student and fee) are left unchanged.
    """
    dues = prefilter_by_keys(ledger, "dues", new_payments, *BILL_KEY)
    duplicate_flags = dues.groupBy(*BILL_KEY).agg(expr("count(*) > 1 AS is_shared"))
    is_fully_paid = "NOT is_shared AND amount_paid >= total_fee"
    derived_status = first_matching_label(
        {"Paid": is_fully_paid, "Partial": "NOT is_shared AND amount_paid > 0"}
    )
    is_changed = "NOT (new_status <=> status AND new_fine <=> late_fine)"
    outcome = first_matching_label(
        {"AMBIGUOUS_DUE": "is_shared", "CHANGED": is_changed}, "UNCHANGED"
    )
    return (
        dues.join(
            repartition_for_skew_join(
                semi_join(duplicate_flags, new_payments, *BILL_KEY), *BILL_KEY
            ),
            BILL_KEY,
        )
        .withColumns(
            {
                "new_status": coalesce(derived_status, "status"),
                "new_fine": expr(f"IF({is_fully_paid}, 0.00, late_fine)"),
            }
        )
        .withColumns(
            {
                "outcome": outcome,
                "status": col("new_status"),
                "late_fine": col("new_fine"),
                "last_updated": coalesce(
                    when(expr(is_changed), midnight_timestamp(today)), "last_updated"
                ),
            }
        )
        .select(*DUES.columns, "outcome")
    )


def build_status_change(synced_dues: DataFrame) -> Change:
    """Build a change set from the output of :func:`compute_synced_statuses`.

    The change set upserts the changed dues and replaces the ambiguous bills table.
    """
    ambiguous_bills = (
        synced_dues.filter("outcome = 'AMBIGUOUS_DUE'")
        .groupBy(*BILL_KEY)
        .agg(expr("count(*) AS due_count"))
    )
    changed_dues = DUES.conform(synced_dues.filter("outcome = 'CHANGED'"))
    return Change(
        upsert={"dues": changed_dues}, replace={AMBIGUOUS_BILLS_TABLE: ambiguous_bills}
    )
