"""Apply clerks' edits to dues.

The result is equivalent to applying each due's edits sequentially. A null ``new_`` value leaves its
column unchanged. An edit is rejected entirely if its due is unknown, its status is invalid, or the
balance would overflow. When an edit transitions a due to Overdue from another status, the fine is
set by :func:`bursar.operators.posting.fines.compute_overdue_fine`, overriding any fine in the edit.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, when

from bursar.functions.dates import days_since
from bursar.functions.labels import first_matching_label
from bursar.functions.text import canonical_choice
from bursar.ledger import Change, Ledger
from bursar.operators.posting.fines import compute_overdue_fine
from bursar.operators.posting.overflow import find_overflowing_edits
from bursar.operators.rows import to_table_rows, prefilter_by_keys
from bursar.plans.frames import repartition_for_skew_join, union_all
from bursar.plans.running import (
    OrderedGroups,
    preceding_count,
    preceding_max,
    preceding_sum,
    preceding_last_value,
)
from bursar.plans.workspace import materialize
from bursar.schema import BILL_KEY, DUE_STATUSES, DUE_UPDATES, DUES, MONEY

JOURNAL = "edit_outcomes"
REJECTED_EDITS_TABLE = "refused_edits"
ALERTS_TABLE = "overdue_alerts"

BY_REQUEST_TIME = ("requested_at", "update_id")
BY_ARRIVAL = ("update_id",)

_OVERWRITE_COLUMNS = ("total_fee", "amount_paid", "due_date", "status")
_EDITABLE_COLUMNS = (*_OVERWRITE_COLUMNS, "late_fine")


def update_dues(
    ledger: Ledger,
    updates: DataFrame,
    today: date,
    order: Sequence[str] = BY_REQUEST_TIME,
) -> Change:
    """Merge edits into the dues, quarantine rejected ones and alert on each transition to Overdue.

    Each edit is journaled with the outcome CHANGED, UNCHANGED or REFUSED.
    """
    validated = materialize(_validate_edits(ledger, updates))
    valid_edits = validated.filter("reason IS NULL")
    edit_groups = OrderedGroups(valid_edits, ["due_id"], order)
    overflowing = find_overflowing_edits(valid_edits, edit_groups)
    if overflowing is not None:
        overflow_reasons = overflowing.withColumn(
            "late_reason", lit("BALANCE_OVERFLOW")
        )
        validated = validated.join(overflow_reasons, "update_id", "left").withColumn(
            "reason", coalesce("reason", "late_reason")
        )
    edit_states = materialize(
        _compute_edit_states(validated.filter("reason IS NULL"), edit_groups, today)
    )
    rejected_edits = validated.filter("reason IS NOT NULL")
    outcome_dfs = [
        edit_states.selectExpr(
            "update_id", "due_id", "IF(is_change, 'CHANGED', 'UNCHANGED') AS outcome"
        ),
        rejected_edits.selectExpr("update_id", "due_id", "'REFUSED' AS outcome"),
    ]
    alerts = edit_states.filter("days_late IS NOT NULL").selectExpr(
        "update_id",
        "due_id",
        "student_id",
        "requested_at",
        "old_status AS previous_status",
        "days_late",
        "late_fine",
        f"CAST(total_fee - amount_paid AS {MONEY}) AS balance",
    )
    return Change(
        upsert={"dues": _build_updated_dues(edit_states, order, today)},
        append={
            JOURNAL: union_all(outcome_dfs),
            REJECTED_EDITS_TABLE: rejected_edits.select(*DUE_UPDATES.columns, "reason"),
            ALERTS_TABLE: alerts,
        },
    )


def _deduplicate_and_normalize_edits(updates: DataFrame) -> DataFrame:
    """Deduplicate edits and add ``asked_status``: the canonical new status, or null if invalid."""
    return updates.distinct().withColumn(
        "asked_status", canonical_choice("new_status", DUE_STATUSES)
    )


def _validate_edits(ledger: Ledger, updates: DataFrame) -> DataFrame:
    """Join each edit to its stored due and set ``reason`` if it fails an order-independent check."""
    target_dues = repartition_for_skew_join(
        prefilter_by_keys(ledger, "dues", updates, "due_id"), "due_id"
    )
    reason = first_matching_label(
        {
            "UNKNOWN_DUE": "is_stored IS NULL",
            "UNKNOWN_STATUS": "new_status IS NOT NULL AND asked_status IS NULL",
        }
    )
    return (
        _deduplicate_and_normalize_edits(updates)
        .join(target_dues.withColumn("is_stored", lit(True)), "due_id", "left")
        .select(
            *DUE_UPDATES.columns,
            "asked_status",
            *BILL_KEY,
            *_EDITABLE_COLUMNS,
            reason.alias("reason"),
        )
    )


def _compute_edit_states(
    edits: DataFrame, edit_groups: OrderedGroups, today: date
) -> DataFrame:
    """Return the due's state after each edit, with ``days_late`` set on transitions to Overdue."""
    unchanged_sql = " AND ".join(f"{c} <=> old_{c}" for c in _EDITABLE_COLUMNS)
    return _add_before_after_fines(
        _add_before_after_values(edits, edit_groups), edit_groups, today
    ).selectExpr(
        "update_id",
        "requested_at",
        "due_id",
        *BILL_KEY,
        *_EDITABLE_COLUMNS,
        "old_status",
        "days_late",
        f"NOT ({unchanged_sql}) AS is_change",
    )


def _add_before_after_values(edits: DataFrame, edit_groups: OrderedGroups) -> DataFrame:
    """Forward-fill each overwrite column to get its value before (``old_``) and after each edit."""
    return (
        edit_groups.look_back(
            edits.withColumn("new_status", col("asked_status")),
            **{
                f"set_{c}": preceding_last_value(f"new_{c}") for c in _OVERWRITE_COLUMNS
            },
        )
        .withColumns({f"old_{c}": coalesce(f"set_{c}", c) for c in _OVERWRITE_COLUMNS})
        .withColumns({c: coalesce(f"new_{c}", f"old_{c}") for c in _OVERWRITE_COLUMNS})
    )


def _add_before_after_fines(
    edits: DataFrame, edit_groups: OrderedGroups, today: date
) -> DataFrame:
    """Add the fine before and after each edit, without processing all of a due's edits in one task.

    A transition to Overdue can only increase a fine. The fine is therefore the last explicitly set
    value, raised by the subsequent transition with the most days late. A running count of explicitly
    set fines separates those transitions from earlier ones: they have the highest count.
    """
    is_transition = expr("new_status = 'Overdue' AND old_status != 'Overdue'")
    edits = edits.withColumn(
        "days_late", when(is_transition, days_since("old_due_date", today))
    )
    edits = edit_groups.look_back_again(
        edits.withColumn(
            "sets_fine", expr("IF(days_late IS NULL, new_late_fine, NULL)")
        ),
        last_set_fine=preceding_last_value("sets_fine"),
        fines_set=preceding_sum(expr("int(sets_fine IS NOT NULL)")),
    )
    edits = edit_groups.look_back_again(
        edits, worst=preceding_max(struct("fines_set", "days_late"))
    )
    old_fine = compute_overdue_fine(
        coalesce("last_set_fine", "late_fine"),
        expr("IF(worst.fines_set = fines_set, worst.days_late, NULL)"),
    )
    new_fine = compute_overdue_fine(col("old_late_fine"), col("days_late"))
    return edits.withColumn("old_late_fine", old_fine).withColumn(
        "late_fine", coalesce("sets_fine", new_fine)
    )


def _build_updated_dues(
    edit_states: DataFrame, order: Sequence[str], today: date
) -> DataFrame:
    """Return the latest state of each due that was changed by at least one edit."""
    latest_states = (
        edit_states.filter("is_change")
        .groupBy("due_id")
        .agg(
            max_by(struct(*BILL_KEY, *_EDITABLE_COLUMNS), struct(*order)).alias("final")
        )
        .select("due_id", "final.*")
    )
    return to_table_rows(latest_states, DUES, today)


def overdue_transition_fine(
    ledger: Ledger, updates: DataFrame, today: date
) -> DataFrame:
    """Return the resulting fine for each edit to Overdue, as if it were its due's only edit."""
    is_transition = expr("coalesce(status != 'Overdue', false)")
    days_late = days_since("due_date", today)
    fine = when(
        is_transition, compute_overdue_fine(col("late_fine"), days_late)
    ).otherwise(coalesce("new_late_fine", "late_fine"))
    return (
        _deduplicate_and_normalize_edits(updates)
        .filter("asked_status = 'Overdue'")
        .join(ledger["dues"], "due_id")
        .select(
            "update_id",
            "due_id",
            expr("status AS old_status"),
            expr("late_fine AS old_fine"),
            is_transition.alias("is_transition"),
            days_late.alias("days_late"),
            fine.alias("late_fine"),
        )
    )


def due_status_history(ledger: Ledger, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 status history of each due, starting from its stored status."""
    stored_statuses = ledger["dues"].selectExpr("due_id", "status AS stored_status")
    status_edits = (
        _deduplicate_and_normalize_edits(updates)
        .filter("asked_status IS NOT NULL")
        .join(stored_statuses, "due_id")
    )
    edit_groups = OrderedGroups(
        updates.filter("due_id IS NOT NULL"), ["due_id"], BY_REQUEST_TIME
    )
    changes = materialize(
        edit_groups.look_back(
            status_edits, last_asked=preceding_last_value("asked_status")
        )
        .filter("NOT asked_status <=> coalesce(last_asked, stored_status)")
        .selectExpr(
            "due_id",
            *BY_REQUEST_TIME,
            "stored_status",
            "struct(requested_at, update_id, asked_status) AS change",
        )
    )
    expired_versions = edit_groups.look_back(
        changes, changes_before=preceding_count(), opener=preceding_last_value("change")
    ).withColumnRenamed("requested_at", "valid_to")
    latest_changes = changes.groupBy("due_id").agg(
        expr("count(*) AS changes_before"), expr("max(change) AS opener")
    )
    current_versions = stored_statuses.join(latest_changes, "due_id", "left")
    return union_all([expired_versions, current_versions]).selectExpr(
        "due_id",
        "int(coalesce(changes_before, 0) + 1) AS version_no",
        "coalesce(opener.asked_status, stored_status) AS status",
        "opener.update_id",
        "opener.requested_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
