"""Insert a batch of receipts directly and sync the statuses of only the affected dues.

Each line gets the first outcome that applies:

- ``MALFORMED``, ``INVALID`` or ``ORPHAN``, as in any load.
- ``DUPLICATE``: its receipt number is used by a stored payment or an earlier inserted line.
- ``AMBIGUOUS_DUE``: multiple dues match its student and fee. Its receipt number remains available.
- ``INSERTED``, even if no due matches. A due's paid amount is never updated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from bursar.functions.labels import first_matching_label
from bursar.ledger import Change, Ledger, highest_id
from bursar.operators.intake import integrity
from bursar.operators.intake.lines import parse, value_sql
from bursar.operators.intake.loading import validate_lines
from bursar.operators.posting.statuses import compute_synced_statuses
from bursar.operators.rows import to_table_rows, prefilter_by_keys
from bursar.plans.frames import repartition_for_skew_join, union_all
from bursar.plans.numbering import assign_sequential_ids
from bursar.plans.sieve import BloomFilter
from bursar.plans.workspace import materialize
from bursar.schema import BILL_KEY, DUES, PAYMENTS

JOURNAL = "receipt_outcomes"
QUARANTINE_TABLE = "receipt_quarantine"


def import_receipts(ledger: Ledger, lines: DataFrame, today: date) -> Change:
    """Append valid payment lines, update their dues, quarantine the rest and journal every outcome."""
    classified = materialize(_classify_receipts(ledger, lines))
    inserted = classified.filter("outcome = 'INSERTED'")
    rejected = classified.filter("outcome != 'INSERTED'").select("line_id", "outcome")
    dues = materialize(compute_synced_statuses(ledger, inserted, today))
    payments = assign_sequential_ids(
        inserted, highest_id(ledger, PAYMENTS.name), PAYMENTS.id, ["line_id"]
    )

    due_statuses = dues.selectExpr(
        *BILL_KEY, "due_id", "status", "late_fine", "outcome = 'CHANGED' AS due_changed"
    )
    outcomes = union_all(
        [payments.join(due_statuses, BILL_KEY, "left"), rejected]
    ).select(
        "line_id",
        "outcome",
        "payment_id",
        "due_id",
        "status",
        "late_fine",
        "due_changed",
    )
    return Change(
        upsert={DUES.name: DUES.conform(dues.filter("outcome = 'CHANGED'"))},
        append={
            PAYMENTS.name: to_table_rows(payments, PAYMENTS, today),
            JOURNAL: outcomes,
            QUARANTINE_TABLE: lines.join(rejected, "line_id"),
        },
    )


def _classify_receipts(ledger: Ledger, lines: DataFrame) -> DataFrame:
    parsed = materialize(parse(lines))
    values = parsed.selectExpr(
        "line_id",
        *(f"{value_sql(PAYMENTS, f.name)} AS {f.name}" for f in PAYMENTS.supplied),
    )
    validated = validate_lines(parsed, ledger).selectExpr(
        "line_id", "fault", "get(keys, 0) AS key"
    )
    receipts = materialize(validated.join(values, "line_id"))
    valid = receipts.filter("fault IS NULL")

    ambiguous_bills = (
        prefilter_by_keys(ledger, DUES.name, valid, *BILL_KEY)
        .groupBy(*BILL_KEY)
        .count()
        .filter("count > 1")
    )
    flagged = valid.join(
        repartition_for_skew_join(ambiguous_bills, *BILL_KEY), BILL_KEY, "left"
    ).withColumn("is_ambiguous", isnotnull("count"))
    existing_keys = BloomFilter(valid, "key").passed(
        integrity.get_stored_unique_keys(ledger, [PAYMENTS]), "key"
    )
    key_usage = (
        union_all([flagged.filter("NOT is_ambiguous"), existing_keys])
        .groupBy("key")
        .agg(
            expr("count(row_id) > 0 AS is_stored"),
            expr("min(line_id) AS first_line_id"),
        )
    )
    outcome = first_matching_label(
        {
            "DUPLICATE": "is_stored OR line_id > first_line_id",
            "AMBIGUOUS_DUE": "is_ambiguous",
        },
        "INSERTED",
    )
    classified = flagged.join(
        repartition_for_skew_join(key_usage, "key"), "key", "left"
    ).select(*values.columns, outcome.alias("outcome"))
    return union_all(
        [
            classified,
            receipts.filter("fault IS NOT NULL").selectExpr(
                "line_id", "fault AS outcome"
            ),
        ]
    )
