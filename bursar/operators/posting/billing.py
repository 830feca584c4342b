"""Generate the next semester's dues from the fee structure."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col, expr, lit

from bursar.functions.labels import first_matching_label
from bursar.ledger import Change, Ledger, highest_id
from bursar.operators.rows import to_table_rows
from bursar.plans.frames import semi_join, union_all
from bursar.plans.numbering import assign_sequential_ids
from bursar.plans.workspace import materialize
from bursar.schema import DUES, STUDENTS

OUTCOMES_TABLE = "billing_outcomes"


def term_billing(
    ledger: Ledger, academic_year: str, due_date: date, today: date
) -> Change:
    """Bill active students for their next semester, unless it has no price or is already billed.

    Each active student with a semester left is reported as BILLED, NO_PRICE or ALREADY_BILLED.
    Fee structure entries are deduplicated by keeping the lowest ``fee_id``, to avoid double billing.
    """
    prices = (
        ledger["fee_structure"]
        .filter(col("academic_year") == academic_year)
        .groupBy("program", col("semester").alias("next_semester"))
        .agg(
            expr("min(fee_id) AS fee_id"),
            expr("min_by(total_fee, fee_id) AS total_fee"),
        )
    )
    already_billed = (
        semi_join(ledger["dues"], prices, "fee_id")
        .selectExpr("student_id", "fee_id", "true AS was_billed")
        .distinct()
    )
    outcome = first_matching_label(
        {"NO_PRICE": "total_fee IS NULL", "ALREADY_BILLED": "was_billed"},
        otherwise="BILLED",
    )
    evaluated = materialize(
        ledger["students"]
        .filter(f"status = 'Active' AND semester < {STUDENTS['semester'].maximum}")
        .selectExpr("student_id", "program", "tinyint(semester + 1) AS next_semester")
        .join(prices, ["program", "next_semester"], "left")
        .join(already_billed, ["student_id", "fee_id"], "left")
        .select(
            "student_id",
            "next_semester",
            "fee_id",
            outcome.alias("outcome"),
            "total_fee",
        )
    )
    new_dues = assign_sequential_ids(
        evaluated.filter("outcome = 'BILLED'"),
        highest_id(ledger, "dues"),
        "due_id",
        ["student_id"],
    ).withColumn("due_date", lit(due_date))
    skipped = evaluated.filter("outcome != 'BILLED'").drop("total_fee")
    outcomes = union_all([new_dues, skipped]).select(
        *skipped.columns, "due_id", "total_fee", "due_date"
    )
    return Change(
        append={"dues": to_table_rows(new_dues, DUES, today)},
        replace={OUTCOMES_TABLE: outcomes},
    )
