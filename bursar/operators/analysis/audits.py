"""Audit checks for records that satisfy the ledger's constraints but need review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from bursar.functions.labels import explode_matching_labels, first_matching_label
from bursar.functions.money import sum_or_zero
from bursar.ledger import Ledger
from bursar.operators.accounts import (
    get_approved_awards,
    expected_award_amount,
    first_bill_per_student,
)
from bursar.plans.frames import repartition_for_skew_join, union_all
from bursar.plans.running import OrderedGroups, preceding_last_value
from bursar.schema import BILL_KEY


def payment_reconciliation(ledger: Ledger) -> DataFrame:
    """Return (student, fee) pairs that have no due, or whose stored paid amount differs from their receipt total."""
    entries = union_all(
        [
            ledger["dues"].selectExpr(
                *BILL_KEY, "true AS is_due", "amount_paid AS on_due"
            ),
            ledger["payments"].selectExpr(
                *BILL_KEY, "false AS is_due", "amount_paid AS on_receipt"
            ),
        ]
    )
    finding = first_matching_label(
        {
            "NO_DUE": "due_count = 0",
            "NO_RECEIPTS": "payment_count = 0",
            "UNDER_RECEIPTED": "difference > 0",
        },
        otherwise="OVER_RECEIPTED",
    )
    return (
        entries.groupBy(*BILL_KEY)
        .agg(
            expr("count_if(is_due) AS due_count"),
            expr("count_if(NOT is_due) AS payment_count"),
            sum_or_zero("on_due").alias("ledger_paid"),
            sum_or_zero("on_receipt").alias("receipted"),
        )
        .withColumn(
            "difference", expr("CAST(ledger_paid - receipted AS decimal(20,2))")
        )
        .filter("due_count = 0 OR difference != 0")
        .withColumn("finding", finding)
    )


def billing_audit(ledger: Ledger) -> DataFrame:
    """Return one row per due and failed consistency check, with the affected amount."""
    prices = ledger["fee_structure"].selectExpr(
        "fee_id", "total_fee AS list_price", "program AS priced_program"
    )
    duplicate_bills = (
        ledger["dues"]
        .groupBy(*BILL_KEY)
        .agg(expr("min(due_id) AS first_due_id"), expr("count(*) AS due_count"))
        .filter("due_count > 1")
    )
    finding = explode_matching_labels(
        {
            "PRICE_DIFFERS": "total_fee != list_price",
            "OTHER_PROGRAM": "program != priced_program",
            "BILLED_TWICE": "due_id > first_due_id",
            "PAID_WITH_BALANCE": "status = 'Paid' AND balance > 0",
            "OVERPAID": "balance < 0",
        }
    )
    amount_expr = """
        CASE WHEN finding = 'PRICE_DIFFERS' THEN total_fee - list_price
             WHEN finding IN ('OTHER_PROGRAM', 'BILLED_TWICE') THEN total_fee
             ELSE balance END
    """
    return (
        ledger["dues"]
        .join(prices, "fee_id", "left")
        .join(repartition_for_skew_join(duplicate_bills, *BILL_KEY), BILL_KEY, "left")
        .join(ledger["students"].select("student_id", "program"), "student_id", "left")
        .withColumn("finding", finding)
        .selectExpr("due_id", "finding", *BILL_KEY, f"{amount_expr} AS amount")
    )


def award_audit(ledger: Ledger) -> DataFrame:
    """Return one row per approved award and violation of the scholarship rules or award formula."""
    awards = get_approved_awards(ledger).join(ledger["scholarships"], "scholarship_id")
    recipients = (
        awards.groupBy("student_id")
        .agg(expr("sum(coverage_percent) AS covered"))
        .join(ledger["students"].select("student_id", "gpa"), "student_id")
        .join(first_bill_per_student(ledger), "student_id", "left")
    )
    finding = explode_matching_labels(
        {
            "AMOUNT_DIFFERS": "expected_amount IS NOT NULL AND NOT awarded_amount <=> expected_amount",
            "NO_DUE": "first_bill IS NULL",
            "GPA_BELOW_MINIMUM": "gpa < min_gpa_required",
            "INACTIVE_SCHEME": "NOT is_active",
            "OVER_FULL_COVERAGE": "covered > 100",
        }
    )
    return (
        awards.join(repartition_for_skew_join(recipients, "student_id"), "student_id")
        .withColumn("expected_amount", expected_award_amount())
        .select(
            "application_id",
            finding.alias("finding"),
            "student_id",
            "scholarship_id",
            "awarded_amount",
            "expected_amount",
        )
    )


def suspected_double_payments(ledger: Ledger, within_days: int = 3) -> DataFrame:
    """Return payments made at most ``within_days`` days after one with the same student, fee and amount."""
    payments = ledger["payments"]
    payment_groups = OrderedGroups(
        payments, [*BILL_KEY, "amount_paid"], ["payment_date", "payment_id"]
    )
    return (
        payment_groups.look_back(
            payments,
            previous_payment_id=preceding_last_value("payment_id"),
            previous_date=preceding_last_value("payment_date"),
        )
        .selectExpr(
            "payment_id",
            "previous_payment_id",
            *BILL_KEY,
            "amount_paid",
            "payment_date",
            "datediff(payment_date, previous_date) AS days_apart",
        )
        .filter(col("days_apart") <= within_days)
    )
