"""Daily collection totals, updated incrementally to include late-arriving payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bursar.functions.money import sum_or_zero
from bursar.ledger import Change
from bursar.plans.sieve import BloomFilter
from bursar.schema import PAYMENTS
from bursar.sources.store import Snapshot
from bursar.streaming.feeds import Stream

TOTALS_TABLE = "daily_collections"
JOURNAL = "daily_collections_payments"


def totals_stream(students: DataFrame) -> Stream:
    """Build a stream that adds each payment to the totals exactly once, even if redelivered or out of order."""

    def update_totals(store: Snapshot, payments: DataFrame) -> Change:
        return Change(
            replace={
                TOTALS_TABLE: add_payments(store.get(TOTALS_TABLE), payments, students)
            },
            append={JOURNAL: payments.select(PAYMENTS.id).distinct()},
        )

    return Stream.journaled(JOURNAL, PAYMENTS, update_totals)


def add_payments(
    totals: DataFrame | None, payments: DataFrame, students: DataFrame
) -> DataFrame:
    """Add payments to the totals by day, department and method. Those created after their payment date are late."""
    is_late = "date(created_at) > payment_date"
    payers = (
        BloomFilter(payments, "student_id")
        .passed(students, "student_id")
        .select("student_id", "department")
    )
    batch_totals = (
        payments.drop("fee_id", "receipt_no", "remarks")
        .distinct()
        .groupBy("student_id", "payment_date", "payment_method")
        .agg(
            expr("count(*) AS payment_count"),
            expr("sum(amount_paid) AS total_collected"),
            expr(f"count_if({is_late}) AS late_count"),
            expr(f"sum(IF({is_late}, amount_paid, NULL)) AS late_amount"),
        )
        .join(payers, "student_id", "left")
        .fillna("Unknown", ["department"])
        .drop("student_id")
    )
    partial_totals = (
        batch_totals if totals is None else batch_totals.unionByName(totals)
    )
    return partial_totals.groupBy("payment_date", "department", "payment_method").agg(
        F.sum("payment_count").alias("payment_count"),
        sum_or_zero("total_collected").alias("total_collected"),
        F.sum("late_count").alias("late_count"),
        sum_or_zero("late_amount").alias("late_amount"),
    )
