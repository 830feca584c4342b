"""Per-student aggregates of dues and awards.

Reports aggregate the child tables by student before joining them. Partial aggregation reduces even
the largest account to one row per task, and all downstream joins are one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bursar.functions.money import coalesce_zero
from bursar.ledger import Ledger


def get_approved_awards(ledger: Ledger) -> DataFrame:
    """Return approved scholarship applications, without the ``status`` column."""
    return (
        ledger["scholarship_applications"].filter("status = 'Approved'").drop("status")
    )


def dues_per_student(ledger: Ledger) -> DataFrame:
    """Return monetary totals and due counts by status for each student with dues."""
    return (
        ledger["dues"]
        .groupBy("student_id")
        .agg(
            expr("count(*) AS due_count"),
            expr("sum(total_fee) AS billed"),
            expr("sum(amount_paid) AS paid"),
            expr("sum(balance) AS owed"),
            expr("sum(late_fine) AS fined"),
            expr("count_if(status = 'Paid') AS paid_count"),
            expr("count_if(status = 'Partial') AS partial_count"),
            expr("count_if(status IN ('Unpaid', 'Overdue')) AS unpaid_count"),
        )
    )


def status_count_aggregates() -> list[Column]:
    """Return aggregate expressions that sum each of the three status counts from :func:`dues_per_student`."""
    count_columns = ("paid_count", "partial_count", "unpaid_count")
    return [coalesce_zero(F.sum(name)).alias(name) for name in count_columns]


def awards_per_student(ledger: Ledger) -> DataFrame:
    """Return the award count and total amount for each student with approved awards."""
    return (
        get_approved_awards(ledger)
        .groupBy("student_id")
        .agg(expr("count(*) AS award_count"), expr("sum(awarded_amount) AS awarded"))
    )


def first_bill_per_student(ledger: Ledger) -> DataFrame:
    """Return ``first_bill``, the total fee of each student's due with the lowest id. Awards are a percentage of it."""
    first_bill = expr("min_by(total_fee, due_id) AS first_bill")
    return ledger["dues"].groupBy("student_id").agg(first_bill)


def expected_award_amount() -> Column:
    """Compute ``coverage_percent`` percent of ``first_bill``, rounding half away from zero."""
    return expr("CAST(first_bill * coverage_percent * 0.01 AS decimal(10,2))")
