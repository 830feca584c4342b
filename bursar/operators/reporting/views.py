"""The four standard reporting views used by analysts and dashboards."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from bursar.functions.dates import days_since
from bursar.functions.money import coalesce_zero, percent, total
from bursar.ledger import Ledger
from bursar.operators.accounts import (
    get_approved_awards,
    dues_per_student,
    status_count_aggregates,
)
from bursar.plans.skew import salted_left_join


def _get_view_builders(today: date) -> dict[str, Callable[[Ledger], DataFrame]]:
    return {
        "student_financial_summary": student_financial_summary,
        "department_summary": department_summary,
        "scholarship_summary": scholarship_summary,
        "overdue_students": partial(overdue_students, today=today),
    }


def build_all_views(ledger: Ledger, today: date) -> dict[str, DataFrame]:
    """Build all four views from one ledger snapshot, keyed by view name."""
    return {
        name: builder(ledger) for name, builder in _get_view_builders(today).items()
    }


def build_referenced_views(
    sql: str, ledger: Ledger, today: date
) -> dict[str, DataFrame]:
    """Build only the views whose names appear in ``sql``, since building one may scan the data."""
    return {
        name: builder(ledger)
        for name, builder in _get_view_builders(today).items()
        if name in sql.lower()
    }


def resolve_table_or_view(ledger: Ledger, name: str, today: date) -> DataFrame:
    """Return the stored table or view with the given name."""
    if name in ledger:
        return ledger[name]
    builders = _get_view_builders(today)
    if name not in builders:
        raise ValueError(f"{name!r} is none of {', '.join([*ledger, *builders])}")
    return builders[name](ledger)


def join_dues_and_awards(students_df: DataFrame, ledger: Ledger) -> DataFrame:
    """Left-join students to their dues and approved awards, returning one row per combination.

    Due or award columns are null if the student has none. ``status`` comes from the dues table.
    """
    scholarships_df = ledger["scholarships"].select(
        "scholarship_id", "scholarship_name", "scholarship_type"
    )
    awards_df = get_approved_awards(ledger).join(
        scholarships_df, "scholarship_id", "left"
    )
    awards_df = awards_df.select(
        "application_id", "student_id", "awarded_amount", *scholarships_df.columns
    )
    return salted_left_join(
        students_df.drop("status"), [awards_df, ledger["dues"]], "student_id"
    )


def student_financial_summary(ledger: Ledger) -> DataFrame:
    """Return every student with their dues and approved awards. ``semester_fee`` is the list price."""
    fees_df = ledger["fee_structure"].selectExpr("fee_id", "total_fee AS semester_fee")
    return (
        join_dues_and_awards(ledger["students"], ledger)
        .join(fees_df, "fee_id", "left")
        .selectExpr(
            "student_id",
            "due_id",
            "application_id",
            "reg_no",
            "full_name",
            "program",
            "department",
            "semester",
            "gpa",
            "semester_fee",
            "amount_paid",
            "balance AS outstanding_balance",
            "late_fine",
            "status AS payment_status",
            "coalesce(awarded_amount, 0.00) AS scholarship_amount",
            "scholarship_type",
        )
    )


def department_summary(ledger: Ledger) -> DataFrame:
    """Aggregate expected, collected and outstanding fees per department, for students with dues."""
    return (
        ledger["students"]
        .join(dues_per_student(ledger), "student_id")
        .groupBy("department")
        .agg(
            count("*").alias("total_students"),
            total("billed").alias("total_expected"),
            total("paid").alias("total_collected"),
            total("owed").alias("total_outstanding"),
            percent(total("paid"), total("billed"), 18, 2).alias("collection_rate_pct"),
            total("fined").alias("total_fines"),
            *status_count_aggregates(),
        )
    )


def scholarship_summary(ledger: Ledger) -> DataFrame:
    """Count applications and decisions per scholarship. ``total_awarded`` includes all statuses."""
    metrics = {
        "total_applications": "count(*)",
        "approved": "count_if(status = 'Approved')",
        "pending": "count_if(status = 'Pending')",
        "rejected": "count_if(status = 'Rejected')",
        "total_awarded": "sum(awarded_amount)",
    }
    metrics_df = (
        ledger["scholarship_applications"]
        .groupBy("scholarship_id")
        .agg(*(expr(f"{agg_sql} AS {name}") for name, agg_sql in metrics.items()))
    )
    return (
        ledger["scholarships"]
        .join(metrics_df, "scholarship_id", "left")
        .select(
            "scholarship_id",
            "scholarship_name",
            "scholarship_type",
            "coverage_percent",
            *(coalesce_zero(name).alias(name) for name in metrics),
        )
    )


def overdue_students(ledger: Ledger, today: date) -> DataFrame:
    """Return Overdue and Partial dues with contact details. Filters on status, not on due date."""
    return (
        ledger["dues"]
        .filter("status IN ('Overdue', 'Partial')")
        .join(ledger["students"], "student_id")
        .select(
            "due_id",
            "student_id",
            "reg_no",
            "full_name",
            "program",
            "semester",
            "phone",
            "email",
            expr("balance AS amount_due"),
            "late_fine",
            expr("balance + late_fine AS total_payable"),
            "due_date",
            days_since("due_date", today).alias("days_overdue"),
        )
    )
