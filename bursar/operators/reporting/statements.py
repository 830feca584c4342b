"""Student statements and payment histories, computed in batch for a table of requests."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from bursar.ledger import Ledger
from bursar.operators.reporting.views import join_dues_and_awards
from bursar.operators.rows import prefilter_by_keys
from bursar.plans.frames import semi_join
from bursar.plans.running import OrderedGroups, preceding_count
from bursar.plans.workspace import materialize

_STUDENT_KEYED_TABLES = ("students", "dues", "scholarship_applications")


def filter_by_students(ledger: Ledger, student_ids: Sequence[int]) -> Ledger:
    """Filter the ledger to ``student_ids``, using predicate pushdown so scans can skip files."""
    is_requested = col("student_id").isin(list(student_ids))
    return ChainMap(
        {
            name: ledger[name].filter(is_requested)
            for name in (*_STUDENT_KEYED_TABLES, "payments")
        },
        ledger,
    )


def student_statement(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Return the dues and approved awards of each requested student who exists in the ledger."""
    filtered_tables = {
        name: prefilter_by_keys(ledger, name, requests, "student_id")
        for name in _STUDENT_KEYED_TABLES
    }
    students = semi_join(filtered_tables["students"], requests, "student_id")
    return join_dues_and_awards(students, ChainMap(filtered_tables, ledger)).selectExpr(
        "student_id",
        "due_id",
        "application_id",
        "reg_no",
        "full_name",
        "program",
        "semester",
        "gpa",
        "total_fee",
        "amount_paid",
        "balance",
        "late_fine",
        "status",
        "coalesce(awarded_amount, 0.00) AS scholarship_awarded",
        "scholarship_name",
        "scholarship_type",
    )


def student_payment_history(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Return all payments of each requested student, numbered by payment date descending."""
    detail_columns = ("amount_paid", "payment_date", "payment_method", "receipt_no")
    payments = prefilter_by_keys(ledger, "payments", requests, "student_id")
    payments = materialize(
        semi_join(payments, requests, "student_id").select(
            "payment_id", "student_id", *detail_columns
        )
    ).withColumn("newest_first", expr("-unix_date(payment_date)"))
    student_groups = OrderedGroups(
        payments, ["student_id"], ["newest_first", "payment_id"]
    )
    return student_groups.look_back(payments, lines_above=preceding_count()).selectExpr(
        "payment_id", "student_id", "lines_above + 1 AS line_no", *detail_columns
    )
