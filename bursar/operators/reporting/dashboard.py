"""Datasets for the finance dashboard charts. Rendering is handled by the dashboard tool."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, repeat, row_number

from bursar import policy
from bursar.functions.dates import format_month, month_index
from bursar.functions.labels import bucketize
from bursar.functions.money import percent, format_rupees, total, sum_or_zero
from bursar.ledger import Ledger
from bursar.operators.accounts import (
    get_approved_awards,
    dues_per_student,
    status_count_aggregates,
)
from bursar.operators.reporting.reports import largest_balances
from bursar.plans.frames import union_all
from bursar.schema import APPLICATIONS, MONEY_TOTAL, STUDENTS

_BAR_BLOCK = "\N{FULL BLOCK}"
_POINTS_PER_BLOCK = 5


def applications_enriched(ledger: Ledger) -> DataFrame:
    """Return applications enriched with the scholarship type, name and coverage."""
    return (
        ledger["scholarship_applications"]
        .join(ledger["scholarships"], "scholarship_id")
        .select(
            *APPLICATIONS.columns,
            "scholarship_type",
            "scholarship_name",
            "coverage_percent",
        )
    )


def _join_awards_to_schemes(ledger: Ledger) -> DataFrame:
    return get_approved_awards(ledger).join(ledger["scholarships"], "scholarship_id")


def kpi_cards(ledger: Ledger) -> DataFrame:
    """Return one row of KPIs and their display strings, counting each due and award once."""
    combined = union_all(
        [
            ledger["students"].selectExpr("true AS is_student"),
            ledger["dues"].select("total_fee", "amount_paid", "balance", "late_fine"),
            _join_awards_to_schemes(ledger).select("awarded_amount"),
        ]
    )
    expected = sum_or_zero("total_fee")
    collected = sum_or_zero("amount_paid")
    return combined.agg(
        F.count("is_student").alias("total_students"),
        expected.alias("total_expected"),
        collected.alias("total_collected"),
        sum_or_zero("balance").alias("total_outstanding"),
        sum_or_zero("late_fine").alias("total_fines"),
        sum_or_zero("awarded_amount").alias("total_awarded"),
        percent(collected, expected, 18, 1).alias("collection_rate_pct"),
    ).withColumns(
        {
            "students_text": expr("string(total_students)"),
            "expected_text": format_rupees("total_expected", "Rs. "),
            "collected_text": format_rupees("total_collected", "Rs. "),
            "outstanding_text": format_rupees("total_outstanding", "Rs. "),
            "rate_text": expr("collection_rate_pct || '%'"),
            "awarded_text": format_rupees("total_awarded", "Rs. "),
        }
    )


def department_collection_bands(ledger: Ledger) -> DataFrame:
    """Return expected and collected fees per department, banded by the rounded collection rate."""
    band = bucketize(
        "collection_rate_pct", policy.COLLECTION_BANDS, policy.LOWEST_COLLECTION_BAND
    )
    return (
        ledger["students"]
        .join(dues_per_student(ledger), "student_id", "left")
        .groupBy("department")
        .agg(
            F.count("*").alias("total_students"),
            total("billed").alias("total_expected"),
            total("paid").alias("total_collected"),
            total("owed").alias("total_outstanding"),
            percent(total("paid"), total("billed"), 18, 1).alias("collection_rate_pct"),
            *status_count_aggregates(),
        )
        .withColumn("band", band)
    )


def department_status_counts(ledger: Ledger) -> DataFrame:
    """Count paid, partially paid and unpaid dues per department, along with their total."""
    return department_collection_bands(ledger).selectExpr(
        "department",
        "paid_count",
        "partial_count",
        "unpaid_count",
        "paid_count + partial_count + unpaid_count AS total_count",
    )


def awards_by_type(ledger: Ledger) -> DataFrame:
    """Aggregate approved awards by scholarship type. The share is null for non-positive totals."""
    positive_total = expr("IF(total_awarded > 0, total_awarded, NULL)")
    grand_total = F.sum(positive_total).over(Window.partitionBy())
    return (
        _join_awards_to_schemes(ledger)
        .groupBy("scholarship_type")
        .agg(
            F.count("*").alias("award_count"),
            sum_or_zero("awarded_amount").alias("total_awarded"),
        )
        .withColumn("share_pct", percent(positive_total, grand_total, 4, 1))
        .orderBy("scholarship_type")
    )


def monthly_collections(ledger: Ledger) -> DataFrame:
    """Return the total amount collected and the payment count per calendar month."""
    return (
        ledger["payments"]
        .groupBy(month_index("payment_date").alias("month"))
        .agg(
            total("amount_paid").alias("total_collected"),
            F.count("*").alias("payment_count"),
        )
        .orderBy("month")
        .select(
            format_month("month").alias("payment_month"),
            "total_collected",
            "payment_count",
        )
    )


def gpa_box_stats(ledger: Ledger) -> DataFrame:
    """Compute exact GPA quartiles, 1.5 * IQR whiskers and outliers per program.

    All statistics are derived from a GPA histogram. Each histogram row spans ``students``
    positions in sorted order, starting at the zero-based offset ``below``.
    """
    program_window = Window.partitionBy("program")

    def quantile(probability: Decimal) -> Column:
        # Linear interpolation: a GPA has weight 1 if its span contains the target position, falling
        # to 0 at one position beyond either end of the span.
        position = f"(student_count - 1) * {probability}"
        weight = f"greatest(0, least(1, {position} - below + 1, below + students - {position}))"
        return expr(f"sum(gpa * {weight})").over(program_window).cast("decimal(5,4)")

    iqr_margin = "1.5 * (gpa_q3 - gpa_q1)"
    is_inlier = f"gpa BETWEEN gpa_q1 - {iqr_margin} AND gpa_q3 + {iqr_margin}"
    return (
        ledger["students"]
        .filter("gpa IS NOT NULL")
        .groupBy("program", "gpa")
        .agg(F.count("*").alias("students"))
        .withColumns(
            {
                "student_count": F.sum("students").over(program_window),
                "below": F.sum("students").over(program_window.orderBy("gpa"))
                - col("students"),
            }
        )
        .withColumns(
            {
                "gpa_q1": quantile(Decimal("0.25")),
                "gpa_median": quantile(Decimal("0.5")),
                "gpa_q3": quantile(Decimal("0.75")),
            }
        )
        .withColumn("inside", expr(is_inlier))
        .groupBy("program", "student_count", "gpa_q1", "gpa_median", "gpa_q3")
        .agg(
            expr("least(gpa_q1, min(IF(inside, gpa, NULL))) AS whisker_low"),
            expr("greatest(gpa_q3, max(IF(inside, gpa, NULL))) AS whisker_high"),
            expr("sum(IF(inside, 0, students)) AS outlier_count"),
            expr("sort_array(collect_list(IF(inside, NULL, gpa))) AS outlier_values"),
        )
        .withColumn(
            "outlier_values",
            expr("array_join(CAST(outlier_values AS array<string>), ',')"),
        )
    )


def gpa_award_points(ledger: Ledger) -> DataFrame:
    """Return one scatter plot point (GPA and awarded amount) per approved award."""
    return (
        _join_awards_to_schemes(ledger)
        .join(ledger["students"], "student_id")
        .select(
            "application_id",
            "student_id",
            "gpa",
            "program",
            "awarded_amount",
            "scholarship_type",
        )
    )


def payment_method_share(ledger: Ledger) -> DataFrame:
    """Return each payment method's share of the total amount collected."""
    grand_total = F.sum("total_amount").over(Window.partitionBy())
    return (
        ledger["payments"]
        .groupBy("payment_method")
        .agg(
            total("amount_paid").alias("total_amount"),
            F.count("*").alias("payment_count"),
        )
        .withColumn("share_pct", percent("total_amount", grand_total, 18, 1))
        .orderBy("payment_method")
    )


def program_semester_pivot(ledger: Ledger) -> DataFrame:
    """Pivot student counts into one row per program and one column per semester."""
    semester_field = STUDENTS["semester"]
    semesters = range(int(semester_field.minimum), int(semester_field.maximum) + 1)
    return (
        ledger["students"]
        .groupBy("program")
        .agg(*(expr(f"count_if(semester = {n}) AS semester_{n}") for n in semesters))
        .orderBy("program")
    )


def top_defaulters_table(ledger: Ledger, count: int = 15) -> DataFrame:
    """Return the largest balances, with names truncated and amounts formatted for display."""
    position = row_number().over(Window.orderBy(desc("balance"), "due_id"))
    return (
        largest_balances(ledger, count)
        .select(
            "due_id",
            position.cast("bigint").alias("report_position"),
            "reg_no",
            expr("left(full_name, 20) AS short_name"),
            expr("replace(program, 'BS ', '') AS short_program"),
            "semester",
            format_rupees("balance", "Rs.").alias("amount_due"),
            format_rupees("late_fine", "Rs.").alias("late_fine"),
            format_rupees(expr("balance + late_fine"), "Rs.").alias("total_payable"),
            "status",
        )
        .orderBy("report_position")
    )


def due_status_distribution(ledger: Ledger) -> DataFrame:
    """Count dues per status, with a text bar. Null statuses count only towards the denominator."""
    total_due_count = F.sum("due_count").over(Window.partitionBy())
    return (
        ledger["dues"]
        .groupBy("status")
        .agg(F.count("*").alias("due_count"))
        .withColumn("pct", percent("due_count", total_due_count, 4, 1))
        .filter("status IS NOT NULL")
        .withColumn(
            "bar", repeat(lit(_BAR_BLOCK), expr(f"int(pct div {_POINTS_PER_BLOCK})"))
        )
        .orderBy(desc("due_count"), "status")
    )


def program_headcount(ledger: Ledger) -> DataFrame:
    """Count students per program, sorted by count descending."""
    return (
        ledger["students"]
        .groupBy("program")
        .agg(F.count("*").alias("student_count"))
        .orderBy(desc("student_count"), "program")
    )


def closing_summary(ledger: Ledger) -> DataFrame:
    """Union the KPI totals, dues by status and students by program into one long-format table."""
    kpi_columns_by_label = {
        "students": "total_students",
        "expected": "total_expected",
        "collected": "total_collected",
        "outstanding": "total_outstanding",
        "fines": "total_fines",
        "collection_rate": "collection_rate_pct",
        "awarded": "total_awarded",
    }
    sections = [
        kpi_cards(ledger)
        .selectExpr(
            "'totals' AS section",
            *(f"{column} AS {label}" for label, column in kpi_columns_by_label.items()),
        )
        .unpivot("section", None, "label", "figure"),
        due_status_distribution(ledger).selectExpr(
            "'status' AS section", "status AS label", "due_count AS figure", "pct"
        ),
        program_headcount(ledger).selectExpr(
            "'program' AS section", "program AS label", "student_count AS figure"
        ),
    ]
    return union_all(sections).withColumn("figure", col("figure").cast(MONEY_TOTAL))
