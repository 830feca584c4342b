"""The fifteen finance reports.

Three reports have a legacy join fan-out: each due is counted once per approved award of its
student, and each award once per due. This remains the default so that results match historical
figures; ``corrected=True`` counts everything once. The fan-out is applied as weights, so the
due-award pairs are never materialized.

All unpartitioned windows here run over aggregated rows: days, months, methods or GPA values.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, expr, lit, row_number

from bursar import policy
from bursar.functions.dates import days_since, format_month, month_index
from bursar.functions.labels import bucketize, enum_sort_key
from bursar.functions.money import coalesce_zero, percent, ratio, total, sum_or_zero
from bursar.ledger import Ledger
from bursar.operators.accounts import (
    get_approved_awards,
    awards_per_student,
    dues_per_student,
)
from bursar.operators.reporting import views
from bursar.plans.frames import anti_join, repartition_for_skew_join
from bursar.plans.numbering import add_row_numbers
from bursar.plans.workspace import materialize
from bursar.schema import MONEY_TOTAL, PAYMENT_METHODS, PROGRAMS


def _fanout_factor(count: str, corrected: bool) -> Column:
    """Return the weight for a student's rows, given the other join side's ``count`` column."""
    return lit(1) if corrected else expr(f"coalesce({count}, 1)")


def financial_kpis(ledger: Ledger, corrected: bool = False) -> DataFrame:
    """Return one row of overall financial KPIs.

    By default the last three columns count dues. With ``corrected=True`` they count students,
    each classified by their worst due status.
    """
    due_weight = _fanout_factor("award_count", corrected)
    award_weight = _fanout_factor("due_count", corrected)
    if corrected:
        awarded = sum_or_zero("awarded")
        paid_count = expr(
            "count_if(paid_count > 0 AND partial_count + unpaid_count = 0)"
        )
        partial_count = expr("count_if(partial_count > 0 AND unpaid_count = 0)")
        unpaid_count = expr("count_if(unpaid_count > 0)")
    else:
        awarded = total(award_weight * coalesce_zero("awarded"))
        paid_count, partial_count, unpaid_count = (
            coalesce_zero(F.sum(due_weight * col(count_column)))
            for count_column in ("paid_count", "partial_count", "unpaid_count")
        )
    expected = total(due_weight * col("billed"))
    collected = total(due_weight * col("paid"))
    return (
        ledger["students"]
        .join(dues_per_student(ledger), "student_id", "left")
        .join(awards_per_student(ledger), "student_id", "left")
        .agg(
            F.count("*").alias("total_students"),
            expected.alias("total_fees_expected"),
            collected.alias("total_fees_collected"),
            total(due_weight * col("owed")).alias("total_outstanding"),
            total(due_weight * col("fined")).alias("total_fines_charged"),
            percent(collected, expected, 18, 2).alias("collection_rate_pct"),
            awarded.alias("total_scholarship_awarded"),
            paid_count.alias("fully_paid_students"),
            partial_count.alias("partial_students"),
            unpaid_count.alias("defaulters"),
        )
    )


def department_ranking(ledger: Ledger) -> DataFrame:
    """Return the department summary, numbered by collection rate descending."""
    rank_window = Window.orderBy(desc("collection_rate_pct"), "department")
    return (
        views.department_summary(ledger)
        .withColumn("report_position", row_number().over(rank_window).cast("bigint"))
        .orderBy("report_position")
    )


def largest_balances(ledger: Ledger, count: int) -> DataFrame:
    """Return the ``count`` dues with the largest positive balances, joined to their students."""
    return (
        ledger["dues"]
        .filter("balance > 0")
        .join(ledger["students"].drop("status"), "student_id")
        .orderBy(desc("balance"), "due_id")
        .limit(count)
    )


def top_outstanding(ledger: Ledger, today: date, count: int = 10) -> DataFrame:
    """Return the top ``count`` dues, ranked by outstanding balance.

    Ranking after the limit is exact because every larger balance is also within the limit.
    """
    rank = F.rank().over(Window.orderBy(desc("balance")))
    return (
        largest_balances(ledger, count)
        .select(
            "due_id",
            "reg_no",
            "full_name",
            "program",
            "semester",
            expr("balance AS outstanding_balance"),
            "late_fine",
            expr("balance + late_fine AS total_payable"),
            "due_date",
            days_since("due_date", today).alias("days_overdue"),
            rank.cast("bigint").alias("defaulter_rank"),
        )
        .orderBy("defaulter_rank", "due_id")
    )


def merit_candidates(
    ledger: Ledger, tiers: Sequence[tuple[Decimal, str]] = policy.MERIT_TIERS
) -> DataFrame:
    """Return students who reach a merit tier and have no applications, sorted by GPA descending."""
    eligible_students = ledger["students"].filter(
        col("gpa") >= min(min_gpa for min_gpa, _ in tiers)
    )
    tier = bucketize("gpa", tiers).alias("scholarship_eligibility")
    return (
        anti_join(eligible_students, ledger["scholarship_applications"], "student_id")
        .select("student_id", "reg_no", "full_name", "program", "gpa", tier)
        .orderBy(desc("gpa"), "student_id")
    )


def monthly_method_trend(ledger: Ledger) -> DataFrame:
    """Aggregate payments by month and payment method.

    ``method_total_count`` is the number of months in which the method was used, and
    ``method_transactions`` is its payment count across all months.
    """
    method_window = Window.partitionBy("payment_method")
    return (
        ledger["payments"]
        .groupBy(month_index("payment_date").alias("month"), "payment_method")
        .agg(
            F.count("*").alias("total_transactions"),
            total("amount_paid").alias("total_collected"),
        )
        .select(
            format_month("month").alias("payment_month"),
            "payment_method",
            "total_transactions",
            "total_collected",
            ratio("total_collected", "total_transactions", 14, 6).alias("avg_payment"),
            F.count("*").over(method_window).alias("method_total_count"),
            F.sum("total_transactions")
            .over(method_window)
            .alias("method_transactions"),
        )
        .orderBy("payment_month", enum_sort_key("payment_method", PAYMENT_METHODS))
    )


def scholarship_ranking(ledger: Ledger) -> DataFrame:
    """Return the scholarship summary, numbered by total awarded descending."""
    sort_keys = [desc("total_awarded"), "scholarship_id"]
    return add_row_numbers(
        views.scholarship_summary(ledger), sort_keys, "report_position"
    )


def awardees_with_balance(ledger: Ledger) -> DataFrame:
    """Join each approved award to its student's outstanding dues, sorted by balance descending."""
    awardees = (
        get_approved_awards(ledger)
        .join(ledger["scholarships"], "scholarship_id")
        .join(ledger["students"].drop("status"), "student_id")
    )
    return (
        ledger["dues"]
        .filter("balance > 0")
        .join(repartition_for_skew_join(awardees, "student_id"), "student_id")
        .selectExpr(
            "due_id",
            "application_id",
            "reg_no",
            "full_name",
            "program",
            "scholarship_name",
            "coverage_percent",
            "awarded_amount",
            "balance AS still_outstanding",
            "status AS payment_status",
        )
        .orderBy(desc("still_outstanding"), "due_id", "application_id")
    )


def semester_collection(ledger: Ledger) -> DataFrame:
    """Aggregate collections by program and the student's current semester, not the billed one."""
    return (
        ledger["students"]
        .join(dues_per_student(ledger), "student_id")
        .groupBy("program", "semester")
        .agg(
            F.count("*").alias("students"),
            total("billed").alias("expected"),
            total("paid").alias("collected"),
            total("owed").alias("outstanding"),
        )
        .withColumn("collection_pct", percent("collected", "expected", 18, 1))
        .orderBy(enum_sort_key("program", PROGRAMS), "semester")
    )


def payment_method_breakdown(ledger: Ledger) -> DataFrame:
    """Return the count, amount and share of transactions per method, largest amount first."""
    overall_transaction_count = F.sum("total_transactions").over(Window.partitionBy())
    return (
        ledger["payments"]
        .groupBy("payment_method")
        .agg(
            F.count("*").alias("total_transactions"),
            total("amount_paid").alias("total_amount"),
        )
        .select(
            "*",
            ratio("total_amount", "total_transactions", 10, 0).alias("avg_amount"),
            percent("total_transactions", overall_transaction_count, 4, 1).alias(
                "pct_of_total"
            ),
        )
        .orderBy(desc("total_amount"), "payment_method")
    )


def gpa_bracket_coverage(ledger: Ledger, corrected: bool = False) -> DataFrame:
    """Return scholarship coverage per GPA bracket. By default a student counts once per award."""
    bracket = bucketize("gpa", policy.GPA_BRACKETS, policy.LOWEST_GPA_BRACKET)
    student_count = F.sum("weight")
    awardee_count = expr("sum(IF(award_count IS NULL, 0, weight))")
    non_null_gpa_count = expr("sum(IF(gpa IS NULL, 0, weight))")
    return (
        ledger["students"]
        .join(awards_per_student(ledger), "student_id", "left")
        .withColumn("weight", _fanout_factor("award_count", corrected))
        .groupBy(bracket.alias("gpa_bracket"))
        .agg(
            student_count.alias("total_students"),
            awardee_count.alias("on_scholarship"),
            percent(awardee_count, student_count, 4, 1).alias(
                "scholarship_coverage_pct"
            ),
            ratio(total(expr("gpa * weight")), non_null_gpa_count, 3, 2).alias(
                "avg_gpa"
            ),
        )
        .orderBy(desc("avg_gpa"))
    )


def daily_running_total(ledger: Ledger) -> DataFrame:
    """Return daily collections, their running total and each day's share of the grand total."""
    running_total = F.sum("daily_total").over(Window.orderBy("payment_date"))
    grand_total = F.sum("daily_total").over(Window.partitionBy())
    return (
        ledger["payments"]
        .groupBy("payment_date")
        .agg(total("amount_paid").alias("daily_total"))
        .select(
            "*",
            running_total.cast(MONEY_TOTAL).alias("running_total"),
            percent("daily_total", grand_total, 18, 2).alias("pct_of_all_payments"),
        )
        .orderBy("payment_date")
    )


def gpa_ranking(ledger: Ledger) -> DataFrame:
    """Return each student's GPA rank in their program and dense rank overall. Nulls rank last.

    A window over student rows would limit parallelism to one task per program. GPA has low
    cardinality, so the ranks are computed on a histogram and joined back to the students.
    """
    students = ledger["students"]
    program_window = Window.partitionBy("program")
    cumulative_count = F.sum("students").over(program_window.orderBy(desc("gpa")))
    gpa_sum = expr("sum(gpa * students)").over(program_window).cast(MONEY_TOTAL)
    non_null_gpa_count = expr("sum(IF(gpa IS NULL, 0, students))").over(program_window)
    ranks = materialize(
        students.groupBy("program", "gpa")
        .agg(F.count("*").alias("students"))
        .select(
            expr("program AS ranked_program"),
            expr("gpa AS ranked_gpa"),
            (cumulative_count - col("students") + 1).alias("program_rank"),
            dense_rank()
            .over(Window.orderBy(desc("gpa")))
            .cast("bigint")
            .alias("overall_rank"),
            ratio(gpa_sum, non_null_gpa_count, 3, 2).alias("program_avg_gpa"),
        )
    )
    return (
        students.join(ranks, expr("program = ranked_program AND gpa <=> ranked_gpa"))
        .select(
            "student_id",
            "program",
            "full_name",
            "reg_no",
            "semester",
            "gpa",
            "program_rank",
            "overall_rank",
            "program_avg_gpa",
        )
        .orderBy(enum_sort_key("program", PROGRAMS), desc("gpa"), "student_id")
    )


def overdue_report(ledger: Ledger, today: date) -> DataFrame:
    """Return the collections call list: the overdue view, numbered by amount due descending."""
    sort_keys = [desc("amount_due"), "due_id"]
    return add_row_numbers(
        views.overdue_students(ledger, today), sort_keys, "report_position"
    )


def program_net_revenue(ledger: Ledger, corrected: bool = False) -> DataFrame:
    """Return fees billed minus scholarships awarded per program, for students who have dues."""
    due_weight = _fanout_factor("award_count", corrected)
    award_weight = _fanout_factor("due_count", corrected)
    billed = total(due_weight * col("billed"))
    awarded = sum_or_zero(award_weight * col("awarded"))
    return (
        ledger["students"]
        .join(dues_per_student(ledger), "student_id")
        .join(awards_per_student(ledger), "student_id", "left")
        .groupBy("program")
        .agg(
            billed.alias("total_fee_billed"),
            total(due_weight * col("paid")).alias("fee_collected"),
            awarded.alias("scholarship_awarded"),
            (billed - awarded).cast(MONEY_TOTAL).alias("net_revenue"),
            percent(awarded, billed, 18, 2).alias("scholarship_pct_of_fees"),
        )
    )


def student_balance_report(ledger: Ledger) -> DataFrame:
    """Return the student financial summary, numbered by outstanding balance descending."""
    sort_keys = [desc("outstanding_balance"), "student_id", "due_id", "application_id"]
    return add_row_numbers(
        views.student_financial_summary(ledger), sort_keys, "report_position"
    )
