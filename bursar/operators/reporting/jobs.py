"""Entry points for views, reports, dashboard datasets and statements. None modifies the ledger."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from functools import partial
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from bursar.functions.money import total
from bursar.ledger import Change, Ledger
from bursar.operators.accounts import dues_per_student
from bursar.operators.reporting import dashboard, reports, statements, views
from bursar.plans.frames import run_concurrently, union_all
from bursar.plans.workspace import reusing
from bursar.policy import BUSINESS_DATE
from bursar.schema import STATEMENT_REQUESTS
from bursar.sources.profile import count_rows
from bursar.sources.store import open_store
from bursar.sources.tables import open_ledger, read_feed

log = logging.getLogger(__name__)

# Large, long-overdue debts of students with no recent payments, grouped by program and semester.
INACTIVE_DEBTORS_SQL = """
    WITH debtors AS (
        SELECT student_id, program, semester, count(*) AS debts, sum(total_payable) AS payable
        FROM overdue_students
        WHERE days_overdue >= :min_days AND amount_due >= :min_amount
        GROUP BY student_id, program, semester
    )
    SELECT program, semester, count(*) AS student_count, sum(debts) AS due_count,
           CAST(sum(payable) AS decimal(20,2)) AS total_payable
    FROM debtors
    ANTI JOIN (SELECT DISTINCT student_id FROM payments WHERE payment_date >= :since)
        USING (student_id)
    GROUP BY program, semester
"""
INACTIVE_DEBTOR_PARAMS = MappingProxyType(
    {"min_days": 30, "min_amount": Decimal("10000.00"), "since": date(2025, 1, 1)}
)


def student_financial_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return every student with their dues, list prices and approved awards."""
    return views.student_financial_summary(open_ledger(spark, source))


def department_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return billed, collected and outstanding totals per department."""
    return views.department_summary(open_ledger(spark, source))


def scholarship_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return application counts, decisions and the total awarded per scholarship."""
    return views.scholarship_summary(open_ledger(spark, source))


def overdue_students(
    spark: SparkSession, source: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Return the students to contact about dues with status Overdue or Partial."""
    return views.overdue_students(open_ledger(spark, source), today)


def financial_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return the overall financial KPIs, counting each due once per award of its student."""
    return reports.financial_kpis(open_ledger(spark, source))


def financial_kpis_corrected(spark: SparkSession, source: str) -> DataFrame:
    """Return the overall financial KPIs without double counting."""
    return reports.financial_kpis(open_ledger(spark, source), corrected=True)


def department_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank departments by collection rate."""
    return reports.department_ranking(open_ledger(spark, source))


def top_outstanding(
    spark: SparkSession, source: str, today: date = BUSINESS_DATE, count: int = 10
) -> DataFrame:
    """Return the top ``count`` dues, ranked by outstanding balance."""
    return reports.top_outstanding(open_ledger(spark, source), today, count)


def merit_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Return students who qualify for a merit award but have never applied."""
    return reports.merit_candidates(open_ledger(spark, source))


def monthly_method_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly usage trend for each payment method."""
    return reports.monthly_method_trend(open_ledger(spark, source))


def scholarship_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank scholarships by total amount awarded."""
    return reports.scholarship_ranking(open_ledger(spark, source))


def awardees_with_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return the outstanding dues of scholarship recipients."""
    return reports.awardees_with_balance(open_ledger(spark, source))


def semester_collection(spark: SparkSession, source: str) -> DataFrame:
    """Return fee collection totals and rates per program and semester."""
    return reports.semester_collection(open_ledger(spark, source))


def payment_method_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Return transaction counts and amounts per payment method."""
    return reports.payment_method_breakdown(open_ledger(spark, source))


def gpa_bracket_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return scholarship coverage per GPA bracket, counting each student once per award."""
    return reports.gpa_bracket_coverage(open_ledger(spark, source))


def gpa_bracket_coverage_corrected(spark: SparkSession, source: str) -> DataFrame:
    """Return scholarship coverage per GPA bracket, counting each student once."""
    return reports.gpa_bracket_coverage(open_ledger(spark, source), corrected=True)


def daily_running_total(spark: SparkSession, source: str) -> DataFrame:
    """Return daily collections and their running total."""
    return reports.daily_running_total(open_ledger(spark, source))


def gpa_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank students by GPA within their program and across the university."""
    return reports.gpa_ranking(open_ledger(spark, source))


def overdue_report(
    spark: SparkSession, source: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Return the collections office call list, numbered by amount due descending."""
    return reports.overdue_report(open_ledger(spark, source), today)


def program_net_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return fees minus scholarships per program, counting a due once per award of its student."""
    return reports.program_net_revenue(open_ledger(spark, source))


def program_net_revenue_corrected(spark: SparkSession, source: str) -> DataFrame:
    """Return fees minus scholarships per program, without double counting."""
    return reports.program_net_revenue(open_ledger(spark, source), corrected=True)


def student_balance_report(spark: SparkSession, source: str) -> DataFrame:
    """Return every student's dues and awards, numbered by balance descending."""
    return reports.student_balance_report(open_ledger(spark, source))


def applications_enriched(spark: SparkSession, source: str) -> DataFrame:
    """Return applications enriched with scholarship details."""
    return dashboard.applications_enriched(open_ledger(spark, source))


def kpi_cards(spark: SparkSession, source: str) -> DataFrame:
    """Return the dashboard KPIs as numeric values and display strings."""
    return dashboard.kpi_cards(open_ledger(spark, source))


def department_collection_bands(spark: SparkSession, source: str) -> DataFrame:
    """Return collections per department with a green, orange or red band."""
    return dashboard.department_collection_bands(open_ledger(spark, source))


def department_status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each department's dues by payment status."""
    return dashboard.department_status_counts(open_ledger(spark, source))


def awards_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate approved awards by scholarship type."""
    return dashboard.awards_by_type(open_ledger(spark, source))


def monthly_collections(spark: SparkSession, source: str) -> DataFrame:
    """Return the total amount collected and the payment count per month."""
    return dashboard.monthly_collections(open_ledger(spark, source))


def gpa_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return GPA box plot statistics per program."""
    return dashboard.gpa_box_stats(open_ledger(spark, source))


def gpa_award_points(spark: SparkSession, source: str) -> DataFrame:
    """Return scatter plot points of awarded amount against GPA."""
    return dashboard.gpa_award_points(open_ledger(spark, source))


def payment_method_share(spark: SparkSession, source: str) -> DataFrame:
    """Return each payment method's share of the total amount collected."""
    return dashboard.payment_method_share(open_ledger(spark, source))


def program_semester_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Pivot student counts by program and semester for a heat map."""
    return dashboard.program_semester_pivot(open_ledger(spark, source))


def top_defaulters_table(
    spark: SparkSession, source: str, count: int = 15
) -> DataFrame:
    """Return the top ``count`` dues by outstanding balance, formatted for display."""
    return dashboard.top_defaulters_table(open_ledger(spark, source), count)


def due_status_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and percentage of dues in each status."""
    return dashboard.due_status_distribution(open_ledger(spark, source))


def program_headcount(spark: SparkSession, source: str) -> DataFrame:
    """Count students per program."""
    return dashboard.program_headcount(open_ledger(spark, source))


def student_statement(
    spark: SparkSession,
    source: str,
    feeds: str | None = None,
    student_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return dues and awards for ``student_ids``, defaulting to the statement requests feed."""
    return statements.student_statement(
        *_load_ledger_and_requests(spark, source, feeds, student_ids)
    )


def student_payment_history(
    spark: SparkSession,
    source: str,
    feeds: str | None = None,
    student_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return all payments for ``student_ids``, defaulting to the statement requests feed."""
    return statements.student_payment_history(
        *_load_ledger_and_requests(spark, source, feeds, student_ids)
    )


def publish_views(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Register the four views as temp views and return a control total for each.

    If ``target`` is given, the views are also written there so other sessions can read them.
    """
    view_dfs = views.build_all_views(open_ledger(spark, source), today)
    published = (
        open_store(spark, target).commit(Change(replace=view_dfs))
        if target
        else view_dfs
    )
    for name in view_dfs:
        published[name].createOrReplaceTempView(name)
    control_columns = {
        "student_financial_summary": "outstanding_balance",
        "department_summary": "total_outstanding",
        "scholarship_summary": "total_awarded",
        "overdue_students": "total_payable",
    }
    return union_all(
        _compute_control_total(spark.table(name), column, "view_name", name)
        for name, column in control_columns.items()
    )


def sql_query(
    spark: SparkSession,
    source: str,
    sql: str = INACTIVE_DEBTORS_SQL,
    arguments: Mapping[str, Any] = INACTIVE_DEBTOR_PARAMS,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Run Spark SQL over the ledger's tables and views. Defaults to the inactive debtors query.

    Each ``:name`` parameter is bound to its value in ``arguments``; values are never parsed as SQL.
    """
    ledger = open_ledger(spark, source)
    for name, df in {
        **ledger,
        **views.build_referenced_views(sql, ledger, today),
    }.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(arguments))


def report_pack(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Write all fifteen reports from one ledger snapshot and return a control total for each."""
    ledger = open_ledger(spark, source)
    report_specs = {
        "financial_kpis": (reports.financial_kpis, "total_fees_expected"),
        "department_ranking": (reports.department_ranking, "total_collected"),
        "top_outstanding": (
            partial(reports.top_outstanding, today=today),
            "outstanding_balance",
        ),
        "merit_candidates": (reports.merit_candidates, "gpa"),
        "monthly_method_trend": (reports.monthly_method_trend, "total_collected"),
        "scholarship_ranking": (reports.scholarship_ranking, "total_awarded"),
        "awardees_with_balance": (reports.awardees_with_balance, "still_outstanding"),
        "semester_collection": (reports.semester_collection, "expected"),
        "payment_method_breakdown": (reports.payment_method_breakdown, "total_amount"),
        "gpa_bracket_coverage": (reports.gpa_bracket_coverage, "total_students"),
        "daily_running_total": (reports.daily_running_total, "daily_total"),
        "gpa_ranking": (reports.gpa_ranking, "overall_rank"),
        "overdue_report": (partial(reports.overdue_report, today=today), "amount_due"),
        "program_net_revenue": (reports.program_net_revenue, "net_revenue"),
        "student_balance_report": (
            reports.student_balance_report,
            "outstanding_balance",
        ),
    }
    report_dfs = run_concurrently(
        spark,
        {name: partial(builder, ledger) for name, (builder, _) in report_specs.items()},
    )
    with reusing(dues_per_student(ledger)):
        committed = open_store(spark, target).commit(Change(replace=report_dfs))
    return union_all(
        _compute_control_total(committed[name], column, "report_name", name)
        for name, (_, column) in report_specs.items()
    )


def dashboard_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all ten chart datasets and the closing summary, then return the summary."""
    ledger = open_ledger(spark, source)
    input_tables = (
        "students",
        "dues",
        "payments",
        "scholarship_applications",
        "scholarships",
    )
    log.info(
        "rows loaded: %s", count_rows({name: ledger[name] for name in input_tables})
    )
    dataset_builders = (
        dashboard.kpi_cards,
        dashboard.department_collection_bands,
        dashboard.department_status_counts,
        dashboard.awards_by_type,
        dashboard.monthly_collections,
        dashboard.gpa_box_stats,
        dashboard.gpa_award_points,
        dashboard.payment_method_share,
        dashboard.program_semester_pivot,
        dashboard.top_defaulters_table,
        dashboard.closing_summary,
    )
    change_set = Change(
        replace={builder.__name__: builder(ledger) for builder in dataset_builders}
    )
    with reusing(change_set.replace["kpi_cards"]), reusing(
        change_set.replace["department_collection_bands"]
    ):
        return open_store(spark, target).commit(change_set)["closing_summary"]


def _load_ledger_and_requests(
    spark: SparkSession,
    source: str,
    feeds: str | None,
    student_ids: Sequence[int] | None,
) -> tuple[Ledger, DataFrame]:
    """Load the ledger and statement requests. The feed is not read if ``student_ids`` is given."""
    ledger = open_ledger(spark, source)
    if student_ids is None:
        return ledger, read_feed(spark, feeds or source, STATEMENT_REQUESTS)
    exploded_ids = explode(lit(list(student_ids)).cast("array<bigint>"))
    return statements.filter_by_students(ledger, student_ids), spark.range(1).select(
        exploded_ids.alias("student_id")
    )


def _compute_control_total(
    df: DataFrame, sum_column: str, name_column: str, name: str
) -> DataFrame:
    return df.agg(
        lit(name).alias(name_column),
        F.count("*").alias("row_count"),
        total(sum_column).alias("control_total"),
    )
