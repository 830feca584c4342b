"""Receivables reports: aging, balances over time, department rollups and net payable after aid."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lag,
    lead,
    sequence,
    when,
)

from bursar import policy
from bursar.functions.dates import days_since, format_month, month_index
from bursar.functions.labels import bucketize
from bursar.functions.money import coalesce_zero, percent, total, sum_or_zero
from bursar.ledger import Ledger
from bursar.operators.accounts import get_approved_awards
from bursar.plans.frames import repartition_for_skew_join, union_all
from bursar.plans.running import OrderedGroups, preceding_count, preceding_sum
from bursar.schema import MONEY, MONEY_TOTAL


def receivables_aging(ledger: Ledger, today: date) -> DataFrame:
    """Aggregate positive balances by department and aging bucket (days past due)."""
    age_bucket = bucketize("age", policy.AGE_BUCKETS, policy.YOUNGEST_AGE_BUCKET)
    department_total = F.sum("outstanding").over(Window.partitionBy("department"))
    return (
        ledger["dues"]
        .filter("balance > 0")
        .withColumn("age", days_since("due_date", today))
        .groupBy("student_id", age_bucket.alias("age_bucket"))
        .agg(
            count("*").alias("dues"),
            F.sum("balance").alias("owed"),
            F.sum("late_fine").alias("fined"),
        )
        .join(ledger["students"], "student_id")
        .groupBy("department", "age_bucket")
        .agg(
            F.sum("dues").alias("due_count"),
            count("*").alias("student_count"),
            total("owed").alias("outstanding"),
            sum_or_zero("fined").alias("fines"),
        )
        .withColumn("share_pct", percent("outstanding", department_total, 4, 1))
    )


def _build_account_entries(ledger: Ledger) -> DataFrame:
    """Union dues (as charges on their due date) with payments (as negative amounts)."""
    return union_all(
        [
            ledger["dues"].selectExpr(
                "'CHARGE' AS entry_type",
                "due_id AS entry_id",
                "student_id",
                "due_date AS entry_date",
                "total_fee AS amount",
            ),
            ledger["payments"].selectExpr(
                "'PAYMENT' AS entry_type",
                "payment_id AS entry_id",
                "student_id",
                "payment_date AS entry_date",
                "-amount_paid AS amount",
            ),
        ]
    )


def student_running_balance(ledger: Ledger) -> DataFrame:
    """Compute each student's running balance by date, with charges before same-day payments."""
    entries = _build_account_entries(ledger)
    student_groups = OrderedGroups(
        entries, ["student_id"], ["entry_date", "entry_type", "entry_id"]
    )
    return student_groups.look_back(
        entries,
        entries_before=preceding_count(),
        brought_forward=preceding_sum("amount"),
    ).selectExpr(
        "entry_type",
        "entry_id",
        "student_id",
        "entries_before + 1 AS entry_no",
        "entry_date",
        "amount",
        f"CAST(brought_forward + amount AS {MONEY_TOTAL}) AS running_balance",
    )


def month_end_receivables(ledger: Ledger) -> DataFrame:
    """Compute billed, collected and month-end receivable amounts per department and month.

    Only students with a positive balance count toward the receivable. To avoid a row for every student
    and month, debt deltas are computed only for months with entries, then accumulated per department.
    """
    running_balance = F.sum("net").over(
        Window.partitionBy("student_id").orderBy("month")
    )
    student_months = (
        _build_account_entries(ledger)
        .groupBy("student_id", month_index("entry_date").alias("month"))
        .agg(
            expr("sum(IF(entry_type = 'CHARGE', amount, 0.00)) AS charged"),
            expr("sum(amount) AS net"),
        )
        .withColumn("position", running_balance)
    )
    department_months = (
        ledger["students"]
        .join(student_months, "student_id", "left")
        .groupBy("department", "month")
        .agg(
            sum_or_zero("charged").alias("billed"),
            sum_or_zero(expr("charged - net")).alias("collected"),
            expr(
                "count_if(position > 0) - count_if(position - net > 0) AS new_debtors"
            ),
            expr(
                "sum(greatest(position, 0) - greatest(position - net, 0)) AS new_debt"
            ),
        )
    )
    cumulative_window = Window.partitionBy("department").orderBy("month")
    return _fill_missing_months(department_months, "department").select(
        "department",
        format_month("month").alias("ledger_month"),
        coalesce_zero("billed").alias("billed"),
        coalesce_zero("collected").alias("collected"),
        coalesce_zero(F.sum("new_debtors").over(cumulative_window)).alias(
            "students_owing"
        ),
        coalesce_zero(F.sum("new_debt").over(cumulative_window))
        .cast(MONEY_TOTAL)
        .alias("receivable"),
    )


def _fill_missing_months(monthly_df: DataFrame, series_col: str) -> DataFrame:
    """Gap-fill each series over the global month range, with null metrics in the added rows.

    Each row is exploded to cover the missing months before it, and a series' last row also covers
    those after it. A series with no data must appear in the input as one row with a null month.
    """
    global_window = Window.partitionBy()
    series_window = Window.partitionBy(series_col).orderBy("month")
    start = coalesce(
        lag("month").over(series_window) + 1, F.min("month").over(global_window)
    )
    is_last = isnull(lead("month").over(series_window))
    end = when(is_last, F.max("month").over(global_window)).otherwise(col("month"))
    metric_cols = [
        name for name in monthly_df.columns if name not in (series_col, "month")
    ]
    return (
        monthly_df.withColumn("span", sequence(start, end))
        .withColumn("each_month", explode("span"))
        .selectExpr(
            series_col,
            "each_month AS month",
            *(
                f"IF(each_month = month, {name}, NULL) AS {name}"
                for name in metric_cols
            ),
        )
    )


def collection_cube(ledger: Ledger) -> DataFrame:
    """Cube dues by department, academic year and status, labeling subtotals ``ALL``.

    Distinct student counts are not additive across years or statuses, so one row per student is
    flagged for each subtotal and the flags are summed instead. This lets the cube expand a small
    pre-aggregated result rather than every due.
    """
    amount_cols = {
        "total_expected": "total_fee",
        "total_collected": "amount_paid",
        "total_outstanding": "balance",
        "total_fines": "late_fine",
    }
    sums = [
        F.sum("due_count").alias("due_count"),
        *(sum_or_zero(name).alias(name) for name in amount_cols),
    ]
    dimensions = ["department", "academic_year", "status"]

    def is_partition_min(column: str, *partition_cols: str) -> Column:
        return col(column) == F.min(column).over(
            Window.partitionBy("student_id", *partition_cols)
        )

    student_count_sql = """
        CASE WHEN grouping(academic_year) = 0 AND grouping(status) = 0 THEN sum(in_cell)
             WHEN grouping(academic_year) = 0 THEN sum(in_year)
             WHEN grouping(status) = 0 THEN sum(in_status)
             ELSE sum(in_all) END
    """
    return (
        ledger["dues"]
        .join(ledger["fee_structure"].select("fee_id", "academic_year"), "fee_id")
        .groupBy(
            "student_id", "academic_year", expr("coalesce(status, 'Unknown') AS status")
        )
        .agg(
            count("*").alias("due_count"),
            *(F.sum(c).alias(name) for name, c in amount_cols.items()),
        )
        .withColumns(
            {
                "is_first_year": is_partition_min("academic_year"),
                "stands_for_year": is_partition_min("status", "academic_year"),
                "stands_for_status": is_partition_min("academic_year", "status"),
            }
        )
        .join(ledger["students"].select("student_id", "department"), "student_id")
        .groupBy(*dimensions)
        .agg(
            *sums,
            expr("count(*) AS in_cell"),
            expr("count_if(stands_for_year) AS in_year"),
            expr("count_if(stands_for_status) AS in_status"),
            expr("count_if(stands_for_year AND is_first_year) AS in_all"),
        )
        .cube(*dimensions)
        .agg(*sums, expr(student_count_sql).alias("student_count"))
        .select(*dimensions, "due_count", "student_count", *amount_cols)
        .fillna("ALL", dimensions)
    )


def net_payable_after_aid(ledger: Ledger) -> DataFrame:
    """Compute the net payable on each open due after allocating approved awards oldest due first."""
    credits = (
        get_approved_awards(ledger)
        .filter("awarded_amount > 0")
        .groupBy("student_id")
        .agg(F.sum("awarded_amount").alias("credit"))
    )
    open_dues = ledger["dues"].filter("balance > 0")
    student_groups = OrderedGroups(open_dues, ["student_id"], ["due_date", "due_id"])
    with_prior_balance = student_groups.look_back(
        open_dues, owed_before=preceding_sum("balance")
    )
    available_credit_sql = "greatest(credit - owed_before, 0)"
    return (
        with_prior_balance.join(
            repartition_for_skew_join(credits, "student_id"), "student_id", "left"
        )
        .withColumn(
            "aid_applied",
            expr(f"CAST(least(balance, {available_credit_sql}) AS {MONEY})"),
        )
        .selectExpr(
            "due_id",
            "student_id",
            "due_date",
            "balance",
            "aid_applied",
            f"CAST(balance - aid_applied AS {MONEY}) AS net_payable",
            f"CAST({available_credit_sql} - aid_applied AS {MONEY_TOTAL}) AS credit_left",
        )
    )
