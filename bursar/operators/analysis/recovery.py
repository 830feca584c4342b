"""Recovery reports: time to settle dues and bad debt provisions for open receivables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from bursar import policy
from bursar.functions.money import percent, total
from bursar.functions.text import quote_literal
from bursar.ledger import Ledger
from bursar.operators.analysis.receivables import receivables_aging
from bursar.plans.frames import union_all
from bursar.plans.running import OrderedGroups, preceding_sum, preceding_last_value
from bursar.plans.workspace import materialize
from bursar.schema import BILL_KEY, MONEY_TOTAL


def due_settlement(ledger: Ledger) -> DataFrame:
    """Find the settlement date of each positive due, allocating payments oldest due first (FIFO).

    A due is settled once the student's cumulative payments reach their cumulative charges through
    that due. Dues and daily payments are unioned and sorted by running total, descending, so the
    nearest preceding payment row gives the settlement date. This avoids a dues-to-payments range join.
    """
    dues = (
        ledger["dues"]
        .filter("total_fee > 0")
        .select("due_id", "student_id", "due_date", "total_fee")
    )
    charges = (
        OrderedGroups(dues, ["student_id"], ["due_date", "due_id"])
        .look_back(dues, charged_before=preceding_sum("total_fee"))
        .selectExpr(
            *dues.columns,
            "-(charged_before + total_fee) AS largest_first",
            "true AS is_due",
        )
    )
    cumulative_paid = F.sum("paid").over(
        Window.partitionBy("student_id").orderBy("payment_date")
    )
    daily_payments = (
        ledger["payments"]
        .groupBy("student_id", "payment_date")
        .agg(F.sum("amount_paid").alias("paid"))
        .withColumns({"largest_first": -cumulative_paid, "is_due": lit(False)})
        .drop("paid")
    )
    running_totals = materialize(union_all([charges, daily_payments]))
    return (
        OrderedGroups(running_totals, ["student_id"], ["largest_first", "is_due"])
        .look_back(running_totals, settled_on=preceding_last_value("payment_date"))
        .filter("is_due")
        .selectExpr(
            *dues.columns,
            "settled_on",
            "datediff(settled_on, due_date) AS days_to_settle",
        )
    )


def bad_debt_provision(ledger: Ledger, today: date, mature_days: int) -> DataFrame:
    """Compute the expected loss rate and provision for each department and aging bucket.

    The loss rate is estimated from bills at least ``mature_days`` past due: their current unpaid
    amount divided by their exposure on entering the bucket. It is null if the bucket had no exposure.
    """
    # Payments that count at bucket entry: none for the youngest bucket, else those before its first day.
    paid_filters = {policy.YOUNGEST_AGE_BUCKET: "false"}
    paid_filters |= {
        name: f"datediff(payment_date, due_date) < {day}"
        for day, name in policy.AGE_BUCKETS
    }

    def unpaid_sql(condition: str) -> str:
        return f"greatest(billed - sum(IF({condition}, paid, 0)), 0)"

    mature_bills = (
        ledger["dues"]
        .groupBy(*BILL_KEY)
        .agg(F.sum("total_fee").alias("billed"), F.max("due_date").alias("due_date"))
        .filter(col("due_date") <= today - timedelta(days=mature_days))
    )
    daily_payments = (
        ledger["payments"]
        .filter(col("payment_date") <= today)
        .groupBy(*BILL_KEY, "payment_date")
        .agg(F.sum("amount_paid").alias("paid"))
    )
    exposures = ", ".join(
        f"{quote_literal(name)}, {unpaid_sql(condition)}"
        for name, condition in paid_filters.items()
    )
    loss_rates = (
        mature_bills.join(daily_payments, BILL_KEY, "left")
        .groupBy(*BILL_KEY, "billed")
        .agg(
            expr(f"{unpaid_sql('paid IS NOT NULL')} AS lost"),
            expr(f"map({exposures}) AS exposures"),
        )
        .selectExpr("lost", "explode(exposures) AS (age_bucket, exposed)")
        .groupBy("age_bucket")
        .agg(percent(total("lost"), total("exposed"), 5, 2).alias("loss_rate_pct"))
    )
    return (
        receivables_aging(ledger, today)
        .join(loss_rates, "age_bucket", "left")
        .selectExpr(
            "department",
            "age_bucket",
            "outstanding",
            "loss_rate_pct",
            f"CAST(outstanding * loss_rate_pct * 0.01 AS {MONEY_TOTAL}) AS provision",
        )
    )
