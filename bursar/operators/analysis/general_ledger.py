"""Build a double-entry journal and monthly trial balance from the tuition ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    format_string,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from bursar.functions.dates import format_month, month_index
from bursar.functions.money import coalesce_zero, ratio, sum_or_zero
from bursar.ledger import Ledger
from bursar.operators.accounts import get_approved_awards
from bursar.plans.frames import union_all
from bursar.schema import (
    APPLICATIONS,
    DUES,
    FEE_STRUCTURE,
    MONEY_TOTAL,
    PAYMENTS,
    Table,
)

JOURNAL_TABLE = "general_journal"
TRIAL_BALANCE_TABLE = "trial_balance"

# Revenue accounts credited pro rata from each bill. Tuition gets the remainder, absorbing rounding differences.
_FEE_COMPONENT_COLUMNS = {
    "Lab": "lab_fee",
    "Library": "library_fee",
    "Exam": "exam_fee",
}


def build_journal(ledger: Ledger) -> DataFrame:
    """Build journal postings for all bills, fines, receipts and awards.

    The columns are ``source_table, source_id, posted_on, account, debit, credit``. Amounts keep their sign,
    and zero or null amounts produce no posting. Evaluation fails if any source row's postings do not balance.
    """
    list_price = sum(coalesce_zero(name) for name in FEE_STRUCTURE["total_fee"].inputs)
    prices = ledger[FEE_STRUCTURE.name].select(
        "fee_id", *_FEE_COMPONENT_COLUMNS.values(), list_price.alias("listed")
    )
    prorated_fees = {
        fee: coalesce_zero(ratio(col("total_fee") * col(fee), "listed", 20, 2))
        for fee in _FEE_COMPONENT_COLUMNS.values()
    }
    bill_postings = _build_postings(
        ledger[DUES.name].join(prices, "fee_id", "left").withColumns(prorated_fees),
        DUES,
        col("due_date"),
        _journal_entry("Receivable", debit="total_fee"),
        *(
            _journal_entry(account, credit=fee)
            for account, fee in _FEE_COMPONENT_COLUMNS.items()
        ),
        _journal_entry("Tuition", credit=" - ".join(["total_fee", *prorated_fees])),
        _journal_entry("Receivable", debit="late_fine"),
        _journal_entry("Fines", credit="late_fine"),
    )
    receipt_postings = _build_postings(
        ledger[PAYMENTS.name],
        PAYMENTS,
        col("payment_date"),
        _journal_entry(col("payment_method"), debit="amount_paid"),
        _journal_entry("Receivable", credit="amount_paid"),
    )
    award_postings = _build_postings(
        get_approved_awards(ledger),
        APPLICATIONS,
        coalesce("approved_date", "applied_date"),
        _journal_entry("Scholarships", debit="awarded_amount"),
        _journal_entry("Awards Payable", credit="awarded_amount"),
    )
    return union_all([bill_postings, receipt_postings, award_postings])


def build_trial_balance(postings: DataFrame) -> DataFrame:
    """Return debits, credits and closing balance by month and account. Window partitions hold one row per month."""
    running_balance = F.sum(col("debits") - col("credits")).over(
        Window.partitionBy("account").orderBy("month")
    )
    return (
        postings.groupBy(month_index("posted_on").alias("month"), "account")
        .agg(
            sum_or_zero("debit").alias("debits"), sum_or_zero("credit").alias("credits")
        )
        .select(
            format_month("month").alias("ledger_month"),
            "account",
            "debits",
            "credits",
            running_balance.cast(MONEY_TOTAL).alias("closing_balance"),
        )
    )


def _journal_entry(
    account: Column | str, debit: str = "0", credit: str = "0"
) -> Column:
    amount_exprs = {"debit": debit, "credit": credit}
    amounts = (
        coalesce_zero(expr(sql)).cast(MONEY_TOTAL).alias(side)
        for side, sql in amount_exprs.items()
    )
    return struct(lit(account).alias("account"), *amounts)


def _build_postings(
    df: DataFrame, table: Table, posting_date: Column, *entries: Column
) -> DataFrame:
    is_balanced = sum(entry["debit"] - entry["credit"] for entry in entries) == 0
    unbalanced_error = raise_error(
        format_string(f"the postings of {table.name} %d do not balance", table.id)
    )
    return df.select(
        lit(table.name).alias("source_table"),
        col(table.id).alias("source_id"),
        posting_date.alias("posted_on"),
        inline(when(is_balanced, array(*entries)).otherwise(unbalanced_error)),
    ).filter("debit != 0 OR credit != 0")
