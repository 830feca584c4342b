"""Entry points for audits and analyses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bursar.ledger import Change
from bursar.operators.analysis import (
    audits,
    general_ledger,
    identity,
    places,
    receivables,
    recovery,
    sketches,
)
from bursar.policy import BUSINESS_DATE
from bursar.sources.store import open_store
from bursar.sources.tables import open_ledger


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find mismatches between the paid amounts recorded on dues and the payment receipts."""
    return audits.payment_reconciliation(open_ledger(spark, source))


def billing_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find dues that are mispriced, for the wrong program, duplicated, overpaid or incorrectly marked Paid."""
    return audits.billing_audit(open_ledger(spark, source))


def award_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find approved awards that violate scholarship rules or have an incorrect amount."""
    return audits.award_audit(open_ledger(spark, source))


def suspected_double_payments(
    spark: SparkSession, source: str, within_days: int = 3
) -> DataFrame:
    """Find likely duplicate payments: same student, fee and amount, at most ``within_days`` days apart."""
    return audits.suspected_double_payments(open_ledger(spark, source), within_days)


def receivables_aging(
    spark: SparkSession, source: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Report each department's outstanding balances by age."""
    return receivables.receivables_aging(open_ledger(spark, source), today)


def student_running_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return each student's account entries with a running balance."""
    return receivables.student_running_balance(open_ledger(spark, source))


def month_end_receivables(spark: SparkSession, source: str) -> DataFrame:
    """Report each department's debtors and outstanding debt at each month end."""
    return receivables.month_end_receivables(open_ledger(spark, source))


def collection_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate collections over every combination of department, academic year and status."""
    return receivables.collection_cube(open_ledger(spark, source))


def net_payable_after_aid(spark: SparkSession, source: str) -> DataFrame:
    """Compute the remaining balance of each open due if awards were credited to the student's account."""
    return receivables.net_payable_after_aid(open_ledger(spark, source))


def approx_distinct_payers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct paying students by month and by payment method."""
    return sketches.approx_distinct_payers(open_ledger(spark, source))


def approx_payment_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of the payment amounts."""
    return sketches.approx_payment_quantiles(open_ledger(spark, source))


def approx_frequent_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Find the students and fees that account for a large share of all payments (heavy hitters)."""
    return sketches.approx_frequent_accounts(open_ledger(spark, source))


def student_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster registrations that belong to the same person and total their outstanding debt."""
    return identity.student_identity_clusters(open_ledger(spark, source))


def pending_award_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Propose an allocation of scholarship places to pending applicants, in descending GPA order."""
    return places.pending_award_allocation(open_ledger(spark, source))


def scholarship_take_up(spark: SparkSession, source: str) -> DataFrame:
    """Report application rates among eligible students, to identify scholarships that need advertising."""
    return places.scholarship_take_up(open_ledger(spark, source))


def due_settlement(spark: SparkSession, source: str) -> DataFrame:
    """Compute how many days early or late each due was settled, based on the student's whole account."""
    return recovery.due_settlement(open_ledger(spark, source))


def bad_debt_provision(
    spark: SparkSession,
    source: str,
    today: date = BUSINESS_DATE,
    mature_days: int = 365,
) -> DataFrame:
    """Estimate each department's bad debt provision from historical loss rates."""
    return recovery.bad_debt_provision(open_ledger(spark, source), today, mature_days)


def general_ledger_posting(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the double-entry journal and monthly trial balance, and return the trial balance."""
    store = open_store(spark, target)
    postings = general_ledger.build_journal(open_ledger(spark, source))
    draft = store.draft().commit(
        Change(replace={general_ledger.JOURNAL_TABLE: postings})
    )
    trial_balance = general_ledger.build_trial_balance(
        draft[general_ledger.JOURNAL_TABLE]
    )
    draft = draft.commit(
        Change(replace={general_ledger.TRIAL_BALANCE_TABLE: trial_balance})
    )
    return store.publish(draft.tables)[general_ledger.TRIAL_BALANCE_TABLE]
