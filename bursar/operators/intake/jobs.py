"""Entry points for building, loading, validating and deleting from the ledger.

Feeds are read from the ``feeds`` directory, which defaults to ``source``. For ``target``, see
:func:`bursar.sources.tables.open_for_update`.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from bursar.functions.money import total
from bursar.ledger import Change
from bursar.operators.intake import (
    checks,
    deletion,
    integrity,
    loading,
    merging,
    receipts,
)
from bursar.operators.rows import with_computed_columns
from bursar.plans.frames import union_all
from bursar.policy import BUSINESS_DATE
from bursar.schema import DELETE_REQUESTS, LEDGER_TABLES, LOAD_LINES, STUDENTS
from bursar.sources.journal import get_outcomes, post_idempotently
from bursar.sources.tables import empty_ledger, open_for_update, open_ledger, read_feed

log = logging.getLogger(__name__)

RULE_VIOLATIONS_TABLE = "rule_breaks"

# The column summed as each table's control total, used to reconcile a copy with its source.
CONTROL_COLUMNS = {
    "students": "gpa",
    "fee_structure": "total_fee",
    "scholarships": "coverage_percent",
    "dues": "balance",
    "payments": "amount_paid",
    "scholarship_applications": "awarded_amount",
}


def ledger_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build a new ledger from six exported tables and return summary statistics per stored table.

    All rows are kept and computed columns are recalculated. Rule violations are recorded
    in the ``rule_breaks`` table.
    """
    export = open_ledger(spark, source)
    tables = {t.name: with_computed_columns(export[t.name], t) for t in LEDGER_TABLES}
    target_ledger = empty_ledger(spark, target)
    staged = target_ledger.draft().commit(Change(append=tables))
    validated = staged.commit(
        Change(replace={RULE_VIOLATIONS_TABLE: integrity.find_rule_violations(staged)})
    )
    ledger = target_ledger.publish(validated.tables)

    orphan_counts = {}
    for table_name, rule, row_count in (
        ledger[RULE_VIOLATIONS_TABLE]
        .groupBy("table_name", "broken_rule")
        .agg(count_distinct("row_id"))
        .collect()
    ):
        log.warning("%d rows of %s break the rule '%s'", row_count, table_name, rule)
        if rule == "parent":
            orphan_counts[table_name] = row_count
    return union_all(
        ledger[table.name].agg(
            lit(table.name).alias("table_name"),
            lit(len(ledger[table.name].columns)).alias("column_count"),
            count("*").alias("row_count"),
            F.max(table.id).alias("max_id"),
            lit(orphan_counts.get(table.name, 0)).cast("bigint").alias("orphan_rows"),
            total(CONTROL_COLUMNS[table.name]).alias("control_total"),
        )
        for table in LEDGER_TABLES
    )


def bulk_insert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Insert valid load lines and quarantine the rest; return each line's outcome and id."""
    lines = read_feed(spark, feeds or source, LOAD_LINES)
    load_fn = partial(loading.load_lines, today=today)
    ledger = post_idempotently(
        open_for_update(spark, source, target), loading.JOURNAL, lines, load_fn
    )
    return get_outcomes(ledger, loading.JOURNAL, lines).drop("statement_id")


def bulk_insert_atomic(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Insert only the statements whose lines are all valid; return each statement's outcome."""
    lines = read_feed(spark, feeds or source, LOAD_LINES)
    load_fn = partial(loading.load_statements, today=today, feed=lines)
    ledger = post_idempotently(
        open_for_update(spark, source, target), loading.JOURNAL, lines, load_fn
    )
    return loading.summarize_statements(get_outcomes(ledger, loading.JOURNAL, lines))


def enrol_students(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Load only the student lines; return all students, with the source ``line_id`` for new ones."""
    lines = read_feed(spark, feeds or source, LOAD_LINES).filter(
        "target_table = 'students'"
    )
    load_fn = partial(loading.load_lines, today=today, tables=[STUDENTS])
    ledger = post_idempotently(
        open_for_update(spark, source, target), loading.JOURNAL, lines, load_fn
    )
    enrolled = get_outcomes(ledger, loading.JOURNAL, lines).selectExpr(
        "new_id AS student_id", "line_id"
    )
    return ledger["students"].join(enrolled, "student_id", "left")


def import_receipts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Load only the payment lines and sync the statuses of their dues; return each line's outcome."""
    lines = read_feed(spark, feeds or source, LOAD_LINES).filter(
        "target_table = 'payments'"
    )
    load_fn = partial(receipts.import_receipts, today=today)
    ledger = post_idempotently(
        open_for_update(spark, source, target), receipts.JOURNAL, lines, load_fn
    )
    return get_outcomes(ledger, receipts.JOURNAL, lines)


def merge_student_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge duplicate registrations into one account per person; return a summary of every account."""
    ledger = open_for_update(spark, source, target)
    return merging.summarize_merged_accounts(
        ledger.commit(merging.merge_students(ledger))
    )


def delete_rows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: str | None = None,
) -> DataFrame:
    """Cascade-delete the requested students, and delete requested fees and scholarships if unreferenced."""
    requests = read_feed(spark, feeds or source, DELETE_REQUESTS)
    ledger = open_for_update(spark, source, target)
    ledger = post_idempotently(
        ledger, deletion.JOURNAL_TABLE, requests, deletion.delete_rows
    )
    return deletion.get_request_outcomes(ledger, requests)


def apply_defaults(
    spark: SparkSession, source: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Report which load line values were supplied and which would be defaulted."""
    return checks.apply_defaults(read_feed(spark, source, LOAD_LINES), today)


def generated_columns(spark: SparkSession, source: str) -> DataFrame:
    """Report the computed fee total or due balance for each load line."""
    return checks.generated_columns(read_feed(spark, source, LOAD_LINES))


def check_rows(spark: SparkSession, source: str) -> DataFrame:
    """Report validation errors by load line, column and violated rule."""
    return checks.check_rows(read_feed(spark, source, LOAD_LINES))


def assign_keys(
    spark: SparkSession, source: str, feeds: str | None = None
) -> DataFrame:
    """Assign deterministic sequential ids to the load lines, starting after each table's max id."""
    lines = read_feed(spark, feeds or source, LOAD_LINES)
    return checks.assign_keys(open_ledger(spark, source), lines)


def check_unique(
    spark: SparkSession, source: str, feeds: str | None = None
) -> DataFrame:
    """Report load lines that violate a unique key, and the rows or lines they conflict with."""
    lines = read_feed(spark, feeds or source, LOAD_LINES)
    return checks.check_unique(open_ledger(spark, source), lines)


def check_references(
    spark: SparkSession, source: str, feeds: str | None = None
) -> DataFrame:
    """Report stored rows and load lines that reference a missing student, fee or scholarship."""
    lines = read_feed(spark, feeds or source, LOAD_LINES)
    return checks.check_references(open_ledger(spark, source), lines)
