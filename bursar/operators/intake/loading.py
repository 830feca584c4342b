"""Validate raw lines and load them into the ledger.

Each line gets the first outcome that applies:

- ``MALFORMED``: its target is not a ledger table, or its payload is not a single JSON object.
- ``INVALID``: it violates a column constraint.
- ``ORPHAN``: it references a parent row that did not exist before the load.
- ``DUPLICATE``: it shares a unique key with a stored row, or with an earlier line that passed the above checks.
- ``INSERTED``.

Loaded payments are a historical backfill, so they do not update any dues.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from bursar.functions.labels import first_matching_label
from bursar.ledger import Change, Ledger
from bursar.operators.intake import integrity
from bursar.operators.intake.lines import (
    find_line_violations,
    parse,
    value_sql,
    with_unique_keys,
    with_parent_ids,
)
from bursar.operators.rows import to_table_rows, prefilter_by_keys
from bursar.plans.frames import semi_join, repartition_for_skew_join, union_all
from bursar.plans.sieve import BloomFilter
from bursar.plans.workspace import materialize
from bursar.schema import LEDGER_TABLES, Table

JOURNAL = "load_outcomes"
QUARANTINE_TABLE = "load_quarantine"

_LINE_COLUMNS = ("line_id", "statement_id", "target_table")


@dataclass(frozen=True)
class ClassifiedLines:
    """Raw ``lines`` for ``tables``, their ``parsed`` form, and each line's outcome and keys in ``decisions``."""

    tables: Sequence[Table]
    lines: DataFrame
    parsed: DataFrame
    decisions: DataFrame

    def keys_of_duplicates(self) -> DataFrame:
        """Return the keys of duplicate lines, which later lines must not reuse even if they are never stored.

        Duplicates with a single key are skipped, since that key is already taken.
        """
        duplicates = self.decisions.filter("outcome = 'DUPLICATE' AND size(keys) > 1")
        return duplicates.selectExpr("explode(keys) AS key").distinct()


def load_lines(
    ledger: Ledger,
    lines: DataFrame,
    today: date,
    tables: Sequence[Table] = LEDGER_TABLES,
) -> Change:
    """Append valid lines and quarantine the rest. ``lines`` must not target ledger tables outside ``tables``."""
    return store_lines(ledger, classify_lines(ledger, lines, tables), today)


def load_statements(
    ledger: Ledger, lines: DataFrame, today: date, feed: DataFrame
) -> Change:
    """Like :func:`load_lines`, but quarantine the whole statement if any of its lines is rejected.

    ``lines`` is the subset of ``feed`` not yet in the journal. Journaled lines also count: a rejected
    one fails its statement. If another job has already stored a line, its statement can no longer load
    atomically, so the remaining valid lines are rejected as ``PARTLY_STORED``.
    """
    classified = classify_lines(ledger, lines)
    failed_statements = classified.decisions.filter("outcome != 'INSERTED'").select(
        "statement_id"
    )
    if JOURNAL in ledger:
        journaled = semi_join(ledger[JOURNAL], feed, "line_id").groupBy("statement_id")
        journaled = materialize(
            journaled.agg(expr("count(new_id) > 0 AS is_broken_up"))
        )
        outcome = expr(
            "IF(is_broken_up AND outcome = 'INSERTED', 'PARTLY_STORED', outcome)"
        )
        decisions = classified.decisions.join(
            journaled, "statement_id", "left"
        ).withColumn("outcome", outcome)
        classified = replace(classified, decisions=decisions)
        failed_statements = failed_statements.union(journaled.select("statement_id"))
    return store_lines(ledger, classified, today, failed_statements)


def classify_lines(
    ledger: Ledger,
    lines: DataFrame,
    tables: Sequence[Table] = LEDGER_TABLES,
    parents: Ledger | None = None,
    held_keys: DataFrame | None = None,
) -> ClassifiedLines:
    """Assign an outcome to every line.

    For a multi-batch load, pass a snapshot of the parent tables from the start of the load as
    ``parents``, and the keys of duplicates from earlier batches as ``held_keys``.
    """
    parsed = materialize(parse(lines))
    validated = materialize(
        validate_lines(parsed, ledger if parents is None else parents)
    )
    incoming_keys = validated.filter("fault IS NULL").selectExpr(
        "line_id", "explode(keys) AS key"
    )
    existing_keys = integrity.get_stored_unique_keys(ledger, tables).select("key")
    if held_keys is not None:
        existing_keys = existing_keys.unionByName(held_keys)
    new_key_counts = (
        incoming_keys.groupBy("key")
        .agg(expr("min(line_id) AS line_id"))
        .join(
            BloomFilter(incoming_keys, "key").passed(existing_keys, "key"),
            "key",
            "left_anti",
        )
        .groupBy("line_id")
        .agg(expr("count(*) AS keys_won"))
    )
    dedup_outcome_sql = (
        "IF(coalesce(keys_won, 0) = size(keys), 'INSERTED', 'DUPLICATE')"
    )
    decisions = validated.join(new_key_counts, "line_id", "left").selectExpr(
        *_LINE_COLUMNS, f"coalesce(fault, {dedup_outcome_sql}) AS outcome", "keys"
    )
    return ClassifiedLines(tables, lines, parsed, materialize(decisions))


def store_lines(
    ledger: Ledger,
    classified: ClassifiedLines,
    today: date,
    failed_statements: DataFrame | None = None,
) -> Change:
    """Route each classified line to its target table or the quarantine, and journal every outcome."""
    decisions = classified.decisions.select(*_LINE_COLUMNS, "outcome")
    if failed_statements is not None:
        failed_ids = repartition_for_skew_join(
            failed_statements.distinct(), "statement_id"
        )
        accepted = decisions.join(failed_ids, "statement_id", "left_anti")
        rejected = decisions.join(failed_ids, "statement_id", "left_semi")
    else:
        accepted = decisions.filter("outcome = 'INSERTED'")
        rejected = decisions.filter("outcome != 'INSERTED'")
    accepted = materialize(integrity.with_next_ids(ledger, accepted, classified.tables))

    def build_new_rows(table: Table) -> DataFrame:
        targets_table = col("target_table") == table.name
        columns = (f"{value_sql(table, f.name)} AS {f.name}" for f in table.supplied)
        rows = classified.parsed.filter(targets_table).join(
            accepted.filter(targets_table), "line_id"
        )
        return to_table_rows(
            rows.selectExpr(f"new_id AS {table.id}", *columns), table, today
        )

    return Change(
        append={
            **{table.name: build_new_rows(table) for table in classified.tables},
            JOURNAL: union_all([accepted, rejected]).select(
                *_LINE_COLUMNS, "outcome", "new_id"
            ),
            QUARANTINE_TABLE: classified.lines.join(
                rejected.select("line_id", "outcome"), "line_id"
            ),
        }
    )


def summarize_statements(outcomes: DataFrame) -> DataFrame:
    """Summarize the journal per statement: line counts, commit status and the first bad line, if any."""
    bad_line_sql = "IF(outcome != 'INSERTED', line_id, NULL)"
    return outcomes.groupBy("statement_id").agg(
        expr("count(*) AS line_count"),
        expr(f"count({bad_line_sql}) AS bad_lines"),
        expr(f"count({bad_line_sql}) = 0 AS is_committed"),
        expr("count(new_id) AS rows_stored"),
        expr(f"min({bad_line_sql}) AS first_bad_line_id"),
        expr(f"min_by(outcome, {bad_line_sql}) AS first_error"),
    )


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return line counts and ID ranges per table and outcome. Malformed lines are grouped under ``*``."""
    target_table = expr("IF(outcome = 'MALFORMED', '*', target_table) AS target_table")
    return outcomes.groupBy(target_table, "outcome").agg(
        expr("count(*) AS line_count"),
        expr("min(line_id) AS first_line_id"),
        expr("max(line_id) AS last_line_id"),
        expr("min(new_id) AS min_new_id"),
        expr("max(new_id) AS max_new_id"),
    )


def validate_lines(parsed: DataFrame, parents: Ledger) -> DataFrame:
    """Return each line's unique ``keys`` and validation error (``fault``), independent of other lines."""
    invalid = (
        find_line_violations(parsed)
        .selectExpr("line_id", "true AS breaks_a_rule")
        .distinct()
    )
    keyed_lines = with_parent_ids(with_unique_keys(parsed)).drop("members")
    parent_tables = ChainMap(
        {"students": prefilter_by_keys(parents, "students", keyed_lines, "student_id")},
        parents,
    )
    error_label = first_matching_label(
        {
            "MALFORMED": "line_table IS NULL",
            "INVALID": "breaks_a_rule",
            "ORPHAN": "size(missing_parents) > 0",
        }
    )
    return (
        integrity.with_missing_parents(keyed_lines, parent_tables)
        .join(invalid, "line_id", "left")
        .select(*_LINE_COLUMNS, error_label.alias("fault"), "keys")
    )
