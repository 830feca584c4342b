"""Ledger integrity checks on typed rows. Parquet does not enforce constraints, so these jobs do."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bursar.functions.rules import (
    ColumnRuleSql,
    violated_rule_sql,
    key_name_sql,
    unique_keys_sql,
)
from bursar.functions.text import canonical_choice_sql, quote_literal
from bursar.ledger import Ledger, highest_id
from bursar.plans.frames import run_concurrently, repartition_for_skew_join, union_all
from bursar.plans.numbering import add_row_numbers
from bursar.schema import CHILD_TABLES, LEDGER_TABLES, PARENT_TABLES, Table


def with_next_ids(
    ledger: Ledger, lines: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Add a sequential ``new_id`` in ``line_id`` order, starting after each ``target_table``'s max id."""
    max_ids = run_concurrently(
        lines.sparkSession,
        {t.name: partial(highest_id, ledger, t.name) for t in tables},
    )
    max_id_cases = " ".join(
        f"WHEN {quote_literal(name)} THEN {max_id}L" for name, max_id in max_ids.items()
    )
    return add_row_numbers(
        lines, ["line_id"], "place", within=["target_table"]
    ).selectExpr(
        *lines.columns, f"CASE target_table {max_id_cases} END + place AS new_id"
    )


def get_stored_unique_keys(
    ledger: Ledger, tables: Sequence[Table] = LEDGER_TABLES
) -> DataFrame:
    """Return ``(table_name, row_id, key)`` for every unique key of every stored row."""
    return union_all(
        _select_with_row_ids(ledger, table, f"explode({unique_keys_sql(table)}) AS key")
        for table in tables
        if table.unique
    )


def with_missing_parents(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Add ``missing_parents``, an array of the row's foreign keys with no matching stored parent.

    Each element is a struct of ``column_name`` and ``missing_id``. Null foreign keys are ignored.
    """
    columns, checks = df.columns, []
    for parent in PARENT_TABLES:
        if parent.id in columns:
            parent_ids = ledger[parent.name].selectExpr(
                parent.id, f"true AS has_{parent.id}"
            )
            df = df.join(
                repartition_for_skew_join(parent_ids, parent.id), parent.id, "left"
            )
            checks.append(
                f"IF({parent.id} IS NOT NULL AND has_{parent.id} IS NULL,"
                f" struct({quote_literal(parent.id)} AS column_name, {parent.id} AS missing_id), NULL)"
            )
    return df.selectExpr(
        *columns, f"array_compact(array({', '.join(checks)})) AS missing_parents"
    )


def get_stored_child_rows(ledger: Ledger) -> DataFrame:
    """Return ``table_name``, ``row_id`` and the foreign keys of every row in the child tables."""
    return union_all(
        _select_with_row_ids(
            ledger, table, *(field.name for field in table.foreign_keys)
        )
        for table in CHILD_TABLES
    )


def find_rule_violations(ledger: Ledger) -> DataFrame:
    """Return ``(table_name, row_id, subject, broken_rule)`` for every violation in the stored rows.

    ``subject`` is a column name, or a key name for the ``unique`` rule, which flags every duplicate
    except the row with the lowest id. The ``parent`` rule flags foreign keys with no matching row.
    """
    keys = get_stored_unique_keys(ledger).filter("key IS NOT NULL")
    duplicate_keys = (
        keys.groupBy("key")
        .agg(expr("min(row_id) AS first_id"), expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    duplicates = (
        keys.join(repartition_for_skew_join(duplicate_keys, "key"), "key")
        .filter("row_id > first_id")
        .selectExpr(
            "table_name",
            "row_id",
            f"{key_name_sql('key')} AS subject",
            "'unique' AS broken_rule",
        )
    )
    orphans = with_missing_parents(get_stored_child_rows(ledger), ledger).selectExpr(
        "table_name",
        "row_id",
        "explode(missing_parents.column_name) AS subject",
        "'parent' AS broken_rule",
    )
    return union_all(
        [
            *(_find_column_violations(ledger, table) for table in LEDGER_TABLES),
            duplicates,
            orphans,
        ]
    )


def _find_column_violations(ledger: Ledger, table: Table) -> DataFrame:
    checks = []
    for field in table.fields:
        value = (
            canonical_choice_sql(field.name, field.choices)
            if field.choices
            else field.name
        )
        checks.append(
            f"{quote_literal(field.name)}, {violated_rule_sql(ColumnRuleSql.of(field), field.name, value)}"
        )
    stack_sql = f"stack({len(checks)}, {', '.join(checks)}) AS (subject, broken_rule)"
    return _select_with_row_ids(ledger, table, stack_sql).filter(
        "broken_rule IS NOT NULL"
    )


def _select_with_row_ids(ledger: Ledger, table: Table, *exprs: str) -> DataFrame:
    return ledger[table.name].selectExpr(
        f"{quote_literal(table.name)} AS table_name", f"{table.id} AS row_id", *exprs
    )
