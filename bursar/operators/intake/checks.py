"""Dry-run reports for each load step, used to validate a feed before anything is written."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from bursar.functions.rules import key_name_sql
from bursar.functions.text import quote_literal
from bursar.ledger import Ledger
from bursar.operators.intake import integrity
from bursar.operators.intake.lines import (
    explode_cells,
    find_line_violations,
    json_field_text_sql,
    parse,
    case_by_table_sql,
    with_unique_keys,
    with_parent_ids,
)
from bursar.plans.frames import semi_join, repartition_for_skew_join, union_all
from bursar.plans.workspace import materialize
from bursar.schema import CHILD_TABLES, LEDGER_TABLES, MONEY, TABLES_BY_NAME


def apply_defaults(lines: DataFrame, today: date) -> DataFrame:
    """Return the text value and a ``defaulted`` flag per well-formed line and column with a default."""
    defaults_by_table = {}
    for table in LEDGER_TABLES:
        defaults = [
            (f.name, f.default, True) for f in table.supplied if f.default is not None
        ]
        defaults += [(f.name, f"{today} 00:00:00", False) for f in table.stamps]
        structs = (
            f"struct({quote_literal(name)}, {quote_literal(text)}, {settable})"
            for name, text, settable in defaults
        )
        defaults_by_table[table.name] = f"array({', '.join(structs)})"
    return (
        parse(lines)
        .selectExpr(
            "*",
            f"inline({case_by_table_sql(defaults_by_table)}) AS (name, fallback, can_be_sent)",
        )
        .selectExpr(
            "line_id",
            "name AS column_name",
            "target_table",
            f"IF(can_be_sent, {json_field_text_sql('name', 'fallback')}, fallback) AS value_text",
            "NOT (can_be_sent AND map_contains_key(members, name)) AS defaulted",
        )
    )


def generated_columns(lines: DataFrame) -> DataFrame:
    """Evaluate each well-formed line's computed columns, returning null where evaluation fails."""
    parsed = parse(lines, only=[table for table in LEDGER_TABLES if table.computed])
    return explode_cells(
        parsed.filter("line_table IS NOT NULL"), lambda table: table.computed
    ).selectExpr(
        "line_id",
        "target_table",
        "column_name",
        f"CAST(value AS {MONEY}) AS computed_value",
    )


def assign_keys(ledger: Ledger, lines: DataFrame) -> DataFrame:
    """Return the id each line targeting a ledger table would get if all of them were inserted."""
    known_table_lines = lines.filter(col("target_table").isin(*TABLES_BY_NAME))
    return integrity.with_next_ids(
        ledger, known_table_lines.select("line_id", "target_table"), LEDGER_TABLES
    )


def check_rows(lines: DataFrame) -> DataFrame:
    """Return one row per line and column that violates a rule; malformed lines use column ``*``."""
    return find_line_violations(parse(lines))


def check_unique(ledger: Ledger, lines: DataFrame) -> DataFrame:
    """Return one row per line and unique key that conflicts with a stored row or another line."""
    incoming_keys = materialize(
        with_unique_keys(
            parse(lines, only=[table for table in LEDGER_TABLES if table.unique])
        )
        .selectExpr("line_id", "target_table", "explode_outer(keys) AS key")
        .filter("key IS NOT NULL")
    )
    stored_keys = semi_join(
        integrity.get_stored_unique_keys(ledger), incoming_keys, "key"
    )
    conflicts = (
        union_all([incoming_keys, stored_keys])
        .groupBy("key")
        .agg(
            expr("min(row_id) AS stored_id"),
            expr("count(line_id) AS line_count"),
            expr("min(line_id) AS first_line_id"),
        )
        .filter("line_count > 1 OR stored_id IS NOT NULL")
    )
    return incoming_keys.join(
        repartition_for_skew_join(conflicts, "key"), "key"
    ).selectExpr(
        "line_id",
        f"{key_name_sql('key')} AS key_name",
        "target_table",
        "stored_id",
        "line_count",
        "first_line_id",
    )


def check_references(ledger: Ledger, lines: DataFrame) -> DataFrame:
    """Return one row per foreign key value, stored or incoming, with no matching stored parent."""
    parsed = parse(lines, only=CHILD_TABLES).selectExpr(
        "'load' AS origin",
        "target_table AS table_name",
        "line_id AS row_id",
        "line_table",
        "members",
    )
    incoming = with_parent_ids(parsed).drop("line_table", "members")
    stored = integrity.get_stored_child_rows(ledger).withColumn("origin", lit("stored"))
    return integrity.with_missing_parents(
        union_all([incoming, stored]), ledger
    ).selectExpr(
        "origin",
        "table_name AS child_table",
        "row_id AS row_key",
        "inline(missing_parents)",
    )
