"""Change data capture by comparing the rows of two ledger snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, struct, when

from bursar.functions.labels import first_matching_label
from bursar.ledger import Ledger
from bursar.plans.frames import union_all
from bursar.schema import LEDGER_TABLES, Table

# The column that holds each table's monetary amount.
_AMOUNT_COLUMNS = {
    "dues": "total_fee",
    "payments": "amount_paid",
    "scholarship_applications": "awarded_amount",
}


def diff_snapshots(old: Ledger, new: Ledger) -> dict[str, DataFrame]:
    """Return a ``<table>_changes`` diff per table: ``row_id``, ``change_kind``, and the ``old`` and ``new`` rows.

    Computed columns are excluded from both the comparison and the output. Comparisons are null-safe.
    """
    return {
        f"{table.name}_changes": _diff_table(old[table.name], new[table.name], table)
        for table in LEDGER_TABLES
    }


def change_feed(changes: Ledger) -> DataFrame:
    """Return one row per changed record across all tables, with its changed columns and amount delta."""

    def summarize_changes(table: Table) -> DataFrame:
        changed_columns = (
            when(expr(f"NOT old.{name} <=> new.{name}"), name)
            for name in _get_compared_columns(table)
        )
        amount_column = _AMOUNT_COLUMNS.get(table.name)
        delta_expr = (
            f"coalesce(new.{amount_column}, 0) - coalesce(old.{amount_column}, 0)"
            if amount_column
            else "NULL"
        )
        return changes[f"{table.name}_changes"].select(
            lit(table.name).alias("table_name"),
            "row_id",
            "change_kind",
            when(
                col("change_kind") == "UPDATED", concat_ws(",", *changed_columns)
            ).alias("changed_columns"),
            expr(delta_expr).cast("decimal(11,2)").alias("amount_change"),
        )

    return union_all(map(summarize_changes, LEDGER_TABLES))


def _get_compared_columns(table: Table) -> list[str]:
    return [field.name for field in table.fields if not field.inputs]


def _diff_table(old_df: DataFrame, new_df: DataFrame, table: Table) -> DataFrame:
    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            col(table.id).alias("row_id"),
            struct(*_get_compared_columns(table)).alias(alias),
        )

    change_kind = first_matching_label(
        {"INSERTED": "old IS NULL", "DELETED": "new IS NULL"}, otherwise="UPDATED"
    )
    return (
        pack_as_struct(old_df, "old")
        .join(pack_as_struct(new_df, "new"), "row_id", "full")
        .filter("NOT old <=> new")
        .select("row_id", change_kind.alias("change_kind"), "old", "new")
    )
