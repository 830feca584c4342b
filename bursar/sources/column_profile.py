"""Exact summary statistics for every column, derived from value counts computed in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from bursar.functions.text import quote_literal
from bursar.ledger import Ledger
from bursar.plans.frames import union_all
from bursar.plans.running import OrderedGroups, preceding_sum
from bursar.plans.workspace import materialize
from bursar.schema import LEDGER_TABLES, TABLES_BY_NAME, TIMESTAMP, Field, Table
from bursar.sources.profile import count_rows

# A task holds all of its distinct values in memory, so larger ledgers get more tasks rather than larger ones.
CELLS_PER_TASK = 2_000_000
# Rows are partitioned in runs of consecutive ids, because adjacent rows compress better in a shuffle.
_IDS_PER_RUN = 256

_COLUMNS = [(table.name, field) for table in LEDGER_TABLES for field in table.fields]
# Each cell populates only the value column for its type, which keeps it compact and preserves its sort order.
_VALUE_COLUMN_TYPES = {
    "whole": "bigint",
    "amount": "decimal(18,2)",
    "day": "date",
    "moment": TIMESTAMP,
    "text": "string",
}
_VALUE_KEY = ["column_id", *_VALUE_COLUMN_TYPES]


def column_profile(ledger: Ledger) -> DataFrame:
    """Return each column's counts, min, max and mode, plus mean, standard deviation and median for decimals.

    Values are compared in their native type and formatted as strings, with timestamps truncated to seconds.
    Ties for the mode resolve to the lowest value.
    """
    row_counts = count_rows({name: ledger[name] for name in TABLES_BY_NAME})
    summary_df = materialize(
        _compute_summary_stats(_count_values(ledger, row_counts, lambda _: True))
    )
    amounts_df = _count_values(
        ledger, row_counts, lambda field: _get_value_column(field) == "amount"
    ).filter("amount IS NOT NULL")
    distribution_df = _compute_distribution_stats(
        materialize(amounts_df.select("column_id", "amount", "count")), summary_df
    )

    values_sql = ", ".join(
        f"({i}, {quote_literal(table)}, {quote_literal(field.name)})"
        for i, (table, field) in enumerate(_COLUMNS)
    )
    columns_df = summary_df.sparkSession.sql(f"VALUES {values_sql}").toDF(
        "column_id", "table_name", "column_name"
    )
    profile_df = columns_df.join(summary_df, "column_id", "left").fillna(0)

    def format_value(name: str) -> str:
        non_timestamp_casts = ", ".join(
            f"string({name}.{column})"
            for column in _VALUE_COLUMN_TYPES
            if column != "moment"
        )
        return f"coalesce(substring_index(string({name}.moment), '.', 1), {non_timestamp_casts}) AS {name}"

    return profile_df.join(distribution_df, "column_id", "left").selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "row_count - filled AS null_count",
        "distinct_count",
        *map(format_value, ("min_value", "max_value", "top_value")),
        "top_count",
        "mean_value",
        "stddev_value",
        "median_value",
    )


def _get_value_column(field: Field) -> str:
    if field.type.endswith("int"):
        return "whole"
    if field.type.startswith("decimal"):
        return "amount"
    return {"date": "day", TIMESTAMP: "moment"}.get(field.type, "text")


def _count_values(
    ledger: Ledger, row_counts: Mapping[str, int], field_filter: Callable[[Field], bool]
) -> DataFrame:
    """Count the occurrences of each value, including null, in the columns selected by ``field_filter``.

    Counts are pre-aggregated per partition to avoid skew: however frequent a value is, only one row
    per partition reaches the task that sums its counts.
    """
    partial_counts, total_cells = [], 0
    for table in LEDGER_TABLES:
        if fields := list(filter(field_filter, table.fields)):
            df = ledger[table.name]
            table_cells = row_counts[table.name] * len(fields)
            partial_counts.append(
                _count_values_per_partition(
                    df, table, fields, _estimate_task_count(df, table_cells)
                )
            )
            total_cells += table_cells
    counts_df = union_all(partial_counts)
    return (
        counts_df.repartition(_estimate_task_count(counts_df, total_cells), *_VALUE_KEY)
        .groupBy(*_VALUE_KEY)
        .agg(F.sum("count").alias("count"))
    )


def _estimate_task_count(df: DataFrame, num_cells: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(num_cells / CELLS_PER_TASK),
    )


def _count_values_per_partition(
    df: DataFrame, table: Table, fields: list[Field], num_partitions: int
) -> DataFrame:
    """Count values within evenly sized partitions. File splits are unsuitable: they are sized by bytes, not rows."""

    def build_stack_args(field: Field) -> str:
        casts = (
            f"CAST({field.name if column == _get_value_column(field) else 'NULL'} AS {dtype})"
            for column, dtype in _VALUE_COLUMN_TYPES.items()
        )
        return f"{_COLUMNS.index((table.name, field))}, {', '.join(casts)}"

    partition_expr = (
        f"pmod(hash({table.id} div {_IDS_PER_RUN}), {num_partitions}) AS share"
    )
    return (
        df.selectExpr(partition_expr, *(field.name for field in fields))
        .repartitionById(num_partitions, "share")
        .selectExpr(
            "share",
            f"stack({len(fields)}, {', '.join(map(build_stack_args, fields))}) AS ({', '.join(_VALUE_KEY)})",
        )
        .groupBy("share", *_VALUE_KEY)
        .count()
        .drop("share")
    )


def _compute_summary_stats(counts_df: DataFrame) -> DataFrame:
    """Compute the counts, min, max, mode and sum of each column that has rows."""
    is_null = " AND ".join(f"{column} IS NULL" for column in _VALUE_COLUMN_TYPES)
    values_df = counts_df.selectExpr(
        "column_id",
        "count",
        f"IF({is_null}, NULL, struct({', '.join(_VALUE_COLUMN_TYPES)})) AS value",
    )
    return values_df.groupBy("column_id").agg(
        expr("sum(count) AS row_count"),
        expr("sum(IF(value IS NULL, 0, count)) AS filled"),
        expr("count(value) AS distinct_count"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
        expr("min(IF(value IS NULL, NULL, struct(-count, value))).value AS top_value"),
        expr("max(IF(value IS NULL, 0, count)) AS top_count"),
        expr(
            "try_sum(try_multiply(value.amount, CAST(count AS decimal(15, 0)))) AS total"
        ),
    )


def _compute_distribution_stats(
    counts_df: DataFrame, summary_df: DataFrame
) -> DataFrame:
    """Compute the mean, sample standard deviation and median (via a cumulative count) of the decimal columns."""
    means_df = summary_df.filter("filled > 0").selectExpr(
        "column_id", "filled", "double(total) / filled AS mean_value"
    )
    amounts_df = counts_df.join(broadcast(means_df), "column_id")
    cumulative_df = OrderedGroups(amounts_df, ["column_id"], ["amount"]).look_back(
        amounts_df, below=preceding_sum("count")
    )
    return (
        cumulative_df.groupBy("column_id", "filled", "mean_value")
        .agg(
            expr(
                "sqrt(try_divide(sum(count * pow(amount - mean_value, 2)), filled - 1)) AS stddev_value"
            ),
            expr(
                "double(avg(IF(filled BETWEEN 2 * below AND 2 * (below + count), amount, NULL))) AS median_value"
            ),
        )
        .drop("filled")
    )
