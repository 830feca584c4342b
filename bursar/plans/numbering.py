"""Consecutive row numbering across a table, without shuffling it into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from bursar.plans.workspace import checkpoint


def add_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Sort the rows by ``order`` and number them from 1 in ``output_column``.

    The sort range-partitions the rows. A row's number is its position in its partition plus the
    row counts of the preceding partitions. ``order`` must end in a unique key, which also lets
    the sort split a run of equal values across partitions.

    Numbering restarts for each value of ``within``, which must have a small, fixed set of values,
    such as the table names: the broadcast offsets have one row per partition and value.
    """
    sorted_df = checkpoint(
        df.orderBy(*within, *order).withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    keys = ["_range", *within]
    cumulative_count = F.sum("size").over(Window.partitionBy(*within).orderBy("_range"))
    offsets_df = (
        sorted_df.groupBy(*keys)
        .agg(expr("count(*) AS size"), expr("max(_place) AS last_place"))
        .select(*keys, (cumulative_count - col("last_place")).alias("_offset"))
    )
    return sorted_df.join(broadcast(offsets_df), keys).selectExpr(
        *df.columns, f"_place + _offset AS {output_column}"
    )


def assign_sequential_ids(
    df: DataFrame, max_id: int, id_column: str, order: Sequence[Column | str]
) -> DataFrame:
    """Assign consecutive ids in ``order``, starting at ``max_id + 1``."""
    return add_row_numbers(df, order, id_column).withColumn(
        id_column, col(id_column) + max_id
    )
