"""Single-pass approximate aggregations over payments that shuffle small sketches instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
)

from bursar.functions.dates import format_month, month_index
from bursar.ledger import Ledger
from bursar.schema import MONEY

# 2^14 HLL registers give a standard error of 0.8 percent, so an error of 5 percent is six sigma away.
_DISTINCT_SKETCH_BITS = 14
# With this KLL sketch size, the standard error of a quantile's rank is about 0.03 percent of the group.
_QUANTILE_SKETCH_SIZE = 4000
# Tracking this many items keeps the count error below 0.1 percent of all rows.
_MAX_ITEMS_TRACKED = 3000
# Per-partition sketches are first merged into this many groups, so no single task merges them all.
_NUM_MERGE_GROUPS = 256


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "merge_group", pmod(spark_partition_id(), lit(_NUM_MERGE_GROUPS))
    )


def approx_distinct_payers(ledger: Ledger) -> DataFrame:
    """Estimate distinct payers per month and method. ``ALL`` subtotals merge the detail sketches."""
    return (
        _with_merge_group(ledger["payments"])
        .groupBy(
            month_index("payment_date").alias("month"), "payment_method", "merge_group"
        )
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg("student_id", _DISTINCT_SKETCH_BITS).alias("payers"),
        )
        .withColumn("payment_month", format_month("month"))
        .cube("payment_month", "payment_method")
        .agg(
            F.sum("payments").alias("payment_count"),
            hll_sketch_estimate(hll_union_agg("payers")).alias("approx_payers"),
        )
        .fillna("ALL", ["payment_month", "payment_method"])
    )


def approx_payment_quantiles(
    ledger: Ledger, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate payment amount ``percentiles`` per billed academic year and payment method."""
    ranks = lit([pct / 100 for pct in percentiles])
    sketch = kll_sketch_agg_bigint(
        expr("bigint(amount_paid * 100)"), _QUANTILE_SKETCH_SIZE
    )
    quantile_cents = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE), ranks
    )
    return (
        _with_merge_group(ledger["payments"].join(ledger["fee_structure"], "fee_id"))
        .groupBy("academic_year", "payment_method", "merge_group")
        .agg(count("*").alias("payments"), sketch.alias("sketch"))
        .groupBy("academic_year", "payment_method")
        .agg(
            F.sum("payments").alias("payment_count"), quantile_cents.alias("quantiles")
        )
        .select("*", explode(map_from_arrays(lit(list(percentiles)), "quantiles")))
        .selectExpr(
            "academic_year",
            "payment_method",
            "key AS pct",
            "payment_count",
            f"CAST(value * 0.01 AS {MONEY}) AS approx_amount",
        )
    )


def approx_frequent_accounts(ledger: Ledger) -> DataFrame:
    """Find heavy hitters: students and fees that appear on at least 1 percent of all payments.

    Those under 0.5 percent are never returned. The threshold is the midpoint of the two, so the
    margin on each side exceeds the sketch's error bound.
    """
    key_cols = ("student_id", "fee_id")
    merged_sketches = (
        _with_merge_group(ledger["payments"])
        .groupBy("merge_group")
        .agg(
            count("*").alias("payments"),
            *(
                expr(f"approx_top_k_accumulate({k}, {_MAX_ITEMS_TRACKED}) AS {k}")
                for k in key_cols
            ),
        )
        .groupBy(lit(True))
        .agg(
            F.sum("payments").alias("total_payments"),
            *(
                expr(f"approx_top_k_combine({k}, {_MAX_ITEMS_TRACKED}) AS {k}")
                for k in key_cols
            ),
        )
    )
    return (
        merged_sketches.unpivot("total_payments", key_cols, "key_column", "sketch")
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {_MAX_ITEMS_TRACKED}))")
        .filter("count >= 0.0075 * total_payments")
        .selectExpr(
            "key_column", "item AS key_value", "count AS approx_count", "total_payments"
        )
    )
