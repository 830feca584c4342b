"""Curriculum sampling: mix data sources using weights that vary over the course of training.

A source's schedule is a piecewise-linear function defined by weights at evenly spaced points from
the start (0) to the end (1) of training. Its total area determines how many words the source
contributes, and the area up to a point gives the cumulative demand at that point. Each source's
documents are shuffled and repeated for multiple epochs if needed. A document's position is the point
at which cumulative demand reaches its midpoint. Only built-in Spark functions are used.

A null source is treated as a separate source. Null and blank texts have size 0 and are never sampled.
Every row counts as a document, even if its id is null or duplicated. Empty input yields an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from bursar.llm.rows import document_key
from bursar.plans.frames import repartition_for_skew_join
from bursar.plans.numbering import add_row_numbers
from bursar.plans.workspace import materialize

# Number of hash buckets per source. Running totals are computed independently within each bucket.
_NUM_BUCKETS = 4096


def build_ramp_schedules(
    documents_df: DataFrame, mean_weights: Sequence[float]
) -> DataFrame:
    """Build ``source, weights`` schedules that start at the same weight and diverge linearly.

    ``mean_weights`` are assigned round-robin to the sources in code point order, with nulls last.
    """
    start_weight = min(mean_weights)
    ramps = array(
        *(
            array(lit(float(start_weight)), lit(2.0 * mean - start_weight))
            for mean in mean_weights
        )
    )
    sources_df = add_row_numbers(
        documents_df.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    ramp_index = ((col("place") - 1) % len(mean_weights)).cast("int")
    return sources_df.select("source", get(ramps, ramp_index).alias("weights"))


def plan_curriculum(
    documents_df: DataFrame,
    schedules_df: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return ``document, size, source_size, target, taken, positions, draw`` for each document.

    ``document`` is a struct of the selected ``columns``, which avoids column name collisions.
    ``schedules_df`` has one ``(source, weights)`` row per source. A single weight is a constant
    schedule, null or negative weights count as 0, and sources without a schedule are not sampled.

    The word budget, ``budget`` times the corpus word count, is split across sources by mean weight.
    Each ``target`` is capped at ``max_repeats`` times the source size, and any excess is redistributed
    to the other sources. Documents are sampled whole, once per entry in ``positions``, so each source
    is within half a document of its target. The plan depends on ``seed`` but not on partitioning.
    """
    shuffle_key = xxhash64(document_key(), lit(seed))
    bucketed_df = documents_df.select(
        struct(*columns).alias("document"),
        struct("source").alias("queue"),
        pmod(shuffle_key, lit(_NUM_BUCKETS)).alias("stretch"),
        shuffle_key.alias("draw"),
        word_count("text").alias("size"),
    )
    bucket_sizes_df = materialize(
        bucketed_df.groupBy("queue", "stretch").agg(F.sum("size").alias("size"))
    )
    sources_df = _with_word_targets(bucket_sizes_df, schedules_df, budget, max_repeats)
    offsets_df = bucket_sizes_df.select(
        "queue", "stretch", _preceding_word_count(["queue"], ["stretch"]).alias("start")
    )
    offsets_df = offsets_df.join(
        repartition_for_skew_join(sources_df, "queue"), "queue"
    )

    midpoint = (
        col("start")
        + _preceding_word_count(["queue", "stretch"], ["draw", "size"])
        + col("size") / 2
    )
    epochs = sequence(lit(0), lit(max_repeats - 1))
    word_offsets = F.filter(
        transform(epochs, lambda epoch: epoch * col("source_size") + col("middle")),
        lambda offset: (col("size") > 0) & (offset <= col("target")),
    )
    return (
        bucketed_df.join(offsets_df, ["queue", "stretch"])
        .withColumn("middle", midpoint)
        .withColumn(
            "positions",
            transform(
                word_offsets,
                lambda offset: _inverse_cumulative_demand(offset / col("target")),
            ),
        )
        .withColumn("taken", col("size") * size("positions"))
        .select(
            "document", "size", "source_size", "target", "taken", "positions", "draw"
        )
    )


def expand_in_training_order(plan_df: DataFrame) -> DataFrame:
    """Return the document columns with one row per sampled occurrence, globally sorted by position."""
    exploded_df = plan_df.select(
        "document", "draw", explode("positions").alias("position")
    )
    return exploded_df.orderBy("position", "draw").select("document.*")


def word_count(text: Column | str) -> Column:
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


def _preceding_word_count(
    partition_cols: Sequence[str], order: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _integrate_schedules(schedules_df: DataFrame) -> DataFrame:
    """Return each source's ``weights``, cumulative trapezoidal ``areas`` (unit steps) and mean ``weight``."""
    return (
        schedules_df.filter("size(weights) > 0")
        .groupBy(struct("source").alias("queue"))
        .agg(expr("transform(max(weights), w -> greatest(double(w), 0D)) AS weights"))
        .withColumn(
            "weights", expr("IF(size(weights) = 1, concat(weights, weights), weights)")
        )
        .selectExpr(
            "*",
            """transform(weights, (w, i) ->
                 aggregate(slice(weights, 1, i + 1), 0D, (a, b) -> a + b) - (weights[0] + w) / 2) AS areas""",
        )
        .selectExpr("*", "element_at(areas, -1) / (size(areas) - 1) AS weight")
    )


def _with_word_targets(
    bucket_sizes_df: DataFrame, schedules_df: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate each source's word ``target`` by water-filling.

    The words per unit of weight are increased until the uncapped sources cover the remaining budget.
    """
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            "budget must not be negative, and max_repeats must be at least 1"
        )
    sizes_df = bucket_sizes_df.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources_df = materialize(
        sizes_df.join(_integrate_schedules(schedules_df), "queue", "left").fillna(
            {"weight": 0.0}
        )
    )
    max_words = col("source_size") * float(max_repeats)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources_df.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(max_words, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _inverse_cumulative_demand(fraction: Column) -> Column:
    """Return the training position at which a source has contributed ``fraction`` of its target.

    The weight is linear within each step, so the area is quadratic in time. This form of the
    quadratic formula remains valid when the weight is constant.
    """
    weights, areas = col("weights"), col("areas")
    target_area = fraction * element_at(areas, -1)
    step = size(F.filter(areas, lambda area: area < target_area)) - 1
    remaining_area = target_area - get(areas, step)
    start_weight = get(weights, step)
    end_weight = get(weights, step + 1)
    interpolated_weight = sqrt(
        greatest(
            start_weight * start_weight
            + 2 * (end_weight - start_weight) * remaining_area,
            lit(0.0),
        )
    )
    step_fraction = least(
        try_divide(2 * remaining_area, start_weight + interpolated_weight), lit(1.0)
    )
    return (step + step_fraction) / (size(areas) - 1)
