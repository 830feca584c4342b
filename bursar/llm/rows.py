"""Document keys that tolerate null or duplicate ids, and filtering by per-key keep/drop decisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from bursar.plans.sieve import BloomFilter
from bursar.plans.workspace import materialize_and_clean_up


def document_key() -> Column:
    """Return a non-null composite key that is equal for rows with the same ``doc_id`` and ``text``.

    Keys sort by id, with nulls last.
    """
    return struct(
        isnull("doc_id").alias("has_no_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    ).alias("key")


def filter_by_decisions(
    documents: DataFrame, build_decisions: Callable[[], DataFrame]
) -> DataFrame:
    """Drop the documents rejected by the ``(key, kept)`` rows that ``build_decisions`` returns.

    For each key with a decision, one row is retained if any of its decisions has ``kept`` set. Every
    key shared by multiple rows must have a decision. Rows without a decision are retained, and most of
    them bypass the shuffle. Retained rows are unchanged. Intermediate data materialized by
    ``build_decisions`` is cleaned up, leaving only the decisions.
    """
    decisions = materialize_and_clean_up(
        documents.sparkSession,
        lambda: build_decisions().groupBy("key").agg(bool_or("kept").alias("kept")),
    )
    bloom_filter = BloomFilter(decisions, "key.doc_id")
    tie_breaker = xxhash64(to_json(col("row").dropFields("text")))
    deduplicated = (
        bloom_filter.passed(documents, "doc_id")
        .select(document_key(), struct("*").alias("row"))
        .groupBy("key")
        .agg(min_by("row", tie_breaker).alias("row"))
        .join(decisions.filter("NOT kept"), "key", "left_anti")
    )
    return bloom_filter.stopped(documents, "doc_id").union(deduplicated.select("row.*"))
