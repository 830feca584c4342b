"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's full output, and all but the last return rows of ``documents``.
Outputs are materialized as Parquet in the shared directory, so losing an executor reruns a task, not a stage.
Handling of null, empty and duplicate rows is documented on the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    struct,
)

from bursar.llm import jobs
from bursar.llm.curriculum import expand_in_training_order
from bursar.llm.exact_dedup import drop_exact_duplicates
from bursar.llm.near_dedup import drop_near_duplicates
from bursar.llm.quality import drop_low_quality, fit_quality_model
from bursar.plans.workspace import materialize


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string. If there are no labels, all rows are kept.
    """
    training_docs = jobs.read_table(spark, sf_dir, "documents")
    return drop_low_quality(
        docs, fit_quality_model(training_docs, jobs.read_training_labels(spark, sf_dir))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace; null and blank texts form a single group."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near duplicates; null and blank texts never match other texts."""
    return drop_near_duplicates(docs)


def curriculum_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each row as often as the mix samples it, in training order; texts without words are excluded."""
    return expand_in_training_order(jobs.plan_mix(docs))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences in stored file order.

    A null or empty text contributes only the end-of-document token.
    """
    file_order = struct(
        input_file_name(), input_file_block_start(), monotonically_increasing_id()
    )
    return jobs.pack_documents(docs, file_order)


STAGES = [
    ("quality_filter", quality_filter),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("curriculum_mix", curriculum_mix),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return each chunk's position in the packed sequences."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
