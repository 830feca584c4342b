"""Incremental exact deduplication of a corpus that arrives in batches.

Each batch is written as an immutable snapshot with binary fuse filters over its digests. Later
batches probe those filters, and only the hits are compared byte for byte with the snapshot's stored
texts. Duplicates within a batch are detected separately.

Texts are duplicates if they are identical after removing ASCII whitespace. Null is treated as an empty
string, and all empty texts are duplicates. Every row counts as a document, even if its id is null or
duplicated. Only the ``doc_id`` and ``text`` columns are used, and empty input yields an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from bursar.llm.fuse_filter import FuseFilter
from bursar.llm.rows import document_key, filter_by_decisions
from bursar.plans.frames import union_all
from bursar.plans.sieve import bloom_semi_join
from bursar.plans.workspace import materialize, new_scratch_path

# Approximate number of digests per group when building and probing filters.
_DIGESTS_PER_GROUP = 250_000
_FILTER_SCHEMA = (
    "shard bigint, shards bigint, seed bigint, segment_length bigint, table binary"
)


@dataclass(frozen=True)
class Snapshot:
    """An immutable, persisted batch.

    ``texts`` holds a ``row`` id, ``digest`` and ``content`` per document. ``copies`` maps each
    duplicate row to its ``original``, the first occurrence in this or an earlier snapshot.
    ``filters`` holds one fuse filter per digest shard.
    """

    texts: DataFrame
    copies: DataFrame
    filters: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Snapshot:
        return cls(
            *(
                spark.read.parquet(f"{path}/{table}")
                for table in ("texts", "copies", "filters")
            )
        )


def write_snapshot(
    batch_df: DataFrame,
    path: str,
    prior_snapshots: Sequence[Snapshot] = (),
    digest_bits: int = 64,
) -> Snapshot:
    """Find duplicates within ``batch_df`` and against all prior snapshots, and write a new snapshot.

    ``path`` must be a new directory. The filters are written last, so a partially written snapshot
    cannot be opened. All snapshots of a corpus must use the same ``digest_bits``. Fewer bits cause
    more byte comparisons but never change the result.
    """
    spark = batch_df.sparkSession
    _compute_digests(batch_df, len(prior_snapshots), digest_bits).write.parquet(
        f"{path}/texts"
    )
    texts_df = spark.read.parquet(f"{path}/texts")
    digests_df = materialize(texts_df.groupBy("digest").count())
    num_groups = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(digests_df.count() / _DIGESTS_PER_GROUP),
    )

    hit_dfs = [
        materialize(_prefilter_digests(digests_df, num_groups, snapshot.filters))
        for snapshot in prior_snapshots
    ]
    candidate_digests_df = union_all(
        [digests_df.filter("count > 1").select("digest"), *hit_dfs]
    )
    candidates_df = materialize(_select_by_digest(texts_df, candidate_digests_df))
    originals_df = _get_first_occurrences(candidates_df)
    if prior_snapshots:
        prior_texts_df = union_all(
            _select_by_digest(s.texts, hits_df)
            for s, hits_df in zip(prior_snapshots, hit_dfs)
        )
        prior_originals_df = _get_first_occurrences(prior_texts_df).withColumnRenamed(
            "original", "known"
        )
        originals_df = originals_df.join(
            prior_originals_df, ["digest", "content"], "left"
        ).select("digest", "content", coalesce("known", "original").alias("original"))
    duplicates_df = candidates_df.join(
        materialize(originals_df), ["digest", "content"]
    ).filter("row != original")
    duplicates_df.select("row", "original").write.parquet(f"{path}/copies")
    _build_filters(digests_df, num_groups).write.parquet(f"{path}/filters")
    return Snapshot.open(spark, path)


def get_duplicate_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, key`` for every row in the snapshots.

    Exactly one row per duplicate group is kept, even if rows are fully identical: the one with the
    most code points (including whitespace), with ties broken by smallest id, nulls last.
    """
    members_df = union_all(
        s.texts.drop("content").join(s.copies, "row", "left") for s in snapshots
    )
    members_df = materialize(
        members_df.withColumn("original", coalesce("original", "row"))
    )
    groups_df = members_df.groupBy("original").agg(
        count("*").alias("group_size"),
        F.min(struct((-col("n_chars")).alias("brevity"), "key", "row")).alias("best"),
    )
    return members_df.join(materialize(groups_df), "original").selectExpr(
        "key.doc_id",
        "best.key.doc_id AS keep_id",
        "group_size",
        "row = best.row AS kept",
        "text_sha256",
        "key",
    )


def find_exact_duplicates(
    documents_df: DataFrame, is_first_batch: Column | None = None
) -> DataFrame:
    """Run :func:`get_duplicate_groups` on a single table, processed as two consecutive batches.

    ``is_first_batch`` selects the rows of the first batch and defaults to the lower half of the id
    range. All other rows form the second batch. The result does not depend on the split.
    """
    if is_first_batch is None:
        midpoint_id = documents_df.selectExpr(
            "min(doc_id) DIV 2 + max(doc_id) DIV 2"
        ).first()[0]
        is_first_batch = col("doc_id") <= lit(midpoint_id)
    scratch_dir = new_scratch_path(documents_df.sparkSession)
    first_snapshot = write_snapshot(
        documents_df.filter(is_first_batch), f"{scratch_dir}/0"
    )
    second_snapshot = write_snapshot(
        documents_df.filter(~is_first_batch | is_first_batch.isNull()),
        f"{scratch_dir}/1",
        [first_snapshot],
    )
    return get_duplicate_groups([first_snapshot, second_snapshot])


def drop_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one row per duplicate group with all of its columns."""
    return filter_by_decisions(
        documents_df,
        lambda: find_exact_duplicates(documents_df).filter("group_size > 1"),
    )


def _compute_digests(
    batch_df: DataFrame, snapshot_index: int, digest_bits: int
) -> DataFrame:
    text = coalesce("text", lit(""))
    row_id = struct(
        lit(snapshot_index).alias("snapshot"),
        monotonically_increasing_id().alias("number"),
    )
    return (
        batch_df.select(
            row_id.alias("row"),
            document_key(),
            length(text).alias("n_chars"),
            regexp_replace(text, r"[\x20\x09-\x0D]+", "")
            .cast("binary")
            .alias("content"),
        )
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn(
            "digest", shiftrightunsigned(xxhash64("text_sha256"), 64 - digest_bits)
        )
    )


def _select_by_digest(texts_df: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Return the stored rows whose digest appears in ``digests_df``."""
    return bloom_semi_join(
        texts_df.select("digest", "content", "row"), digests_df, "digest"
    )


def _get_first_occurrences(candidates_df: DataFrame) -> DataFrame:
    return candidates_df.groupBy("digest", "content").agg(
        F.min("row").alias("original")
    )


def _build_filters(digests_df: DataFrame, num_shards: int) -> DataFrame:
    def build_shard_filter(shard: pa.Table) -> pa.Table:
        fuse_filter = FuseFilter.build(shard["digest"].to_numpy())
        row = {
            "shard": shard["shard"][0].as_py(),
            "shards": num_shards,
            "seed": fuse_filter.seed,
        }
        return pa.Table.from_pylist(
            [
                {
                    **row,
                    "segment_length": fuse_filter.segment_length,
                    "table": fuse_filter.table.tobytes(),
                }
            ]
        )

    sharded_df = digests_df.select(
        "digest", pmod("digest", lit(num_shards)).alias("shard")
    )
    return sharded_df.groupBy("shard").applyInArrow(build_shard_filter, _FILTER_SCHEMA)


def _prefilter_digests(
    digests_df: DataFrame, num_groups: int, filters_df: DataFrame
) -> DataFrame:
    """Return the digests a snapshot may contain. Large batches are salted into several groups per shard."""

    def probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed, segment_length, table, probes in zip(*batch.columns):
                fingerprints = np.frombuffer(table.as_buffer(), np.uint8)
                fuse_filter = FuseFilter(
                    seed.as_py(), segment_length.as_py(), fingerprints
                )
                keys = probes.values.to_numpy()
                yield pa.record_batch({"digest": keys[fuse_filter.may_contain(keys)]})

    (num_shards,) = filters_df.select("shards").first() or (1,)
    salt = pmod(xxhash64("digest"), lit(math.ceil(num_groups / num_shards)))
    return (
        digests_df.groupBy(pmod("digest", lit(num_shards)).alias("shard"), salt)
        .agg(collect_list("digest").alias("probes"))
        .join(filters_df, "shard")
        .select("seed", "segment_length", "table", "probes")
        .mapInArrow(probe_filters, "digest bigint")
    )
