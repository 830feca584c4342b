"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

Documents with identical shingle sets are collapsed into one node. Nodes that share an LSH band are
candidate pairs. The Bayesian test prunes these, and the rest are verified on their full shingle sets.

Candidate pairs are never materialized as rows. Each LSH bucket selects a pivot, and all buckets with
the same pivot form a neighbourhood. The first pass compares each pivot with its neighbours, which
clusters any number of duplicates in linear time. The second pass compares the neighbours outside the
pivot's component with all other neighbours, so no candidate pair is missed. Both passes split a
neighbourhood into tiles of bounded size, and each tile emits only the edges needed to connect its
components. Neighbourhoods that are large only because their texts share a passage are pruned before
the second pass, without affecting the result.

A text's shingle set contains its distinct word n-grams, with A to Z lowercased. A text shorter than
one n-gram is a single shingle. A null or blank text has an empty set and matches no other text. Every
row counts as a document, even if its id is null or duplicated. Only the ``doc_id`` and ``text``
columns are read, and an empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)

from bursar.llm.batches import map_texts, iter_slices
from bursar.llm.minhash import MinHasher, SimilarityConfig
from bursar.llm.rows import document_key, filter_by_decisions
from bursar.plans.components import connected_components
from bursar.plans.frames import semi_join, repartition_for_skew_join
from bursar.plans.sieve import BloomFilter
from bursar.plans.workspace import materialize

# Added to each node's shingle count, so a block is bounded in both text size and number of pairs.
_NODE_WEIGHT = 500
BLOCK_WEIGHT = 500_000
# Above this many open blocks, counting shared shingles shuffles less data than tiling.
_LARGE_NEIGHBOURHOOD_BLOCKS = 16
_TILE_KEY = ("pivot", "low_block", "high_block")


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept, group_size, key, keep_key`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all its
    ids are null. ``kept`` is true if the row has that id. A task holds at most about four times
    ``block_weight`` shingles at once; the setting does not affect the result.
    """
    hasher = MinHasher(similarity)
    signatures = materialize(_compute_signatures(documents, hasher))
    nodes = materialize(
        signatures.groupBy("set_id")
        .agg(
            F.min(struct("key", "n_shingles", "signature")).alias("first"),
            count("*").alias("rows"),
        )
        .select(
            monotonically_increasing_id().alias("node"), "set_id", "rows", "first.*"
        )
    )
    neighbours = materialize(_build_neighbourhoods(nodes, similarity))

    def find_components(members: DataFrame) -> DataFrame:
        edges = _find_verified_edges(
            _assign_tiles(members, block_weight), nodes, documents, hasher
        )
        return materialize(connected_components(materialize(edges)))

    pivot_components = find_components(
        neighbours.selectExpr("*", "node AS label", "node = pivot AS is_open")
    )
    non_pivots = neighbours.filter("node != pivot").selectExpr(
        "*", "node AS label", "pivot AS pivot_label"
    )
    non_pivots = _relabel_with_components(
        _relabel_with_components(non_pivots, "label", pivot_components),
        "pivot_label",
        pivot_components,
    )
    non_pivots = materialize(
        non_pivots.selectExpr("*", "label != pivot_label AS is_open")
    )
    non_pivot_components = find_components(
        _without_loners(non_pivots, nodes, documents, hasher, block_weight)
    )

    labelled = nodes.selectExpr("set_id", "key", "rows", "node AS label")
    labelled = materialize(
        _relabel_with_components(
            _relabel_with_components(labelled, "label", pivot_components),
            "label",
            non_pivot_components,
        )
    )
    groups = labelled.groupBy("label").agg(
        F.min("key").alias("keep_key"), F.sum("rows").alias("group_size")
    )
    groups_by_set = labelled.select("set_id", "label").join(
        repartition_for_skew_join(groups, "label"), "label"
    )
    return signatures.join(groups_by_set, "set_id").selectExpr(
        "key.doc_id",
        "n_shingles",
        "keep_key.doc_id AS component_id",
        "key.doc_id <=> keep_key.doc_id AS kept",
        "group_size",
        "key",
        "keep_key",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, with all its columns."""

    def build_decisions() -> DataFrame:
        duplicates = find_near_duplicates(documents, similarity).filter(
            "group_size > 1"
        )
        return duplicates.selectExpr("key", "key = keep_key AS kept")

    return filter_by_decisions(documents, build_decisions)


def _compute_signatures(documents: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return each row's key, signature, shingle count and ``set_id`` (shared by identical non-empty sets)."""

    def compute_sketches(texts: pa.StringArray) -> pa.Array:
        shingle_sets = list(hasher.shingle_sets(texts))
        columns = {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "signature": [hasher.signature(shingles) for shingles in shingle_sets],
        }
        return pa.record_batch(columns).to_struct_array()

    sketch_col = map_texts(
        "text", compute_sketches, "n_shingles bigint, digest binary, signature binary"
    )
    return documents.select(document_key(), sketch_col.alias("sketch")).selectExpr(
        "key",
        "sketch.n_shingles",
        "sketch.signature",
        "IF(sketch.n_shingles > 0, sketch.digest, CAST(to_json(key) AS binary)) AS set_id",
    )


def _build_neighbourhoods(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``pivot, node, n_shingles`` such that any two nodes sharing a band also share a pivot.

    A bucket's pivot is the member with the largest total bucket size. This is the most representative
    text in a group of duplicates, so it becomes the pivot of nearly all the group's buckets.
    """
    band_bytes = 2 * similarity.band_size
    bucket_hashes = (
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    )
    node_buckets = nodes.filter("n_shingles > 0").select(
        "node", "n_shingles", explode(array(*bucket_hashes)).alias("bucket")
    )
    shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
    members = materialize(
        node_buckets.join(
            repartition_for_skew_join(shared_buckets, "bucket"), "bucket"
        ).select(
            "bucket",
            "node",
            "n_shingles",
            F.sum("count").over(Window.partitionBy("node")).alias("reach"),
        )
    )
    pivots = members.groupBy("bucket").agg(
        max_by("node", struct("reach", "node")).alias("pivot")
    )
    members_with_pivot = members.join(
        repartition_for_skew_join(pivots, "bucket"), "bucket"
    )
    return members_with_pivot.select("pivot", "node", "n_shingles").distinct()


def _count_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Count the blocks needed for all members, and for open members, per neighbourhood with multiple labels."""
    weight_expr = f"(n_shingles + {_NODE_WEIGHT})"
    return (
        members.groupBy("pivot")
        .agg(
            expr(f"ceil(sum({weight_expr}) / {block_weight}) AS blocks"),
            expr(
                f"ceil(sum({weight_expr}) FILTER (WHERE is_open) / {block_weight}) AS open_blocks"
            ),
            expr("min(label) != max(label) AS is_mixed"),
        )
        .filter("is_mixed")
    )


def _without_loners(
    members: DataFrame,
    nodes: DataFrame,
    documents: DataFrame,
    hasher: MinHasher,
    block_weight: int,
) -> DataFrame:
    """Prune from large neighbourhoods the nodes that cannot match a member with a different label.

    A match requires at least the threshold fraction of a node's shingles to occur under another label.
    Counting those takes linear time and rules out texts that only have a passage in common.
    """

    def extract_shingles(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            [hashes.view(np.int64) for hashes in hasher.shingle_sets(texts)],
            pa.list_(pa.int64()),
        )

    large_neighbourhoods = _count_blocks(members, block_weight).filter(
        f"open_blocks > {_LARGE_NEIGHBOURHOOD_BLOCKS}"
    )
    if large_neighbourhoods.isEmpty():
        return members
    members_to_check = materialize(semi_join(members, large_neighbourhoods, "pivot"))
    nodes_to_check = (
        members_to_check.select("node", "label")
        .distinct()
        .join(nodes.select("node", "key"), "node")
    )
    shingles_col = map_texts("text", extract_shingles, "array<bigint>").alias(
        "shingles"
    )
    shingle_sets = materialize(
        _with_texts(materialize(nodes_to_check), documents).select(
            "node", "label", shingles_col
        )
    )
    shingles = shingle_sets.selectExpr(
        "node", "label", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(label) != max(label) AS is_shared")
    )
    shared_counts = (
        semi_join(shingles, shingle_flags.filter("is_shared"), "shingle")
        .groupBy("node", "size")
        .count()
    )
    candidates = shared_counts.filter(
        col("count") >= floor(col("size") * hasher.similarity.threshold)
    )
    return materialize(
        members.join(
            members_to_check.join(candidates, "node", "left_anti"),
            ["pivot", "node"],
            "left_anti",
        )
    )


def _with_texts(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Join in the text for each row's ``key``, using a Bloom filter to avoid shuffling most other texts."""
    texts = BloomFilter(df, "key.doc_id").passed(documents, "doc_id")
    return df.join(texts.select(document_key(), "text").dropDuplicates(["key"]), "key")


def _assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition each neighbourhood into blocks and replicate members to their tiles (block pairs).

    Only pairs with different labels and at least one open member need comparing. Open members go in
    the first blocks, so when there are few of them, each closed member is sent to a single tile
    regardless of the neighbourhood's size.
    """
    return (
        members.join(
            repartition_for_skew_join(_count_blocks(members, block_weight), "pivot"),
            "pivot",
        )
        .withColumn(
            "block", expr("pmod(xxhash64(node), IF(is_open, open_blocks, blocks))")
        )
        .withColumn(
            "other", expr("explode(sequence(0, IF(is_open, blocks, open_blocks) - 1))")
        )
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .select(*_TILE_KEY, "block", "node", "label", "is_open")
    )


def _find_verified_edges(
    tiles: DataFrame, nodes: DataFrame, documents: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return verified edges ``(a, b)`` between labels, fetching text only for rows that pass the Bayesian test."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for row_idx, candidates in _iter_candidate_pairs(
            tile, tile["label"].to_numpy(), hasher
        ):
            is_candidate[row_idx] = is_candidate[candidates] = True
        return tile.filter(is_candidate)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        text_batches = (
            batch for chunk in tile["text"].chunks for batch in iter_slices(chunk)
        )
        shingle_sets = [
            shingles
            for batch in text_batches
            for shingles in hasher.shingle_sets(batch)
        ]
        labels = tile["label"].to_numpy().copy()
        edges = []
        for row_idx, candidates in _iter_candidate_pairs(tile, labels, hasher):
            matches = candidates[
                hasher.reach_threshold(
                    shingle_sets[row_idx], [shingle_sets[idx] for idx in candidates]
                )
            ]
            matched_labels = np.unique(labels[matches])
            edges.extend((labels[row_idx], label) for label in matched_labels)
            labels[np.isin(labels, matched_labels)] = labels[row_idx]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    with_signatures = tiles.join(nodes.select("node", "key", "signature"), "node")
    candidate_rows = materialize(
        with_signatures.groupBy(*_TILE_KEY).applyInArrow(
            filter_candidates, with_signatures.schema
        )
    )
    return (
        _with_texts(candidate_rows, documents)
        .groupBy(*_TILE_KEY)
        .applyInArrow(verify_candidates, "a bigint, b bigint")
    )


def _iter_candidate_pairs(
    tile: pa.Table, labels: np.ndarray, hasher: MinHasher
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each open row's index with the indices of rows that share a band and pass the Bayesian test.

    Rows with the same label are skipped. The caller may merge ``labels`` in place during iteration.
    """
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint16
    ).reshape(len(tile), -1)
    bands = hasher.band_keys(signatures)
    blocks = tile["block"].to_numpy()
    is_single_block = tile["low_block"][0] == tile["high_block"][0]
    unvisited = np.ones(len(tile), bool)
    for row_idx in np.flatnonzero(tile["is_open"].to_numpy()):
        unvisited[row_idx] = False
        eligible = np.flatnonzero(
            unvisited
            & (labels != labels[row_idx])
            & (is_single_block | (blocks != blocks[row_idx]))
        )
        candidates = eligible[(bands[eligible] == bands[row_idx]).any(axis=1)]
        likely_matches = hasher.survivors(signatures, row_idx, candidates)
        if len(likely_matches):
            yield row_idx, likely_matches


def _relabel_with_components(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each node id in ``column`` with its component id, if it has one."""
    mapping = components.withColumnRenamed("node", column)
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("component", column))
        .drop("component")
    )
