"""Pack document pieces into training sequences with the sum-of-squares bin packing algorithm.

Let N(g) be the number of open sequences with g free tokens. Each piece is placed so as to minimise
the sum of N(g)^2 over all g (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares
algorithm for bin packing", 2006). This keeps gaps of every size available, so most sequences are
filled exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from bursar.plans.numbering import add_row_numbers
from bursar.plans.workspace import materialize

PIECES_PER_RUN = 20_000
_INFEASIBLE_COST = 1 << 40


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    order: Sequence[Column | str],
    run_pieces: int = PIECES_PER_RUN,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to rows with a ``length`` from 1 to ``capacity``.

    Pieces are sorted by ``order`` and split into runs of ``run_pieces`` rows, which are packed in
    parallel. No task holds more than one run, even with duplicate values, and each run leaves about
    one sequence partly empty. Sequence ids increase from run to run, so the order is preserved at run
    granularity; ordering by a hash gives the best mix of lengths.

    Every row is placed exactly once, and pieces within a sequence are contiguous. Existing
    ``sequence_id`` and ``offset`` columns are overwritten, and other columns are unchanged. A null or
    out-of-range length raises an error.
    """

    def pack_run(run: pa.Table) -> pa.Table:
        run = run.sort_by([("length", "descending"), ("place", "ascending")])
        sequence_ids, offsets = pack_with_refinement(
            run["length"].fill_null(0).to_numpy(), capacity
        )
        first_id = run["run"][0].as_py() * run_pieces
        return pa.table(
            {
                "row": run["row"],
                "sequence_id": first_id + sequence_ids,
                "offset": offsets,
            }
        )

    indexed_pieces = materialize(
        pieces.select(
            monotonically_increasing_id().alias("row"),
            struct(*order).alias("order"),
            struct("*").alias("piece"),
        )
    )
    placements = (
        add_row_numbers(
            indexed_pieces.select("order", "row", "piece.length"),
            ["order", "row"],
            "place",
        )
        .selectExpr("row", "length", "place", f"(place - 1) DIV {run_pieces} AS run")
        .groupBy("run")
        .applyInArrow(pack_run, "row bigint, sequence_id bigint, offset bigint")
    )
    packed_piece = (
        col("piece")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        indexed_pieces.join(placements, "row")
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, starts``: each sequence's token ids and the start offsets of its pieces."""
    return (
        packed.groupBy("sequence_id")
        .agg(sort_array(collect_list(struct("offset", "ids"))).alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (whole, ids) -> concat(whole, ids)) AS ids",
            "pieces.offset AS starts",
        )
    )


def pack_with_refinement(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and its offset within that sequence.

    Sum-of-squares packing reserves gaps for pieces that may never arrive. To compensate, the fullest
    sequences are closed and the rest are repacked, repeating while this reduces the sequence count.
    """
    if not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    bins, offsets = pack_sum_of_squares(lengths, capacity)
    to_repack = np.arange(len(lengths))
    while True:
        gaps = capacity - np.bincount(bins, lengths)[bins[to_repack]]
        to_repack = to_repack[(gaps > gaps.min()) & (gaps >= lengths[to_repack].min())]
        new_bins, new_offsets = pack_sum_of_squares(lengths[to_repack], capacity)
        if len(np.unique(new_bins)) >= len(np.unique(bins[to_repack])):
            return np.unique(bins, return_inverse=True)[1], offsets
        bins[to_repack], offsets[to_repack] = bins.max() + 1 + new_bins, new_offsets


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order. Ties go to the smallest gap, with a new sequence as the last choice."""
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares when a bin is removed from, or added to, each gap size.
    removal_cost = np.full(capacity + 1, _INFEASIBLE_COST)
    insertion_cost = np.ones(capacity + 1, np.int64)
    removal_cost[capacity] = insertion_cost[0] = 0

    bins, offsets = np.empty((2, len(lengths)), np.int64)
    num_bins = 0
    for piece_idx, length in enumerate(lengths.tolist()):
        remaining_gap = int(
            (removal_cost[length:] + insertion_cost[: capacity + 1 - length]).argmin()
        )
        gap = length + remaining_gap
        if gap == capacity:
            bins_by_gap[gap].append(num_bins)
            num_bins += 1
        bins_by_gap[remaining_gap].append(bins_by_gap[gap].pop())
        bins[piece_idx], offsets[piece_idx] = (
            bins_by_gap[remaining_gap][-1],
            capacity - gap,
        )
        for changed_gap in {gap, remaining_gap} - {0, capacity}:
            count = len(bins_by_gap[changed_gap])
            removal_cost[changed_gap] = 1 - 2 * count if count else _INFEASIBLE_COST
            insertion_cost[changed_gap] = 1 + 2 * count
    return bins, offsets
