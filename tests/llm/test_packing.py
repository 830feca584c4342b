from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from tokenizers import Tokenizer

from bursar.llm import jobs
from bursar.llm.packing import (
    pack_pieces,
    assemble_sequences,
    pack_sum_of_squares,
    pack_with_refinement,
)
from bursar.llm.token_ids import TOKEN_ID_DTYPE, TokenEncoder
from bursar.llm.token_pieces import split_into_token_pieces
from bursar.llm.vocabularies import resolve_tokenizer_path
from tests.llm.brute_force import check_packing, check_sequences
from tests.llm.corpus import as_documents, create_corpus_df, prose, read_rows
from tests.llm.test_token_counts import LATIN_CHARACTER_TEXTS, tricky_texts
from tests.tables import collect_rows


def test_packs_each_piece_once_with_near_optimal_sequence_count(spark, corpus):
    pieces = collect_rows(jobs.sequence_packing(spark, corpus))
    min_sequences = math.ceil(sum(piece["length"] for piece in pieces) / 4096)
    assert (
        min_sequences
        <= check_packing(read_rows(corpus), pieces)
        <= 1.01 * min_sequences + 1
    )


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps: list[int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 20)

    lengths, gaps = Random(0).choices(range(1, 21), k=300), []
    for length, chosen_bin in zip(
        lengths, pack_sum_of_squares(np.array(lengths), 20)[0]
    ):
        candidate_bins = [
            (i, gap) for i, gap in enumerate([*gaps, 20]) if gap >= length
        ]
        gaps_by_choice = {
            i: [*gaps[:i], gap - length, *gaps[i + 1 :]] for i, gap in candidate_bins
        }
        gaps = gaps_by_choice[chosen_bin]
        assert sum_of_squares(gaps) == min(map(sum_of_squares, gaps_by_choice.values()))


def test_equal_length_pieces_are_packed_densely():
    assert pack_with_refinement(np.full(4000, 1000), 4096)[0].max() < 1005


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_out_of_range_piece_length(length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_with_refinement(np.array([5, length]), 10)


def test_runs_preserve_order_and_split_hot_key(spark):
    pieces_df = spark.range(3000).selectExpr(
        "greatest(id, 1000) AS row", "1 + id % 50 AS length", "'old' AS offset"
    )
    packed = collect_rows(pack_pieces(pieces_df, 64, ["row"], run_pieces=250))
    assert (
        check_sequences(packed, 64)
        < 1.03 * sum(piece["length"] for piece in packed) / 64
    )
    run_ids = [
        piece["sequence_id"] // 250
        for piece in sorted(packed, key=lambda p: (p["row"], p["sequence_id"]))
    ]
    assert run_ids == [n // 250 for n in range(3000)]


def test_assembled_sequences_contain_piece_token_ids(spark):
    documents_df = create_corpus_df(
        spark, "documents", as_documents([prose(n, 5 * n) for n in range(30)])
    )
    packed_df = pack_pieces(
        split_into_token_pieces(
            documents_df, resolve_tokenizer_path(jobs.PACKING_TOKENIZER), 1, 128
        ),
        128,
        ["doc_id", "piece"],
    )
    sequences_by_id = {
        row["sequence_id"]: row for row in collect_rows(assemble_sequences(packed_df))
    }
    for piece in collect_rows(packed_df):
        sequence = sequences_by_id[piece["sequence_id"]]
        assert piece["offset"] in sequence["starts"]
        assert (
            sequence["ids"][4 * piece["offset"] :][: 4 * piece["length"]]
            == piece["ids"]
        )


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, jobs.COUNTING_TOKENIZER])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = TokenEncoder(tokenizer.to_str())

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(tricky_texts)
    @example(LATIN_CHARACTER_TEXTS)
    def check_token_ids(texts):
        batches = encoder.encode(
            [pa.array(texts[i : i + 3]) for i in range(0, len(texts), 3)]
        )
        actual = [
            np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
            for batch in batches
            for ids in batch.to_pylist()
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    check_token_ids()
