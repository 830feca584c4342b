"""Count byte-level BPE tokens using vectorized, rank-synchronous merges over ragged arrays.

The distinct words in a batch are split into pre-tokens, which a :class:`MergeTable` merges in
lockstep. A text's token count is the number of symbols left in its words after merging.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from bursar.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    map_text_groups,
    segment_sums,
    to_utf8_buffer,
    unify_vocabularies,
)
from bursar.llm.merge_table import MergeTable, byte_token_ids
from bursar.llm.vocabularies import broadcast_tokenizer

_SPACE_BYTE = 0x20
_CHUNK_BATCH_SIZE = 4096
# Patterns to detect chunks of ASCII text and Latin-1 letters, and to split them like the byte-level pre-tokenizer.
_LETTERS = "a-zA-ZÀ-ÖØ-öø-ÿ"
_LATIN_CHUNK_PATTERN = rf"^[\t-\r -~{_LETTERS}]+$"
_LATIN_PRE_TOKEN_PATTERN = re.compile(
    rf" ?[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+"
)


def with_token_counts(
    documents: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    name: str = "n_tokens",
) -> DataFrame:
    """Add a column with the token count of each full text, matching the ``tokenizers`` library.

    No BOS or EOS token is added, and a special token that appears literally in a text counts as one token.
    Null and empty texts have a count of 0. Rows are processed independently, so duplicate rows and other
    columns are preserved, except that an existing ``name`` column is overwritten.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    _require_plain_byte_bpe(json.loads(tokenizer_broadcast.value))
    return documents.withColumn(
        name,
        map_text_groups(
            text, lambda: TokenCounter(tokenizer_broadcast.value).count, "bigint"
        ),
    )


class TokenCounter:
    """Counts tokens by pre-tokenizing texts and applying BPE merges once per distinct pre-token."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._merges = MergeTable(config["model"]["vocab"], config["model"]["merges"])
        self._symbols = byte_token_ids(config["model"]["vocab"])
        self._pre_tokenizer = ByteLevel(add_prefix_space=False)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special_pattern = "|".join(map(re.escape, special_tokens)) or r"[^\s\S]"

    def count(self, slices: Sequence[pa.StringArray]) -> Iterator[pa.Array]:
        """Yield an array of per-text token counts for each slice."""
        segments_by_slice = [
            pc.split_pattern_regex(texts, self._special_pattern) for texts in slices
        ]
        chunks_by_slice = unify_vocabularies(
            [_split_into_chunks(segments.flatten()) for segments in segments_by_slice]
        )
        token_counts = self._count_chunks(chunks_by_slice[0].vocabulary)
        for chunks, segments in zip(chunks_by_slice, segments_by_slice):
            segment_offsets = segments.offsets.to_numpy()
            yield pa.array(
                segment_sums(token_counts[chunks.codes], chunks.bounds[segment_offsets])
                + np.diff(segment_offsets)
                - 1
            )

    def _count_chunks(self, chunks: pa.StringArray) -> np.ndarray:
        batches = [
            self._split(chunks[offset : offset + _CHUNK_BATCH_SIZE])
            for offset in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        ]
        pre_token_lists = pa.chunked_array(
            batches, pa.list_(pa.string())
        ).combine_chunks()
        pre_tokens = pre_token_lists.flatten().dictionary_encode()
        data, offsets = to_utf8_buffer(pre_tokens.dictionary)
        _, merged_offsets = self._merges.merged(self._symbols[data], offsets)
        return segment_sums(
            np.diff(merged_offsets)[pre_tokens.indices.to_numpy()],
            lengths_to_offsets(pre_token_lists.value_lengths()),
        )

    def _split(self, chunks: pa.StringArray) -> pa.ListArray:
        """Pre-tokenize each chunk, deferring to ``tokenizers`` to classify letters and whitespace beyond Latin-1."""
        latin_mask = pc.match_substring_regex(chunks, _LATIN_CHUNK_PATTERN).to_numpy(
            zero_copy_only=False
        )
        return pa.array(
            (
                _LATIN_PRE_TOKEN_PATTERN.findall(chunk)
                if is_latin
                else [
                    chunk[start:end]
                    for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(chunk)
                ]
            )
            for chunk, is_latin in zip(
                chunks.to_numpy(zero_copy_only=False), latin_mask
            )
        )


def _split_into_chunks(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts losslessly into chunks of roughly one word.

    Splits occur before a space that is adjacent to a visible ASCII character. No pre-token spans such a
    boundary or depends on text beyond it, so chunks can be tokenized independently.
    """
    data, offsets = to_utf8_buffer(texts)
    is_visible = (data > _SPACE_BYTE) & (data < 0x7F)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-2] |= (data[1:-1] == _SPACE_BYTE) & (
        is_visible[:-2] | is_visible[2:] & ~is_text_start[2:-1]
    )
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    ).dictionary_encode()
    return TokenizedTexts(
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(chunk_offsets, offsets),
    )


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "tokens can be counted only for plain byte-level BPE without a normalizer"
        )
