"""Encode texts to the same token ids as the ``tokenizers`` library, several times faster.

A tokenizer that lowercases, drops whitespace and uses an end-of-word suffix encodes words independently.
Each distinct word is therefore encoded only once, using vectorized BPE merges for Latin-alphabet words.
All other words, and all other tokenizer configurations, fall back to the library.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bursar.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    to_utf8_buffer,
    unify_vocabularies,
)
from bursar.llm.merge_table import MergeTable, byte_token_ids
from bursar.llm.vocabularies import load_tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

# Normalizer and pre-tokenizer config required for word-level encoding.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The first pattern detects words of visible ASCII and Latin-1 letters. The second is the split pattern
# above, restricted to their lowercase forms and extended to match the space between words.
_LATIN_WORD_PATTERN = "^[!-~À-ÖØ-öø-ÿ]+$"
_LATIN_PRE_TOKEN_PATTERN = re.compile(
    " |[a-zß-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^ a-zß-ÿ0-9]+"
)

_TEXT_BATCH_SIZE = 256
_WORD_BATCH_SIZE = 65_536


class TokenEncoder:
    """Encodes each text as one binary value of packed ``TOKEN_ID_DTYPE`` token ids."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = load_tokenizer(tokenizer_json)
        config = json.loads(tokenizer_json)
        model = config["model"]
        self._by_word = _supports_word_level_encoding(config)
        if self._by_word:
            self._specials = [token["content"] for token in config["added_tokens"]]
            self._merges = MergeTable(model["vocab"], model["merges"])
            self._inner_symbols = byte_token_ids(model["vocab"])
            self._last_symbols = byte_token_ids(
                model["vocab"], model["end_of_word_suffix"]
            )

    def encode(self, slices: Sequence[pa.StringArray]) -> Iterator[pa.LargeBinaryArray]:
        """Yield packed token ids for each slice. Passing more slices lets more words be deduplicated."""
        if not self._by_word:
            yield from map(self._by_library, slices)
            return
        words_by_slice = unify_vocabularies(
            [TokenizedTexts.of(texts) for texts in slices]
        )
        token_ids = self._of_words(words_by_slice[0].vocabulary)
        for words in words_by_slice:
            yield _joined(token_ids.take(words.codes), words.bounds)

    def _of_words(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        is_latin = pc.match_substring_regex(words, _LATIN_WORD_PATTERN)
        for special_token in self._specials:
            is_latin = pc.and_not(is_latin, pc.match_substring(words, special_token))
        token_ids = [
            self._by_library(words.filter(pc.invert(is_latin))),
            self._by_merging(words.filter(is_latin)),
        ]
        return pa.concat_arrays(token_ids).take(
            pc.sort_indices(pc.sort_indices(is_latin))
        )

    def _by_merging(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        def pre_tokenize(batch: pa.StringArray) -> pa.StringArray:
            joined_text = " ".join(batch.to_numpy(zero_copy_only=False)).lower() + " "
            return pa.array(_LATIN_PRE_TOKEN_PATTERN.findall(joined_text))

        matches = [
            pre_tokenize(words[offset : offset + _WORD_BATCH_SIZE])
            for offset in range(0, len(words), _WORD_BATCH_SIZE)
        ]
        matches = pa.chunked_array(matches, pa.string()).combine_chunks()
        separator_indices = (
            pc.indices_nonzero(pc.equal(matches, " ")).to_numpy().astype(np.int64)
        )
        pre_tokens = matches.filter(pc.not_equal(matches, " ")).dictionary_encode()

        data, offsets = to_utf8_buffer(pre_tokens.dictionary)
        symbols = self._inner_symbols[data]
        symbols[offsets[1:] - 1] = self._last_symbols[data[offsets[1:] - 1]]
        token_ids = _to_binary_array(*self._merges.merged(symbols, offsets)).take(
            pre_tokens.indices
        )
        return _joined(
            token_ids,
            np.append(0, separator_indices - np.arange(len(separator_indices))),
        )

    def _by_library(self, texts: pa.StringArray) -> pa.LargeBinaryArray:
        encoded_batches = []
        for offset in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts[offset : offset + _TEXT_BATCH_SIZE].to_pylist()
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            encoded_batches.append(
                _to_binary_array(
                    np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE),
                    lengths_to_offsets([*map(len, id_lists)]),
                )
            )
        return pa.chunked_array(encoded_batches, pa.large_binary()).combine_chunks()


def _supports_word_level_encoding(config: dict) -> bool:
    model = config["model"]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and bool(model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token["normalized"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )


def _to_binary_array(token_ids: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [
        None,
        pa.py_buffer(offsets * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(token_ids.astype(TOKEN_ID_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _joined(
    values: pa.LargeBinaryArray, group_offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Concatenate the values between consecutive ``group_offsets`` without copying the data buffer."""
    _, value_offsets, data = values.buffers()
    byte_offsets = np.frombuffer(value_offsets, np.int64)[group_offsets]
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(group_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), data],
    )
