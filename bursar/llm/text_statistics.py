"""Language-agnostic text quality statistics, transformed to be approximately normally distributed."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from bursar.llm.batches import (
    TokenizedTexts,
    run_start_mask,
    map_texts,
    segment_sums,
    sorted_distinct,
    to_utf8_buffer,
)

_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
_CHAR_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": _SENTENCE_PUNCTUATION,
    "symbols": "".join(sorted(set(string.punctuation) - set(_SENTENCE_PUNCTUATION))),
    "line_ends": "\n",
}
STATISTIC_NAMES = (
    "words",
    "word_length",
    *_CHAR_CLASSES,
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
)

# Added to the ratio denominators so that very short texts do not produce extreme values.
_SMOOTHING_WORDS = 8
_SMOOTHING_BYTES = 48
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_statistics(text: Column | str = "text") -> Column:
    """Compute ``STATISTIC_NAMES`` over the full text as an array of finite doubles. Null is treated as empty."""

    def compute_statistics(texts: pa.StringArray) -> pa.Array:
        values = statistics_matrix(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(STATISTIC_NAMES), values.ravel()
        )

    return map_texts(text, compute_statistics, "array<double>")


def statistics_matrix(texts: pa.StringArray) -> np.ndarray:
    """Return one row per text: log word count, log bytes per word, and the square root of each ratio."""
    data, offsets = to_utf8_buffer(texts)
    words = TokenizedTexts.of(texts)
    n_bytes = np.diff(offsets) + _SMOOTHING_BYTES
    n_words = np.diff(words.bounds) + _SMOOTHING_WORDS
    raw_bytes = data.tobytes()
    char_class_counts = [
        segment_sums(
            np.frombuffer(
                raw_bytes.translate(
                    bytes(chr(byte) in char_class for byte in range(256))
                ),
                bool,
            ),
            offsets,
        )
        for char_class in _CHAR_CLASSES.values()
    ]
    is_short = np.diff(to_utf8_buffer(words.vocabulary)[1]) <= 3
    word_level_counts = [
        segment_sums(is_short[words.codes], words.bounds),
        *_count_repeated_words(words),
        _count_repeated_trigrams(words),
    ]
    ratios = [
        *(count / n_bytes for count in char_class_counts),
        *(count / n_words for count in word_level_counts),
    ]
    return np.column_stack(
        [np.log(n_words), np.log(n_bytes / n_words), *np.sqrt(ratios)]
    )


def _count_repeated_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Count word repeats per text, in total and for the most frequent word. First occurrences are excluded."""
    text_word_keys = np.sort(words.owners() << 32 | words.codes)
    run_starts = np.flatnonzero(run_start_mask(text_word_keys))
    text_indices = text_word_keys[run_starts] >> 32
    repeats = np.diff(run_starts, append=len(text_word_keys)) - 1
    total_repeats, max_repeats = np.zeros((2, len(words.bounds) - 1), np.int64)
    np.add.at(total_repeats, text_indices, repeats)
    np.maximum.at(max_repeats, text_indices, repeats)
    return total_repeats, max_repeats


def _count_repeated_trigrams(words: TokenizedTexts) -> np.ndarray:
    """Count the word trigrams in each text that duplicate an earlier trigram."""
    codes = words.codes.astype(np.uint64)
    trigram_hashes = np.zeros(len(codes), np.uint64)
    trigram_hashes[2:] = (codes[:-2] << 32 | codes[1:-1]) * _HASH_MULTIPLIER + codes[2:]
    return np.array(
        [
            max(end - start - 2, 0)
            - len(sorted_distinct(trigram_hashes[start + 2 : end]))
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
    )
