"""Helpers for vectorized processing of text columns in Arrow slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 2 << 20
_SLICES_PER_GROUP = 8


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF that maps arrays of complete, non-null texts to one value each.

    Multiple such columns in the same projection share a Python worker.
    """

    def process_batch(batch: pa.Array) -> pa.Array:
        values = pa.concat_arrays([func(texts) for texts in iter_slices(batch)])
        _release_memory()
        return values

    return arrow_udf(process_batch, return_type)(text_or_empty(text))


def map_text_groups(
    text: Column | str,
    func_factory: Callable[[], Callable[[list[pa.Array]], Iterable[pa.Array]]],
    return_type: str,
) -> Column:
    """Like :func:`map_texts`, for functions that are expensive to initialize and benefit from batching.

    ``func_factory`` is called lazily, once per task. The function it returns takes a list of slices
    and produces one array of values per slice.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (texts for batch in batches for texts in iter_slices(batch))
        func = None
        while group := list(islice(slices, _SLICES_PER_GROUP)):
            func = func or func_factory()
            yield from func(group)
        _release_memory()

    return arrow_udf(process_batches, return_type)(text_or_empty(text))


def _release_memory() -> None:
    """Release unused Arrow memory, since reused Python workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``SLICE_BYTES`` plus one text, without splitting any text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(slice_ids)), len(texts)]
    ):
        yield texts[start:end].cast(pa.string())


def to_utf8_buffer(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit each text."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace into dictionary-encoded tokens.

    The tokens of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.
    """

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> TokenizedTexts:
        trimmed = pc.ascii_trim_whitespace(texts)
        token_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = token_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.offsets.to_numpy(),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry that is stable across machines."""
        token_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )


def unify_vocabularies(parts: Sequence[TokenizedTexts]) -> list[TokenizedTexts]:
    """Re-encode all parts against a single shared vocabulary."""
    shared = pa.concat_arrays([part.vocabulary for part in parts]).dictionary_encode()
    code_maps = np.split(
        shared.indices.to_numpy(), np.cumsum([len(part.vocabulary) for part in parts])
    )
    return [
        TokenizedTexts(shared.dictionary, code_map[part.codes], part.bounds)
        for part, code_map in zip(parts, code_maps)
    ]
