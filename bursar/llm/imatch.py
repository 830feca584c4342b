"""I-Match fingerprints: hashes of a document's moderately rare terms.

The lexicon contains the terms within an inverse document frequency (IDF) band. The first hash covers a
document's sorted distinct lexicon terms. Each additional hash uses a random lexicon subset, which may
exclude the edited terms (Kołcz, Chowdhury and Alspector, "Improved robustness of signature-based
near-replica detection via lexicon randomization", 2004). The subsets shrink geometrically, so that
both short and long documents have some hashes that are unchanged by an edit.

Terms are lowercased and split on ASCII whitespace and punctuation. Null text is treated as empty.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    log,
    sha2,
    size,
    split,
    struct,
    try_divide,
    unhex,
    when,
    zip_with,
)

from bursar.llm.batches import (
    TokenizedTexts,
    map_texts,
    segment_sums,
    iter_slices,
    sorted_distinct,
    to_utf8_buffer,
    text_or_empty,
)
from bursar.plans.workspace import materialize

# Keep terms with a document frequency between 1 in 5 and 1 in 10,000.
IDF_BAND = (math.log(5), math.log(10_000))
# Maximum lexicon size to broadcast, at 8 bytes per term.
MAX_BROADCAST_TERMS = 8_000_000

_MIN_LEXICON_FRACTION = 1 / 2048
_TERM_COUNT_BUFFER_SIZE = 2_000_000
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def build_lexicon(
    documents: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    text_col: str = "text",
) -> DataFrame:
    """Return the hash (``term``) of each term whose IDF, ln(documents / document frequency), is in ``idf_band``.

    Every row counts as a document, including duplicate and empty ones. The lexicon size is bounded regardless
    of corpus size: it has at most e ** ``idf_band[1]`` times as many terms as the average document.
    """
    counts_df = documents.select(text_or_empty(text_col)).mapInArrow(
        _count_terms, "term bigint, documents bigint"
    )
    idf = log(lit(documents.count()) / F.sum("documents"))
    in_band_df = (
        counts_df.groupBy("term")
        .agg(idf.alias("idf"))
        .filter(col("idf").between(*idf_band))
    )
    return materialize(in_band_df.select("term"))


class IMatch:
    """Computes fingerprints of ``num_hashes`` hashes each for arbitrary texts, using a fixed lexicon.

    A lexicon with more than ``broadcast_terms`` terms is joined instead of broadcast, with identical results.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        num_hashes: int = 64,
        broadcast_terms: int = MAX_BROADCAST_TERMS,
    ) -> None:
        self._lexicon = lexicon
        self._shares = np.geomspace(1, _MIN_LEXICON_FRACTION, num_hashes)
        self._shared = None
        if lexicon.count() <= broadcast_terms:
            terms = np.sort(lexicon.toArrow()["term"].to_numpy())
            self._shared = lexicon.sparkSession.sparkContext.broadcast(terms)

    def with_fingerprints(
        self,
        documents: DataFrame,
        text_col: str = "text",
        output_col: str = "fingerprint",
    ) -> DataFrame:
        """Add a fingerprint of each full text: dot-separated hex hashes, starting with the full-lexicon hash.

        A hash that covers no terms is left blank. A text with no lexicon terms falls back to hashing all its
        terms, so that such texts do not all collide. Rows and other columns are unchanged, except
        that an existing ``output_col`` is replaced.
        """
        if self._shared is None:
            return self._joined(documents, text_col, output_col)
        broadcast_lexicon = self._shared
        fractions = self._shares

        def fingerprint_batch(texts: pa.StringArray) -> pa.Array:
            vocabulary, codes, offsets = _extract_term_sets(texts)
            in_lexicon = np.isin(
                vocabulary, broadcast_lexicon.value, assume_unique=True
            )
            return _compute_fingerprints(
                vocabulary[codes], in_lexicon[codes], offsets, fractions
            )

        return documents.withColumn(
            output_col, map_texts(text_col, fingerprint_batch, "string")
        )

    def _joined(
        self, documents: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        fractions = self._shares

        def list_terms(texts: pa.StringArray) -> pa.Array:
            vocabulary, codes, offsets = _extract_term_sets(texts)
            return pa.ListArray.from_arrays(offsets, vocabulary[codes])

        def fingerprint_batch(term_lists: pa.Array) -> pa.Array:
            terms, in_lexicon = (
                field.to_numpy(zero_copy_only=False)
                for field in term_lists.flatten().flatten()
            )
            offsets = term_lists.offsets.to_numpy()
            return _compute_fingerprints(
                terms, in_lexicon, offsets - offsets[0], fractions
            )

        digest = unhex(sha2(text_or_empty(text_col), 256)).alias("digest")
        fingerprints_df = (
            documents.select(digest, col(text_col).alias("text"))
            .dropDuplicates(["digest"])
            .select(
                "digest",
                explode(map_texts("text", list_terms, "array<bigint>")).alias("term"),
            )
            .join(self._lexicon.selectExpr("term", "true AS is_known"), "term", "left")
            .groupBy("digest")
            .agg(
                expr(
                    "sort_array(collect_list(struct(term, is_known IS NOT NULL))) AS terms"
                )
            )
            .select(
                "digest",
                arrow_udf(fingerprint_batch, "string")("terms").alias("fingerprint"),
            )
        )
        fingerprint = coalesce("fingerprint", lit("." * (len(fractions) - 1)))
        joined_df = documents.select(digest, struct("*").alias("row")).join(
            materialize(fingerprints_df), "digest", "left"
        )
        return joined_df.select(
            col("row").withField(output_col, fingerprint).alias("row")
        ).select("row.*")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching hashes in two fingerprints, ignoring those that are blank in both.

    Identical fingerprints score 1. Texts with no terms in common score 0.
    """
    matches = array_compact(
        zip_with(
            split(left, r"\."),
            split(right, r"\."),
            lambda a, b: when((a != "") | (b != ""), a == b),
        )
    )
    return coalesce(
        try_divide(size(array_remove(matches, False)), size(matches)), lit(1.0)
    )


def _extract_term_sets(
    texts: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct terms per text; text ``i`` has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""
    data, byte_offsets = to_utf8_buffer(pc.utf8_lower(texts))
    normalized = pa.py_buffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE))
    words = TokenizedTexts.of(
        pa.StringArray.from_buffers(len(texts), pa.py_buffer(byte_offsets), normalized)
    )
    vocabulary, inverse = np.unique(
        words.vocabulary_hashes().view(np.int64), return_inverse=True
    )
    doc_term_pairs = sorted_distinct(words.owners() << 32 | inverse[words.codes])
    return (
        vocabulary,
        doc_term_pairs & 0xFFFFFFFF,
        np.searchsorted(doc_term_pairs, np.arange(len(texts) + 1) << 32),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per term, pre-aggregated over as many slices as fit a fixed-size buffer."""

    def sum_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(counts)
            .group_by("term", use_threads=False)
            .aggregate([("documents", "sum")])
        )
        return sums.rename_columns({"documents_sum": "documents"}).to_batches()

    buffer = []
    for texts in (texts for batch in batches for texts in iter_slices(batch.column(0))):
        vocabulary, codes, _ = _extract_term_sets(texts)
        buffer.append(
            pa.record_batch({"term": vocabulary, "documents": np.bincount(codes)})
        )
        if sum(map(len, buffer)) > _TERM_COUNT_BUFFER_SIZE:
            yield from sum_counts(buffer)
            buffer = []
    if buffer:
        yield from sum_counts(buffer)


def _compute_fingerprints(
    terms: np.ndarray,
    in_lexicon: np.ndarray,
    offsets: np.ndarray,
    fractions: np.ndarray,
) -> pa.Array:
    use_all_terms = np.repeat(segment_sums(in_lexicon, offsets) == 0, np.diff(offsets))
    used_indices = np.flatnonzero(in_lexicon | use_all_terms)
    terms = terms[used_indices].view(np.uint64)
    offsets = np.searchsorted(used_indices, offsets)
    hash_columns = []
    for seed, fraction in enumerate(fractions):
        sampling_hashes = terms * np.uint64(xxhash.xxh64_intdigest(b"", seed) | 1)
        sampled = np.flatnonzero(
            sampling_hashes <= np.uint64(int(fraction * 2**64) - 1)
        )
        data, byte_offsets = (
            terms[sampled].tobytes(),
            (np.searchsorted(sampled, offsets) * terms.itemsize).tolist(),
        )
        hash_columns.append(
            [
                xxhash.xxh64_hexdigest(data[a:b], seed) if a < b else ""
                for a, b in pairwise(byte_offsets)
            ]
        )
    return pa.array(map(".".join, zip(*hash_columns)), pa.string())
