"""Shingling, MinHash signatures, and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search", 2012). It only discards candidates; the rest are verified with exact Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bursar.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    segment_sums,
    sorted_distinct,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair exactly at the threshold shares no band with probability
    ``(1 - threshold ** band_size) ** bands``, two in a million by default. A candidate is pruned
    once its probability of reaching the threshold, given the hashes compared so far, falls below
    ``miss_probability`` divided by the number of batches. More similar pairs are missed far less often.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    band_size: int = 5
    batch_size: int = 48
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if min(self.shingle_words, self.bands, self.band_size, self.batch_size) < 1:
            raise ValueError(
                "shingle_words, bands, band_size and batch_size must be positive"
            )


class MinHasher:
    """Vectorized MinHash and LSH operations for a :class:`SimilarityConfig`."""

    def __init__(self, config: SimilarityConfig) -> None:
        self.similarity = config
        self.length = config.bands * config.band_size
        seeds = range(self.length + self.length % 2)
        multipliers = [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in seeds]
        self._multipliers = np.array(multipliers, np.uint32).reshape(2, -1)
        self._threshold = Fraction(config.threshold).limit_denominator(10**6)

        batch_ends = [
            *range(config.batch_size, self.length, config.batch_size),
            self.length,
        ]
        batch_miss_probability = config.miss_probability / len(batch_ends)
        self._batches = [
            (
                slice(start, end),
                min_required_matches(end, self._threshold, batch_miss_probability),
            )
            for start, end in pairwise([0, *batch_ends])
        ]

    def shingle_sets(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes. A short text forms a single shingle."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        hashes = words.vocabulary_hashes()[words.codes]
        for start, end in pairwise(words.bounds):
            width = min(self.similarity.shingle_words, end - start)
            shingles = np.zeros(end - start - width + 1 if width else 0, np.uint64)
            for word_index in range(start, start + width):
                shingles += hashes[word_index : word_index + len(shingles)]
                shingles *= _HASH_MULTIPLIER
                shingles ^= shingles >> 32
            yield sorted_distinct(shingles)

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the MinHash signature, 16 bits per permutation. Permutations alternate between 32-bit hash halves."""
        halves = shingles.view(np.uint32).reshape(-1, 2, 1)
        min_hashes = np.full_like(self._multipliers, 0xFFFFFFFF)
        for start in range(0, len(halves), _SHINGLE_BATCH_SIZE):
            permuted = halves[start : start + _SHINGLE_BATCH_SIZE] * self._multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (
            (min_hashes ^ (min_hashes >> 16))
            .astype(np.uint16)
            .T.ravel()[: self.length]
            .tobytes()
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key for each signature and band. Identical bands produce identical keys."""
        band_size = self.similarity.band_size
        weights = self._multipliers.ravel()[:band_size]
        return (signatures.reshape(len(signatures), -1, band_size) * weights).sum(
            axis=2, dtype=np.uint32
        )

    def survivors(
        self, signatures: np.ndarray, query_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidate rows that pass BayesLSH pruning against row ``query_index`` in every hash batch."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in self._batches:
            if not len(candidates):
                break
            matches += (
                signatures[candidates, batch] == signatures[query_index, batch]
            ).sum(axis=1)
            keep_mask = matches >= min_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates

    def reach_threshold(
        self, query: np.ndarray, candidates: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the shingle sets that meet the Jaccard threshold with ``query``, using integer arithmetic."""
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        overlap = segment_sums(
            query.take(np.searchsorted(query, flattened), mode="clip") == flattened,
            lengths_to_offsets(sizes),
        )
        return (
            overlap * self._threshold.denominator
            >= (len(query) + sizes - overlap) * self._threshold.numerator
        )


def min_required_matches(
    num_compared: int, threshold: Fraction, miss_probability: float
) -> int:
    """Return the minimum match count for which P(similarity >= threshold | matches) is at least ``miss_probability``.

    Under a uniform prior, m matches in n give the posterior Beta(m + 1, n - m + 1). Its mass above the
    threshold is the probability of at most m successes in n + 1 trials with success rate ``threshold``.
    """
    trials = num_compared + 1
    binomial_pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(num_compared)
    )
    return sum(posterior < miss_probability for posterior in accumulate(binomial_pmf))
