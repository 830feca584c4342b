"""Vectorized byte-pair encoding (BPE) merges over many short sequences.

The sequences are concatenated into one array. Each pass merges the lowest-ranked pair in every
sequence, so a batch needs only as many passes as its longest sequence does.
"""

from __future__ import annotations

import numpy as np

from bursar.llm.batches import lengths_to_offsets, run_start_mask, segment_sums

_SEQUENCE_BATCH_SIZE = 16_384
_REMOVED_TOKEN = -1


class MergeTable:
    """BPE merge rules. Assumes each token is created before a merge uses it, as in any trained vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        keys = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs],
            np.int64,
        )
        self._no_merge = len(pairs)
        self._ranks = np.append(np.argsort(keys), self._no_merge)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._results = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int64
        )

    def merged(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to the non-empty sequences delimited by ``offsets``; return the new symbols and offsets."""
        symbols = symbols.astype(np.int64)
        for start in range(0, len(offsets) - 1, _SEQUENCE_BATCH_SIZE):
            batch_offsets = offsets[start : start + _SEQUENCE_BATCH_SIZE + 1]
            self._merge_in_place(
                symbols[batch_offsets[0] : batch_offsets[-1]], np.diff(batch_offsets)
            )
        keep_mask = symbols != _REMOVED_TOKEN
        return symbols[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))

    def _merge_in_place(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Merge one batch. ``positions`` indexes the symbols left in unfinished sequences; ``ranks`` holds their pair ranks."""
        positions = np.arange(len(symbols))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._no_merge
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != self._no_merge
            pair_starts = _drop_overlapping_positions(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            symbols[positions[pair_starts]], symbols[positions[pair_starts + 1]] = (
                self._results[ranks[pair_starts]],
                _REMOVED_TOKEN,
            )

            is_active[pair_starts + 1], ranks[pair_starts] = False, _REMOVED_TOKEN
            active = np.flatnonzero(is_active)
            positions = positions[active]
            ranks = ranks[active]
            lengths = segment_sums(is_active, offsets)[min_ranks != self._no_merge]
            merged_indices = np.flatnonzero(ranks == _REMOVED_TOKEN)
            for stale_indices in (merged_indices, merged_indices - 1):
                next_positions = positions.take(stale_indices + 1, mode="clip")
                ranks[stale_indices] = self._rank(
                    symbols[positions[stale_indices]], symbols[next_positions]
                )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], self._no_merge
        )


def byte_token_ids(vocabulary: dict[str, int], suffix: str = "") -> np.ndarray:
    """Return each byte's token id. Visible Latin-1 bytes map to themselves, the rest to code points from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    byte_chars = (
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    )
    return np.array([vocabulary[char + suffix] for char in byte_chars], np.int32)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. of each run of consecutive positions, since adjacent pairs (as in ``aaaa``) overlap."""
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(run_start_mask(positions - indices), indices, 0)
    )
    return positions[(indices - run_start) % 2 == 0]
