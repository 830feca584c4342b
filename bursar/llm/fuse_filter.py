"""A binary fuse filter for approximate membership tests on 64-bit keys, using about nine bits per key.

Each key maps to three slots in adjacent segments of a byte array, assigned so that they XOR to the
key's fingerprint (Graf and Lemire, "Binary fuse filters: fast and smaller than xor filters", 2022).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np


@dataclass(frozen=True)
class FuseFilter:
    """An immutable membership filter with no false negatives and a false positive rate of 1/256."""

    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from the keys, retrying with the next seed in the rare case that construction fails."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), 18)
        slots_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(3, math.ceil(size * slots_per_key / segment_length))
        for seed in count():
            candidate = cls(
                seed, segment_length, np.zeros(num_segments * segment_length, np.uint8)
            )
            if candidate._solve(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.table[slots], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the three slot indices and the fingerprint for each key."""
        hashes = _splitmix64(_splitmix64(keys.astype(np.uint64)) + np.uint64(self.seed))
        length = self.segment_length
        segment = ((hashes >> 8) % (len(self.table) // length - 2)).astype(np.int64)
        offsets = (
            _splitmix64(hashes)[:, None] >> np.array([0, 20, 40], np.uint64)
        ) % length
        return (segment[:, None] + np.arange(3)) * length + offsets.astype(
            np.int64
        ), hashes.astype(np.uint8)

    def _solve(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order. Return False if peeling fails."""
        slots, fingerprints = self._locate(keys)
        slot_counts = np.bincount(slots.ravel(), minlength=len(self.table))
        # Track the XOR of each slot's key indices: once a single key remains, it equals that key's index.
        key_index_xor = np.zeros(len(self.table), np.int64)
        np.bitwise_xor.at(key_index_xor, slots, np.arange(len(keys))[:, None])

        peel_rounds = []
        singleton_slots = np.flatnonzero(slot_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_xor[singleton_slots], return_index=True
            )
            peel_rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slots[peeled]
            np.subtract.at(slot_counts, affected_slots, 1)
            np.bitwise_xor.at(key_index_xor, affected_slots, peeled[:, None])
            singleton_slots = affected_slots[slot_counts[affected_slots] == 1]
        if slot_counts.any():
            return False

        for peeled, assigned_slots in reversed(peel_rounds):
            self.table[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.table[slots[peeled]], axis=1
            )
        return True


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
