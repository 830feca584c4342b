"""Bloom filtering to reduce a large table to a small set of keys before any shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from bursar.plans.frames import semi_join

# Caps the broadcast filter at 2**_WORD_INDEX_BITS rows of 16 bytes each.
_WORD_INDEX_BITS = 18
_BITS_PER_KEY = 2


class BloomFilter:
    """A Bloom filter over the values of ``key`` in ``keys_df``, stored as a table of 64-bit words.

    There are no false negatives, and the false positive rate is about 5% at two million values. The
    table never exceeds 2**18 rows; adding more values only raises the false positive rate. Null is
    treated like any other value.
    """

    def __init__(self, keys_df: DataFrame, key: Column | str) -> None:
        word_index, mask = _hash_to_word_and_mask(key)
        self._key_type = keys_df.select(key).dtypes[0][1]
        self._words = keys_df.groupBy(word_index.alias("_sieve_word")).agg(
            bit_or(mask).alias("_sieve_bits")
        )

    def passed(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._join(df, key, "left_semi")

    def stopped(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of :meth:`passed`."""
        return self._join(df, key, "left_anti")

    def _join(self, df: DataFrame, key: Column | str, how: str) -> DataFrame:
        # Cast first: equal values of different types, such as int and bigint, have different hashes.
        word_index, mask = _hash_to_word_and_mask(
            (col(key) if isinstance(key, str) else key).try_cast(self._key_type)
        )
        words_df = self._words
        is_set = (words_df["_sieve_word"] == word_index) & (
            bitwise_not(words_df["_sieve_bits"]).bitwiseAND(mask) == 0
        )
        return df.join(broadcast(words_df), is_set, how)


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Perform an exact semi join, using a Bloom filter to drop most unmatched rows during the scan.

    ``keys_df`` is read twice.
    """
    key = struct(*keys)
    return semi_join(BloomFilter(keys_df, key).passed(df, key), keys_df, *keys)


def _hash_to_word_and_mask(key: Column | str) -> tuple[Column, Column]:
    """Return the key's word index, taken from the high bits of its hash, and its bit mask in that word."""
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, p) for p in bit_positions),
    )
    return shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS), mask
