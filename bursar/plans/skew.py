"""Salted left joins from a parent table to several child tables with skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from bursar.plans.frames import get_shuffle_partitions, union_all

# Sampling only determines which keys are salted and never affects results. A key is hot if it would
# fill over half of a child's shuffle partition, and is split into slices of about an eighth of one.
_SAMPLES_PER_PARTITION = 128
_HOT_KEY_MIN_SAMPLES = 64
_SAMPLES_PER_SLICE = 16


def salted_left_join(
    parent_df: DataFrame, child_dfs: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left-join ``parent_df`` to each child on ``key``, shuffling each table once.

    Spark cannot split a hot key on the nullable side of an outer join. Instead, a hot key's rows are
    salted across slices in the child where it is most skewed, and its rows in the other tables are
    replicated to every slice. Hot keys are detected eagerly; there are at most about two per shuffle
    partition.
    """
    hot_keys = _find_hot_keys(child_dfs, key)

    def lookup_by_key(mapping: dict[int, int], default: int) -> Column:
        lookup_map = create_map(*map(lit, chain(*mapping.items()))).cast(
            "map<bigint, int>"
        )
        return coalesce(lookup_map[col(key)], lit(default))

    num_slices = lookup_by_key(
        {value: count for value, (_, count) in hot_keys.items()}, 1
    )
    skewed_child_index = lookup_by_key(
        {value: index for value, (index, _) in hot_keys.items()}, -1
    )
    all_slices = sequence(lit(0), num_slices - 1)

    joined_df = parent_df.withColumn("_slice", explode(all_slices))
    for child_index, child_df in enumerate(child_dfs):
        hashed_slice = array(pmod(F.hash(child_df.columns[0]), num_slices))
        salt = explode(
            when(skewed_child_index == child_index, hashed_slice).otherwise(all_slices)
        )
        salted_df = child_df.select(
            "*", salt.alias("_slice"), lit(True).alias("_is_found")
        )
        # Drop a hot key's empty slices, which would otherwise look like a parent with no children.
        joined_df = (
            joined_df.join(salted_df, [key, "_slice"], "left")
            .filter(col("_is_found") | (skewed_child_index != child_index))
            .drop("_is_found")
        )
    return joined_df.drop("_slice")


def _find_hot_keys(
    child_dfs: Sequence[DataFrame], key: str
) -> dict[int, tuple[int, int]]:
    """Map each hot key to the index of the child with the most sampled rows for it, and a slice count."""
    keys_df = union_all(
        child_df.select(key, lit(i).alias("child"))
        for i, child_df in enumerate(child_dfs)
    )
    sample_size = get_shuffle_partitions(keys_df.sparkSession) * _SAMPLES_PER_PARTITION
    fractions = {
        index: min(1.0, sample_size / count)
        for index, count in keys_df.groupBy("child").count().collect()
    }
    sample_counts_df = (
        keys_df.sampleBy("child", fractions, seed=0).groupBy(key, "child").count()
    )
    hot_key_rows = sample_counts_df.filter(
        f"count > {_HOT_KEY_MIN_SAMPLES} AND {key} IS NOT NULL"
    ).collect()
    sorted_rows = sorted(hot_key_rows, key=lambda row: row["count"])
    return {
        value: (index, math.ceil(count / _SAMPLES_PER_SLICE))
        for value, index, count in sorted_rows
    }
