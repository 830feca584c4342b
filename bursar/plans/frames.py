"""Helpers for combining DataFrames and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin. Use before work that costs far more than the shuffle."""
    return df.repartition(get_shuffle_partitions(df.sparkSession))


def repartition_for_skew_join(df: DataFrame, *keys: str) -> DataFrame:
    """Prepare ``df`` for a join against a side with skewed keys, without changing its rows.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle. A side that was just grouped or joined on the same keys needs no shuffle, which
    disables the optimization. Wrapping the keys in a no-op expression forces the join to shuffle
    that side again, unless it is small enough to be broadcast.
    """
    return df.withColumns({key: greatest(key, key) for key in keys})


def semi_join(left_df: DataFrame, right_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``left_df`` whose keys occur in ``right_df``, which may have duplicate keys."""
    return left_df.join(_distinct_keys(right_df, keys), list(keys), "left_semi")


def anti_join(left_df: DataFrame, right_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``left_df`` whose keys do not occur in ``right_df``."""
    return left_df.join(_distinct_keys(right_df, keys), list(keys), "left_anti")


def _distinct_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return repartition_for_skew_join(df.select(*keys).distinct(), *keys)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the actions concurrently, so that small jobs can use cores that large ones leave idle.

    Each action inherits the caller's job group, scheduler pool and scratch scope.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
