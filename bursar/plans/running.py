"""Skew-tolerant running aggregates, for groups that may be too large for one task.

A regular window sends each group to a single task. Here an oversized group is split into slices by
sort order. Each slice gets its own window, whose result is merged with the aggregate of the
preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from bursar.functions.money import coalesce_zero
from bursar.plans.frames import get_shuffle_partitions
from bursar.plans.workspace import materialize

# Sampling only determines the split points and never affects results. A group that would fill over
# half a shuffle partition is split into slices of about an eighth of a partition.
_SAMPLES_PER_PARTITION = 128
_LARGE_GROUP_MIN_SAMPLES = 64
_SAMPLES_PER_SLICE = 16
_MAX_SAMPLES = 1_000_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows that can be merged from per-slice partial aggregates."""

    value: Column | str
    over_window: Callable[[Column | str, WindowSpec], Column]
    of_slice: Callable[[Column | str, Column], Column]
    merge: Callable[[Column, Column], Column]


def preceding_sum(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, giving 0 if there are none."""
    return RunningAggregate(
        value,
        over_window=lambda column, window: coalesce_zero(F.sum(column).over(window)),
        of_slice=lambda column, _: F.sum(column),
        merge=lambda previous, current: coalesce_zero(previous) + current,
    )


def preceding_count() -> RunningAggregate:
    """Count the preceding rows."""
    return preceding_sum(lit(1))


def preceding_max(value: Column | str) -> RunningAggregate:
    """Take the maximum ``value`` of the preceding rows, or null if there is none."""
    return RunningAggregate(
        value,
        over_window=lambda column, window: F.max(column).over(window),
        of_slice=lambda column, _: F.max(column),
        merge=greatest,
    )


def preceding_last_value(value: Column | str) -> RunningAggregate:
    """Take the last non-null ``value`` of the preceding rows, or null if there is none."""
    return RunningAggregate(
        value,
        over_window=lambda column, window: last(column, ignorenulls=True).over(window),
        of_slice=lambda column, sort_key: max_by(
            column, when(isnotnull(column), sort_key)
        ),
        merge=lambda previous, current: coalesce(current, previous),
    )


class OrderedGroups:
    """A window partitioning and sort order, with split points for the oversized groups.

    ``partition_by`` names non-null columns, and ``order`` ascending columns that are unique within a
    group. The split points are sampled from ``df`` but are valid for any DataFrame with those columns,
    so compute them from a cheap scan and reuse them after the joins, as often as needed.
    """

    def __init__(
        self, df: DataFrame, partition_by: Sequence[str], order: Sequence[str]
    ) -> None:
        self._by = list(partition_by)
        self._order = list(order)
        self._turn = struct(*order)
        self.row_count = df.count()
        self._cuts, self._most_cuts = self._choose_cuts(df)

    def look_back(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per aggregate, computed over the preceding rows in each row's group."""
        if self._cuts is None:
            return df.withColumns(
                _aggregate_preceding_rows(aggregates, self._by, self._order)
            )

        keys = [*self._by, "_slice"]
        windowed_df = self._sliced(df, "left").withColumns(
            _aggregate_preceding_rows(aggregates, keys, self._order)
        )
        slice_aggs_df = (
            self._sliced(df, "inner")
            .groupBy(*keys)
            .agg(
                *(
                    agg.of_slice(agg.value, self._turn).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        slice_window = _build_preceding_window(self._by, ["_slice"])
        prefix_columns = (
            agg.over_window(name, slice_window).alias(name)
            for name, agg in aggregates.items()
        )
        prefix_aggs_df = slice_aggs_df.select(
            *keys, struct(*prefix_columns).alias("_carried")
        )
        merged_columns = {
            name: agg.merge(col(f"_carried.{name}"), col(name))
            for name, agg in aggregates.items()
        }
        return (
            windowed_df.join(broadcast(prefix_aggs_df), keys, "left")
            .withColumns(merged_columns)
            .select(*df.columns, *aggregates)
        )

    def look_back_again(
        self, df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Apply :meth:`look_back` to the output of an earlier call, materializing it first if needed.

        When groups are split, each call reads its input twice, so chaining would double the work per call.
        """
        return self.look_back(
            df if self._cuts is None else materialize(df), **aggregates
        )

    def _choose_cuts(self, df: DataFrame) -> tuple[DataFrame | None, int]:
        """Return one row of sorted split points per large group, and the maximum number in any group.

        Regardless of input size, there are at most about ``_MAX_SAMPLES / _SAMPLES_PER_SLICE``
        split points in total, which bounds the size of everything this class broadcasts.
        """
        sample_size = min(
            get_shuffle_partitions(df.sparkSession) * _SAMPLES_PER_PARTITION,
            _MAX_SAMPLES,
        )
        split_indices_sql = (
            f"sequence({_SAMPLES_PER_SLICE}, size(probes) - 1, {_SAMPLES_PER_SLICE})"
        )
        splits_df = (
            df.select(*self._by, *self._order)
            .sample(sample_size / max(self.row_count, sample_size), seed=0)
            .groupBy(*self._by)
            .agg(sort_array(collect_list(self._turn)).alias("probes"))
            .filter(f"size(probes) > {_LARGE_GROUP_MIN_SAMPLES}")
            .selectExpr(
                *self._by, f"transform({split_indices_sql}, i -> probes[i]) AS _cuts"
            )
        )
        splits_table = splits_df.toArrow()
        if splits_table.num_rows == 0:
            return None, 0
        return df.sparkSession.createDataFrame(splits_table, splits_df.schema), max(
            map(len, splits_table["_cuts"])
        )

    def _sliced(self, df: DataFrame, how: str) -> DataFrame:
        """Add ``_slice``, the number of the group's split points at or before the row, by binary search."""
        df = df.join(broadcast(self._cuts), self._by, how).withColumn("_slice", lit(0))
        sort_key_sql = f"struct({', '.join(self._order)})"
        for bit in reversed(range(self._most_cuts.bit_length())):
            step = 1 << bit
            reached_split_sql = f"get(_cuts, _slice + {step - 1}) <= {sort_key_sql}"
            df = df.withColumn(
                "_slice", expr(f"_slice + IF({reached_split_sql}, {step}, 0)")
            )
        return df.drop("_cuts")


def _build_preceding_window(
    partition_by: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding_rows(
    aggregates: dict[str, RunningAggregate],
    partition_by: Sequence[str],
    order: Sequence[str],
) -> dict[str, Column]:
    window = _build_preceding_window(partition_by, order)
    return {
        name: agg.over_window(agg.value, window) for name, agg in aggregates.items()
    }
