"""Parallel first-come, first-served allocation.

A claim requests an ``amount`` from a ``pool`` and carries a uniqueness key, its ``token``. In
``turn`` order, a claim is granted if its pool has enough ``capacity`` left and no granted claim has
the same token. A rejected claim consumes neither capacity nor its token. This models both payments
(the pool is a due, the token a receipt) and applications for limited places (the pool is a
scholarship, the token a student).

Shared tokens create dependencies between pools, so pools cannot be processed independently. Instead,
each iteration resolves the claims whose outcome does not depend on a pending claim, leaving a smaller
instance of the same problem. The remaining claims are split into connected components (groups of
pools that share no token with other groups), which are processed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from bursar.plans.components import connected_components
from bursar.plans.frames import (
    repartition_for_skew_join,
    get_shuffle_partitions,
    union_all,
)
from bursar.plans.running import OrderedGroups, preceding_max, preceding_sum
from bursar.plans.workspace import materialize

# Stop if an iteration leaves more than this fraction of its claims pending: it has hit a dependency chain.
_STALL_RATIO = 0.9

_COLUMNS = ("claim_id", "turn", "pool", "capacity", "amount", "token")


def granted_claims(claims: DataFrame) -> DataFrame:
    """Return the ``claim_id`` of every claim that sequential processing would grant.

    ``claim_id`` and ``turn`` are unique, ``pool`` is a bigint, ``amount`` is a positive bigint, and
    ``capacity`` is a bigint that is constant within a pool. ``claims`` is read several times.

    Each iteration parallelizes even a single hot pool. Iteration continues until the pending claims
    are no more than one average shuffle partition of the input. It only stops earlier on a long chain
    of claims that each depend on the previous one, which is inherently sequential.
    """
    pending_df = claims.select(*_COLUMNS).filter("amount <= capacity")
    granted_dfs = []
    pool_groups = OrderedGroups(pending_df, ["pool"], ["turn"])
    pending_count = pool_groups.row_count
    rows_per_task = pending_count / get_shuffle_partitions(claims.sparkSession)
    while True:
        granted_df, pending_df = _resolve_guaranteed_claims(pending_df, pool_groups)
        granted_dfs.append(granted_df.select("claim_id"))
        pending_df = materialize(_get_remaining_claims(pending_df, granted_df))
        previous_count = pending_count
        pending_count = pending_df.count()
        if pending_count == 0:
            return union_all(granted_dfs)
        if (
            pending_count <= rows_per_task
            or pending_count > _STALL_RATIO * previous_count
        ):
            return union_all(
                [*granted_dfs, materialize(allocate_by_component(pending_df))]
            )


def allocate_by_component(claims: DataFrame) -> DataFrame:
    """Allocate sequentially within each connected component of pools and return each granted ``claim_id``."""

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_group = None
        remaining_capacity = {}
        used_tokens = set()
        for batch in batches:
            granted_mask = []
            columns = (
                batch[name].to_pylist()
                for name in ("group", "pool", "capacity", "amount", "token")
            )
            for group, pool, capacity, amount, token in zip(*columns):
                if group != current_group:
                    current_group = group
                    remaining_capacity = {}
                    used_tokens = set()
                is_granted = (
                    amount <= remaining_capacity.setdefault(pool, capacity)
                    and token not in used_tokens
                )
                if is_granted:
                    remaining_capacity[pool] -= amount
                    used_tokens.add(token)
                granted_mask.append(is_granted)
            yield batch.select(["claim_id"]).filter(pa.array(granted_mask, pa.bool_()))

    min_pools_df = claims.groupBy("token").agg(F.min("pool").alias("a"))
    edges_df = claims.join(
        repartition_for_skew_join(min_pools_df, "token"), "token"
    ).filter("pool != a")
    components_df = connected_components(
        materialize(edges_df.selectExpr("a", "pool AS b"))
    )
    return (
        claims.join(components_df.withColumnRenamed("node", "pool"), "pool", "left")
        .withColumn("group", coalesce("component", "pool"))
        .repartition("group")
        .sortWithinPartitions("group", "turn")
        .mapInArrow(allocate_partition, claims.select("claim_id").schema)
    )


def _resolve_guaranteed_claims(
    claims: DataFrame, pool_groups: OrderedGroups
) -> tuple[DataFrame, DataFrame]:
    """Return the claims that are guaranteed to be granted and those that are still pending.

    A claim is firm (``is_firm``) if it is the earliest with its token, so only insufficient capacity
    can reject it. A firm claim is granted if it fits even after all earlier claims on its pool. Any
    claim is dropped if it does not fit after the earlier firm claims and none of those is larger:
    either they were all granted, or one was rejected for an amount no greater than this claim's.
    """
    firm_df = claims.groupBy("token").agg(expr("min_by(claim_id, turn) AS claim_id"))
    flagged_df = claims.join(
        firm_df.selectExpr("claim_id", "true AS is_firm"), "claim_id", "left"
    )
    firm_amount = expr("IF(is_firm, amount, NULL)")
    evaluated_df = materialize(
        pool_groups.look_back(
            flagged_df,
            asked=preceding_sum("amount"),
            firmly_asked=preceding_sum(firm_amount),
            largest_firm=preceding_max(firm_amount),
        )
        .filter("firmly_asked + amount <= capacity OR amount < largest_firm")
        .selectExpr(
            *_COLUMNS,
            "is_firm IS NOT NULL AND asked + amount <= capacity AS is_granted",
        )
    )
    return evaluated_df.filter("is_granted"), evaluated_df.filter("NOT is_granted")


def _get_remaining_claims(claims: DataFrame, granted_df: DataFrame) -> DataFrame:
    """Return the claims that can still be granted, with granted amounts deducted from ``capacity``."""
    used_capacity_df = granted_df.groupBy("pool").agg(expr("sum(amount) AS spent"))
    return (
        claims.join(granted_df.select("token"), "token", "left_anti")
        .join(repartition_for_skew_join(used_capacity_df, "pool"), "pool", "left")
        .withColumn("capacity", expr("capacity - coalesce(spent, 0)"))
        .filter("amount <= capacity")
        .select(*_COLUMNS)
    )
