"""Check the shared query plan helpers against plain Python, including skewed groups and long dependency chains."""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, struct

from bursar.plans import running, workspace
from bursar.plans.claims import granted_claims, allocate_by_component
from bursar.plans.components import connected_components
from bursar.plans.numbering import add_row_numbers
from bursar.plans.sieve import BloomFilter
from tests.one_by_one import find_components
from tests.tables import (
    assert_same_rows,
    configured,
    create_df,
    collect_rows,
    collect_values,
)

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def test_row_numbers_follow_sort_order_across_partitions(spark):
    df = spark.range(0, 300_000, 1, 7).selectExpr(
        "id", "id % 3 AS kind", "sha1(string(id)) AS text"
    )
    result_df = add_row_numbers(df, [desc("id")], "place", within=["kind"])

    assert result_df.select(spark_partition_id()).distinct().count() > 3
    assert [
        (row["kind"], row["place"], row["id"])
        for row in collect_rows(result_df.drop("text"))
    ] == [
        (kind, row_number, row_id)
        for kind in range(3)
        for row_number, row_id in enumerate(reversed(range(kind, 300_000, 3)), 1)
    ]


@pytest.mark.parametrize("hot_share", [0, 0.35, 1])
def test_running_aggregates_match_sequential_reference(spark, hot_share):
    rng = Random(1)
    rows = sorted(
        (
            0 if rng.random() < hot_share else rng.randint(1, 300),
            rng.randint(0, 9),
            row_id,
            rng.randint(-50, 50) if rng.random() < 0.02 else None,
        )
        for row_id in range(5000)
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        preceding_values = []
        for count, (_, _, row_id, value) in enumerate(group):
            aggregates = {
                "total": sum(preceding_values),
                "most": max(preceding_values, default=None),
                "last": ([None] + preceding_values)[-1],
            }
            expected.append({"id": row_id, "count": count, **aggregates})
            preceding_values += [] if value is None else [value]

    rng.shuffle(rows)
    df = create_df(spark, rows, "key bigint, day bigint, id bigint, value bigint")
    result_df = running.OrderedGroups(df, ["key"], ["day", "id"]).look_back(
        df,
        count=running.preceding_count(),
        total=running.preceding_sum("value"),
        most=running.preceding_max("value"),
        last=running.preceding_last_value("value"),
    )
    assert_same_rows(result_df.drop("key", "day", "value"), expected)


def test_skewed_group_is_split_across_tasks(spark):
    df = spark.range(600_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )
    result_df = running.OrderedGroups(df, ["key"], ["id"]).look_back(
        df, last=running.preceding_last_value("text")
    )
    task_counts_df = (
        result_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(F.count("last"))
    )
    assert max(hot_row_count for _, hot_row_count in task_counts_df.collect()) < 120_000


def allocate_sequentially(
    capacities: list[int], claims: list[tuple[int, int, int]]
) -> list[int]:
    remaining_capacity = list(capacities)
    used_tokens = set()
    granted_ids = []
    for claim_id, (pool, amount, token) in enumerate(claims):
        if amount <= remaining_capacity[pool] and token not in used_tokens:
            remaining_capacity[pool] -= amount
            used_tokens.add(token)
            granted_ids.append(claim_id)
    return granted_ids


def create_claims_df(spark, capacities, claims):
    rows = [
        (n, n, pool, capacities[pool], amount, token)
        for n, (pool, amount, token) in enumerate(claims)
    ]
    schema = "claim_id bigint, turn bigint, pool bigint, capacity bigint, amount bigint, token bigint"
    return create_df(spark, rows, schema)


def assert_matches_sequential_allocation(spark, capacities, claims):
    granted_df = granted_claims(create_claims_df(spark, capacities, claims))
    assert collect_values(granted_df, "claim_id") == allocate_sequentially(
        capacities, claims
    )


def make_claim_chains(
    num_chains: int, pools_per_chain: int
) -> list[tuple[int, int, int]]:
    """Build claim chains in which each pool has two claims and shares a token with each adjacent pool."""
    return [
        (n // 2, 1, (n + 1) // 2 + n // (2 * pools_per_chain))
        for n in range(2 * pools_per_chain * num_chains)
    ]


@few_examples
@given(
    capacities=st.lists(st.integers(5, 40), min_size=3, max_size=3),
    claims=st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 15), st.integers(0, 20)),
        min_size=30,
        max_size=60,
    ),
)
def test_arbitrary_claims_match_sequential_allocation(spark, capacities, claims):
    assert_matches_sequential_allocation(spark, capacities, claims)


def test_long_dependency_chains_match_sequential_allocation(spark):
    assert_matches_sequential_allocation(spark, [1] * 200, make_claim_chains(2, 100))


def test_independent_chains_are_distributed_across_tasks(spark):
    capacities = [1] * 600
    claims = make_claim_chains(200, 3)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        granted_df = allocate_by_component(create_claims_df(spark, capacities, claims))
        claim_ids, partition_ids = zip(
            *sorted(granted_df.withColumn("task", spark_partition_id()).collect())
        )
    assert list(claim_ids) == allocate_sequentially(capacities, claims)
    assert max(Counter(partition_ids).values()) < len(claim_ids) / 4


def test_connected_components_on_long_chain_star_and_pairs(spark):
    nodes = Random(2).sample(range(-500, 500), 700)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[201:600]),
    ]
    edges += zip(nodes[600::2], nodes[601::2])

    components_df = connected_components(create_df(spark, edges, "a bigint, b bigint"))
    component_by_node = dict(collect_values(components_df, "node", "component"))
    assert find_components(nodes, component_by_node.items()) == find_components(
        nodes, edges
    )
    assert len(set(component_by_node.values())) == 52


@pytest.mark.parametrize("keys", [["id"], ["id", "kind"]])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives_across_integer_types(
    spark, keys
):
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS id", "'a' AS kind")
    keys_df = df.filter("id IS NULL OR id % 100 = 0").withColumn(
        "id", col("id").cast("int")
    )
    key = struct(*keys) if keys[1:] else "id"
    bloom_filter = BloomFilter(keys_df, key)
    passed_ids = {row.id for row in bloom_filter.passed(df, key).collect()}
    assert {None, *range(100, 100_000, 100)} <= passed_ids
    assert bloom_filter.stopped(df, key).count() == 100_000 - len(passed_ids) > 98_900


def test_materialize_and_clean_up_keeps_only_final_result(spark):
    shared_folder = Path(spark.conf.get(workspace.SHARED_FOLDER_SETTING))
    paths_before = set(shared_folder.glob("scratch-*"))
    result_df = workspace.materialize_and_clean_up(
        spark, lambda: workspace.materialize(spark.range(9)).filter("id < 3")
    )
    assert (
        result_df.count(),
        len(set(shared_folder.glob("scratch-*")) - paths_before),
    ) == (3, 1)


def test_scratch_scope_writes_to_shared_folder_and_removes_only_its_own_files(spark):
    shared_folder = Path(spark.conf.get(workspace.SHARED_FOLDER_SETTING))
    outer_df = workspace.materialize(spark.range(3))
    paths_before = set(shared_folder.iterdir())
    with workspace.scratch_scope(spark):
        scoped_files = workspace.materialize(spark.range(3)).inputFiles()

    assert all(
        file.startswith(shared_folder.as_uri())
        for file in scoped_files + outer_df.inputFiles()
    )
    assert set(shared_folder.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_cluster_requires_shared_folder_setting():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
