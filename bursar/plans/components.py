"""Connected components by iterative graph contraction.

Each iteration labels every node with the lowest-ranked node among itself and its neighbours, then
merges nodes that share a label. Re-randomizing the ranks shrinks the graph by a constant factor per
iteration, even if it is one long chain (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, xxhash64

from bursar.plans.frames import repartition_for_skew_join
from bursar.plans.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the bigint edge list ``(a, b)``.

    A component's label is one of its node ids, not necessarily the lowest. ``edges_df`` is read
    several times.
    """
    label_mappings = []
    while not edges_df.isEmpty():
        label_mappings.append(
            materialize(_find_min_neighbours(edges_df, len(label_mappings)))
        )
        edges_df = materialize(_contract_edges(edges_df, label_mappings[-1]))

    labels_df = (
        label_mappings.pop()
        if label_mappings
        else edges_df.selectExpr("a AS node", "b AS component")
    )
    for mapping_df in reversed(label_mappings):
        final_labels_df = labels_df.selectExpr(
            "node AS component", "component AS final"
        )
        labels_df = mapping_df.join(final_labels_df, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels_df


def _find_min_neighbours(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Return each node's new label. Iteration 0 ranks by id, collapsing stars with a low-id hub in one step."""
    rank = xxhash64("other", lit(iteration)) if iteration else col("other")
    return (
        edges_df.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
        .groupBy("node")
        .agg(min_by("other", rank).alias("component"))
    )


def _contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        endpoint_labels_df = labels_df.selectExpr(
            f"node AS {endpoint}", f"component AS new_{endpoint}"
        )
        edges_df = edges_df.join(
            repartition_for_skew_join(endpoint_labels_df, endpoint), endpoint
        )
    return (
        edges_df.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
