"""Segment students by payment behaviour using k-means.

All three features are ratios between 0 and 1, so Spark can aggregate any number of students into a
fixed-size grid of weighted cells. Centroids are fitted to those cells, and each student is then assigned
to the centroid nearest to their own features. This takes two scans instead of one per iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, count, expr, lit, struct

from bursar.ledger import Ledger
from bursar.plans.workspace import materialize

FEATURE_COLUMNS = ("paid_share", "fined_share", "open_share")

GRID_STEPS = 32

_NUM_RESTARTS = 16
_MAX_ITERATIONS = 50

Centroid = Sequence[float]


def payer_segments(
    ledger: Ledger, num_segments: int = 4, grid_steps: int = GRID_STEPS
) -> DataFrame:
    """Return each billed student's features and segment. Segment 1 has the lowest mean paid share.

    Centroids are fitted to at most ``(grid_steps + 1) ** 3`` cells that aggregate all students. A finer
    grid gives more accurate centroids, but collects more cells to the driver.
    """
    students = materialize(
        ledger["dues"]
        .groupBy("student_id")
        .agg(
            expr("double(sum(total_fee)) AS billed"),
            expr("double(coalesce(sum(amount_paid), 0)) AS paid"),
            expr("count_if(late_fine > 0) / count(*) AS fined_share"),
            expr("count_if(balance > 0) / count(*) AS open_share"),
        )
        .filter("billed > 0")
        .withColumn("paid_share", expr("greatest(0, least(1, paid / billed))"))
        .select("student_id", *FEATURE_COLUMNS)
    )
    centroids = _fit_centroids(students, num_segments, grid_steps)
    if not centroids:
        return students.withColumn("segment", lit(1))
    centroids, clusters = _reseed_empty_clusters(students, centroids, num_segments)
    ranked_indices = [
        cluster.centre
        for cluster in sorted(clusters, key=lambda c: (c.mean_paid, c.centre))
    ]
    segment = array_position(
        lit(ranked_indices), _nearest_centroid(centroids)["centre"]
    )
    return students.withColumn("segment", segment.cast("int"))


def summarize_segments(segments: DataFrame) -> DataFrame:
    """Return each segment's size and feature means."""
    means = (avg(name).alias(name) for name in FEATURE_COLUMNS)
    return (
        segments.groupBy("segment")
        .agg(count("*").alias("students"), *means)
        .orderBy("segment")
    )


def _fit_centroids(
    students: DataFrame, num_clusters: int, grid_steps: int
) -> list[Centroid]:
    """Return the best centroids of several k-means runs on the grid; one run often ends in a poor local optimum."""
    cells = (
        students.groupBy(
            *(expr(f"floor({name} * {grid_steps})") for name in FEATURE_COLUMNS)
        )
        .agg(
            count("*").alias("students"),
            *(_exact_mean(name).alias(name) for name in FEATURE_COLUMNS),
        )
        .select("students", *FEATURE_COLUMNS)
        .collect()
    )
    if not cells:
        return []
    grid = np.array(sorted(cells), dtype=float)
    rng = np.random.default_rng(0)
    runs = (
        _run_k_means(grid[:, 1:], grid[:, 0], num_clusters, rng)
        for _ in range(_NUM_RESTARTS)
    )
    return min(runs)[1]


def _run_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, list[Centroid]]:
    """Run weighted k-means with k-means++ initialization; return the sum of squared distances and the centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    seed_indices, sampling_weights = [], weights
    while len(seed_indices) < num_clusters and sampling_weights.any():
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points[seed_indices]).min(axis=1)
    centroids = points[seed_indices]
    for _ in range(_MAX_ITERATIONS):
        assignments = squared_distances(centroids).argmin(axis=1)
        member_weights = (assignments == np.unique(assignments)[:, None]) * weights
        previous_centroids, centroids = (
            centroids,
            member_weights @ points / member_weights.sum(axis=1, keepdims=True),
        )
        if np.array_equal(previous_centroids, centroids):
            break
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids.tolist()


def _exact_mean(column: str) -> Column:
    """Average a ratio column using decimal arithmetic, so the result does not depend on row order."""
    return expr(f"avg(CAST({column} AS decimal(18,17)))")


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a ``(distance, centre)`` struct with the squared distance and index of the nearest centroid."""
    candidates = []
    for index, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow({name} - {coordinate!r}D, 2)"
            for name, coordinate in zip(FEATURE_COLUMNS, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {index} AS centre)")
    return expr(f"array_min(array({', '.join(candidates)}))")


def _reseed_empty_clusters(
    students: DataFrame, centroids: list[Centroid], num_clusters: int
) -> tuple[list[Centroid], list[Row]]:
    """Reseed empty clusters, and return the centroids and a summary row for each non-empty cluster.

    Students who differ by less than a grid step can leave too few non-empty clusters. Each pass adds a centroid
    at the student furthest from their own. That cluster never becomes empty, so ``num_clusters`` passes suffice.
    """
    while True:
        clusters = (
            students.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.centre")
            .agg(
                _exact_mean("paid_share").alias("mean_paid"),
                F.max(struct("nearest.distance", *FEATURE_COLUMNS)).alias("furthest"),
            )
            .collect()
        )
        distance, *outlier = max(cluster.furthest for cluster in clusters)
        if len(clusters) == num_clusters or distance == 0:
            return centroids, clusters
        centroids = [
            *(centroids[index] for index in sorted(c.centre for c in clusters)),
            outlier,
        ]
