"""Document quality classifier using regularised quadratic discriminant analysis of text statistics.

Good and bad documents are each modelled as a multivariate Gaussian. The class covariances are shrunk
towards the pooled covariance and then towards the diagonal (after Friedman, "Regularized discriminant
analysis", 1989). This keeps them invertible and prevents unusual but clean texts from being rejected
as outliers.

Scores depend only on the text, and a null text is scored as an empty string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from bursar.llm.text_statistics import STATISTIC_NAMES, text_statistics
from bursar.plans.sieve import BloomFilter
from bursar.plans.workspace import materialize

_NUM_FEATURES = len(STATISTIC_NAMES)
# Moments are summed in fixed-point arithmetic so that the model does not depend on row order.
_FIXED_POINT_UNIT = 1e-4
_MIN_VARIANCE = 1e-2


class QualityModel:
    """Two class-conditional Gaussians, each stored as its mean and inverse Cholesky factor.

    ``moments`` holds the sum of the outer products of ``(1, statistics)`` for each label. If either
    label has no examples, every text is scored with the smoothed prior for the good class, which is
    0.5 when there are no examples at all.
    """

    def __init__(self, moments: np.ndarray, pooling: float, shrinkage: float) -> None:
        counts = moments[:, 0, 0]
        self._log_odds = np.log((counts[1] + 1) / (counts[0] + 1))
        self._classes = []
        if not counts.all():
            return
        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled_cov = np.average(covariances, axis=0, weights=counts)
        diagonal_cov = np.diag(
            _mean_and_covariance(moments.sum(axis=0))[1].diagonal() + _MIN_VARIANCE
        )
        for sign, mean, class_cov in zip((-1, 1), means, covariances):
            blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
            cholesky_factor = np.linalg.cholesky(
                (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
            )
            self._classes.append((sign, mean, np.linalg.inv(cholesky_factor)))
            self._log_odds -= sign * np.log(cholesky_factor.diagonal()).sum()

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of statistics."""
        log_odds = np.full(len(statistics), self._log_odds)
        for sign, mean, whitening in self._classes:
            whitened = np.einsum("ij,kj->ik", statistics - mean, whitening)
            log_odds -= sign * (whitened**2).sum(axis=1) / 2
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    statistics: Column | None = None,
    pooling: float = 0.5,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit the model on documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Null and conflicting labels are ignored, and duplicate labels count once. Duplicate documents count
    once per row. Pass ``statistics`` to reuse a precomputed column of ``documents``.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
        )
    valid_labels = materialize(
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter("label = highest")
    )
    statistics = text_statistics() if statistics is None else statistics
    features = (
        BloomFilter(valid_labels, "doc_id")
        .passed(documents, "doc_id")
        .select("doc_id", statistics.alias("statistics"))
    )
    examples = (
        materialize(features).join(valid_labels, "doc_id").select("label", "statistics")
    )
    partial_moments = examples.mapInArrow(_compute_moments, "cell bigint, total bigint")
    moments = np.zeros(2 * (_NUM_FEATURES + 1) ** 2)
    for cell, total in (
        partial_moments.groupBy("cell")
        .agg(F.sum(col("total").cast("decimal(28, 0)")))
        .collect()
    ):
        moments[cell] = float(total) * _FIXED_POINT_UNIT**2
    return QualityModel(
        moments.reshape(2, _NUM_FEATURES + 1, _NUM_FEATURES + 1), pooling, shrinkage
    )


def quality_score(model: QualityModel, statistics: Column | None = None) -> Column:
    """Return the probability that a row is good, computed from ``statistics`` if given, else from ``text``."""

    def score_batch(feature_lists: pa.Array) -> pa.Array:
        return pa.array(model.probability(_to_feature_matrix(feature_lists)))

    return arrow_udf(score_batch, "double")(
        text_statistics() if statistics is None else statistics
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. Duplicate rows get the same score."""
    return documents.filter(quality_score(model) >= threshold)


def _to_feature_matrix(feature_lists: pa.Array) -> np.ndarray:
    return feature_lists.flatten().to_numpy().reshape(-1, _NUM_FEATURES)


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for labels, feature_lists in (batch.columns for batch in batches):
        rows = np.rint(
            np.insert(_to_feature_matrix(feature_lists), 0, 1, axis=1)
            / _FIXED_POINT_UNIT
        ).astype(np.int64)
        rows_by_label = (rows[labels.to_numpy() == label] for label in (0, 1))
        totals = np.ravel([class_rows.T @ class_rows for class_rows in rows_by_label])
        yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
