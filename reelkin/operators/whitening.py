"""Whitening transforms that reduce standardized Euclidean and Mahalanobis distance to Euclidean distance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.kernels.arrays import from_matrix, safe_divide, to_matrix
from reelkin.operators.tiles import map_arrow_tables

WHITENED_METRICS = ("seuclidean", "mahalanobis")

# A variance below this fraction of the vectors' mean squared norm is treated as rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-13


def whiten(vectors: DataFrame, width: int, metric: str) -> DataFrame:
    """Rescale ``(title_id, features)`` so that Euclidean distance equals ``metric``, one of :data:`WHITENED_METRICS`.

    The sample covariance is estimated from the input vectors. Zero-variance directions are ignored.
    """
    vectors = vectors.select("title_id", "features")
    moments = _compute_moments(vectors, width)
    count = max(moments[0, 0], 1)
    sums = moments[0, 1:]
    products = moments[1:, 1:]
    covariance = (products - np.outer(sums, sums) / count) / max(count - 1, 1)
    variances, axes = (
        np.linalg.eigh(covariance)
        if metric == "mahalanobis"
        else (np.diag(covariance), np.eye(width))
    )
    has_variance = variances > _ZERO_VARIANCE_TOLERANCE * np.trace(products) / count
    whitening_matrix = safe_divide(
        axes, np.sqrt(np.where(has_variance, variances, 0.0))
    )

    def rescale(batch: pa.Table) -> pa.Table:
        return batch.set_column(
            1, "features", from_matrix(to_matrix(batch["features"]) @ whitening_matrix)
        )

    return map_arrow_tables(vectors, rescale, "title_id bigint, features array<double>")


def _compute_moments(vectors: DataFrame, width: int) -> np.ndarray:
    """Sum the outer products of ``[1, *features]``, giving the count, the feature sums and all sums of products."""

    def aggregate_batch(batch: pa.Table) -> pa.Table:
        points = np.column_stack(
            [np.ones(batch.num_rows), to_matrix(batch["features"])]
        )
        return pa.table(
            {"place": np.arange((width + 1) ** 2), "total": (points.T @ points).ravel()}
        )

    partial_sums = map_arrow_tables(
        vectors, aggregate_batch, "place bigint, total double"
    )
    totals = partial_sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.flat[totals["place"].to_numpy()] = totals["total"].to_numpy()
    return moments
