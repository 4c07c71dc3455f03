"""K-means clustering of titles by their feature vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from reelkin.functions.vectors import (
    divide_by_scalar,
    euclidean,
    is_nonzero,
    norm,
    weighted_sum,
)
from reelkin.scratch import run_concurrently, stage


def cluster_unit_vectors(
    vectors_df: DataFrame, n_dims: int, n_clusters: int, n_init: int = 4
) -> DataFrame:
    """Run k-means on the L2-normalized non-zero vectors and return ``(title_id, cluster_id, distance)``.

    ``cluster_id`` is the smallest title ID in the cluster, and ``distance`` is measured to the cluster's centroid.
    """
    nonzero_df = vectors_df.filter(is_nonzero("features")).withColumn(
        "length", norm("features", n_dims)
    )
    points_df = stage(
        nonzero_df.select(
            "title_id", divide_by_scalar("features", "length", n_dims).alias("point")
        )
    )
    assignments_df = _best_kmeans_assignments(points_df, n_clusters, n_init)
    totals_df = assignments_df.groupBy("prediction").agg(
        F.min("title_id").alias("cluster_id"),
        count("*").alias("size"),
        weighted_sum("point", "1", n_dims).alias("total"),
    )
    centroids_df = stage(
        totals_df.withColumn("mean", divide_by_scalar("total", "size", n_dims))
    )
    distance = euclidean("point", "mean", n_dims).alias("distance")
    return assignments_df.join(centroids_df, "prediction").select(
        "title_id", "cluster_id", distance
    )


def _best_kmeans_assignments(
    points_df: DataFrame, n_clusters: int, n_init: int
) -> DataFrame:
    """Add each point's cluster as ``prediction``, using the lowest-cost model of ``n_init`` random initializations."""
    if points_df.isEmpty():
        return points_df.withColumn("prediction", lit(0))
    features_df = points_df.withColumn("features", array_to_vector("point"))

    def fit(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
        return KMeans(k=n_clusters, maxIter=100, tol=1e-3, seed=seed, solver="row").fit(
            features_df
        )

    models = run_concurrently(points_df.sparkSession, fit, range(n_init))
    return stage(
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
