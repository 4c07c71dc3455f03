"""Exact partitioned search replicates each query to few tasks, even when bounding boxes prune little."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from reelkin.kernels.arrays import from_matrix
from reelkin.kernels.metrics import resolve_metric
from reelkin.operators import neighbors
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("name", "masked"), [("euclidean", False), ("inner_product", True)]
)
def test_query_replication_across_regions_is_bounded(
    spark, configure, monkeypatch, name, masked
):
    configure({"spark.reelkin.broadcast_rows": 1_000, "spark.reelkin.tile_rows": 64})
    vectors = np.random.default_rng(4).normal(size=(4_000, 20))
    n_queries = 50
    items = spark.createDataFrame(
        pa.table(
            {"title_id": np.arange(len(vectors)), "features": from_matrix(vectors)}
        )
    )
    queries = items.filter(f"title_id < {n_queries}").toDF("seed_id", "features")
    original_compare = neighbors.compare_in_tiles
    probe_counts = []

    def counting_compare(probes, *args):
        probe_counts.append(probes.count())
        return original_compare(probes, *args)

    monkeypatch.setattr(neighbors, "compare_in_tiles", counting_compare)
    index = neighbors.VectorIndex(items)
    self_pairs = queries.selectExpr("seed_id", "seed_id AS title_id")
    top_k = (
        index.nearest_unseen(queries, name, 5, self_pairs)
        if masked
        else index.nearest(queries, name, 5, skip="seed_id")
    )
    costs = resolve_metric(name).cost(vectors[:n_queries, None], vectors[None])
    np.fill_diagonal(costs, np.inf)
    expected = [
        (seed, pos + 1, int(item))
        for (seed, pos), item in np.ndenumerate(costs.argsort(axis=1)[:, :5])
    ]
    assert_same_rows(top_k.select("seed_id", "rank", "title_id"), expected)
    assert sum(probe_counts) <= 4 * n_queries
