"""Test the embedding range join against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from reelkin.llm import jobs, jobs_sql
from reelkin.llm.embedding_dedup import near_duplicate_vectors
from tests.compare import assert_same_rows
from tests.llm.made_up import find_component_ids, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows, min_cosine):
    def is_near_duplicate(a, b):
        if a[2] != b[2] or len(a[1]) != len(b[1]):
            return False
        return (
            np.dot(a[1], b[1]) / np.linalg.norm(a[1]) / np.linalg.norm(b[1])
            >= min_cosine
        )

    adjacency = [
        {j for j, b in enumerate(rows) if i != j and is_near_duplicate(a, b)}
        for i, a in enumerate(rows)
    ]
    cluster_ids = find_component_ids([row[0] for row in rows], adjacency)
    return [
        (row[0], len(neighbors), cluster_id, row[0] == cluster_id)
        for row, neighbors, cluster_id in zip(rows, adjacency, cluster_ids)
    ]


@pytest.mark.parametrize(("min_cosine", "tile_rows"), [(0.98, 1024), (0.9, 16)])
def test_counts_pairs_once_across_cell_boundaries_and_in_skewed_group(
    spark, min_cosine, tile_rows
):
    rng = np.random.default_rng(1)
    center = rng.normal(size=3)
    vectors = [
        *rng.normal(size=(300, 3)),
        *center + 0.1 * rng.normal(size=(120, 3)),
        *[center] * 20,
    ]
    vectors += [*rng.normal(size=(40, 2))]
    rows = [
        (int(key) - 50, vector.tolist(), int(key % 5 == 0))
        for key, vector in zip(rng.permutation(500), vectors)
    ]
    result_df = near_duplicate_vectors(
        table(spark, rows, VECTORS_SCHEMA), min_cosine, tile_rows=tile_rows
    )
    assert_same_rows(result_df, brute_force_dedup(rows, min_cosine))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 10)]
    rows += [(1, [1.0, 0.0], None), (2, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    rows += [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (4, [1e300, 1e290], 1),
        (5, [1e-300, 0.0], 1),
        (6, [1.0, 0.0], 2),
    ]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [1, 2, None, 6, *range(10, 22)]
    ]
    duplicates = [(3, 3, 3, True), (3, 3, 3, True), (4, 3, 3, False), (5, 3, 3, False)]
    assert_same_rows(
        near_duplicate_vectors(table(spark, rows, VECTORS_SCHEMA)),
        singletons + duplicates,
    )


def test_empty_table(spark):
    assert near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)).isEmpty()


def test_job_matches_sql(spark, sample_dir, tmp_path):
    source_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    perturb_expr = "transform(embedding, (x, i) -> float(x + hash(vec_id, i) % 100 / 2300)) AS embedding"
    source_df.union(
        source_df.selectExpr("-1 - vec_id", perturb_expr, "label")
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS SELECT * FROM '{tmp_path}/embeddings.parquet/*.parquet'"
        )
        expected = connection.sql(jobs_sql.EMBEDDING_COMPONENTS_SQL).fetchall()
    assert {row[1] for row in expected} == {0, 1}
    assert_same_rows(jobs.embedding_duplicates(spark, str(tmp_path)), expected)
