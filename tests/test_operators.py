"""Tests for operator edge cases that the job tests miss: long chains, flat spectra, hot keys and many partitions."""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, lower, reverse, xxhash64

from reelkin.kernels.metrics import resolve_metric
from reelkin.learning.clusters import cluster_unit_vectors
from reelkin.operators.catalogue import Catalogue
from reelkin.operators.cells import RatingMatrix, filter_by_min_support
from reelkin.operators.duplicates import find_duplicate_groups
from reelkin.operators.embedding import Embedding
from reelkin.operators.graph import connected_components, compute_k_core
from reelkin.operators.matching import TitleMatcher
from reelkin.operators.neighbors import VectorIndex
from reelkin.operators.ranking import (
    add_group_row_numbers,
    add_running_totals,
    top_n_per_group_unbounded,
    top_n_per_group,
)
from reelkin.operators.tallies import create_report_df
from reelkin.operators.whitening import whiten
from reelkin.plans import matrix
from reelkin.plans.inputs import JobInputs
from reelkin.scratch import resolve_hadoop_path, release, stage, staged
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows

CELLS_SCHEMA = "user_id bigint, title_id bigint, rating double"


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_numbers_and_running_totals_span_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(900).selectExpr("id", "if(id < 600, 0, id div 100) AS shelf")
    numbered_df = add_group_row_numbers(df, "shelf", [desc("id")], "place").select(
        "id", "place"
    )
    assert_same_rows(
        numbered_df, [(n, 599 - n if n < 600 else 99 - n % 100) for n in range(900)]
    )
    totals_df = add_running_totals(df, ["id"], so_far="id").drop("shelf")
    assert_same_rows(totals_df, [(n, n * (n + 1) // 2) for n in range(900)])


def test_sparse_chunks_concatenate_to_full_rows(spark, odd_dir):
    chunks = sorted(
        collect_rows(matrix.sparse_matrix_rows(spark, odd_dir, chunk_length=7))
    )
    cells = [
        (title, user, value)
        for title, _, _, users, values in chunks
        for user, value in zip(users, values)
    ]
    expected = brute_force.observed(
        brute_force.get_expected_results(odd_dir).model(brute_force.EUCLIDEAN).kept
    )
    assert cells == sorted(
        (title, user, value) for (user, title), value in expected.items()
    )
    assert all(
        chunk[2] == 7
        for chunk, next_chunk in zip(chunks, chunks[1:])
        if chunk[0] == next_chunk[0]
    )


def test_connected_components_on_long_chains(spark):
    edges = spark.range(599).filter("id <> 299").selectExpr("id AS a", "id + 1 AS b")
    assert_same_rows(
        connected_components(edges), [(node, node // 300 * 300) for node in range(600)]
    )


def test_k_core_handles_cascading_removals(spark):
    core_cells = [(user, title, 1.0) for user in (100, 101) for title in (0, 100)]
    chain_cells = [
        (user, title, 1.0) for user in range(12) for title in (user, user + 1)
    ]
    core_df = compute_k_core(
        create_report_df(spark, core_cells + chain_cells, CELLS_SCHEMA), 2, 2
    )
    columns = "user_id", "title_id", "rating", "user_cells", "title_cells"
    assert_same_rows(core_df.select(*columns), [(*cell, 2, 2) for cell in core_cells])


@pytest.mark.parametrize("shape", ["flat", "repeated", "deficient"])
def test_svd_converges_on_difficult_spectra(spark, shape):
    rng = np.random.default_rng(3)
    dense = {
        "flat": rng.normal(size=(400, 600)) * (rng.random((400, 600)) < 0.05),
        "repeated": np.kron(np.eye(5), rng.random((30, 40))),
        "deficient": rng.random((50, 3)) @ rng.random((3, 60)),
    }[shape]
    cells = [
        (int(user), int(title), dense[title, user])
        for title, user in np.argwhere(dense)
    ]
    embedding = Embedding.of(
        RatingMatrix.of(create_report_df(spark, cells, CELLS_SCHEMA), 1, 1), 10
    )
    left, sigma, _ = np.linalg.svd(dense, full_matrices=False)
    vectors = np.array(
        [
            row[1]
            for row in sorted(
                collect_rows(embedding.vectors.select("title_id", "features"))
            )
        ]
    )
    np.testing.assert_allclose(embedding.singular_values, sigma[:10], atol=1e-9)
    np.testing.assert_allclose(
        vectors @ vectors.T, (left * sigma**2)[:, :10] @ left[:, :10].T, atol=1e-8
    )


@pytest.mark.parametrize("n_directions", [1, 7])
def test_clustering_with_fewer_directions_than_clusters(spark, n_directions):
    points = [(key, [1.0, float(key % n_directions)]) for key in range(30)]
    vectors = create_report_df(spark, points, "title_id bigint, features array<double>")
    assert_same_rows(
        cluster_unit_vectors(vectors, 2, 10),
        [(key, key % n_directions, 0.0) for key in range(30)],
    )


def test_whitening_wide_vectors_drops_zero_variance_directions(spark):
    rng = np.random.default_rng(2)
    points = np.column_stack(
        [rng.normal(size=(400, 149)) + rng.normal(size=(400, 1)), np.full(400, 7.3)]
    )
    vectors = create_report_df(
        spark,
        list(enumerate(points.tolist())),
        "title_id bigint, features array<double>",
    )
    whitened = np.array(
        [features for _, features in collect_rows(whiten(vectors, 150, "mahalanobis"))]
    )
    np.testing.assert_allclose(
        np.linalg.eigvalsh(np.cov(whitened.T)), [0] + [1] * 149, atol=1e-9
    )


def test_duplicate_case_variants_are_scored_in_title_sort_order(spark):
    # The score is asymmetric: "diet" scores 50 against "tide", but "tide" scores only 25 against "diet".
    titles = ["DIET", "Diet", "TIDE", "TiDe", "diET", "diet", "tIDE", "other"]
    catalogue = Catalogue.of(
        create_report_df(
            spark, list(enumerate(titles)), "movie_id bigint, title string"
        )
    )
    duplicates_df = catalogue.decode(
        find_duplicate_groups(catalogue.titles, 50)
    ).select("title", "n_links")
    links = {
        title: sum(brute_force.ratio(*sorted([title, other])) >= 50 for other in titles)
        - 1
        for title in titles
    }
    assert_same_rows(
        duplicates_df, [(title, count) for title, count in links.items() if count]
    )


def test_neighbor_search_handles_many_duplicate_vectors(spark, tight_limits):
    rng = np.random.default_rng(5)
    vectors = {
        key: (rng.normal(size=3) if key % 3 else np.ones(3)).tolist()
        for key in range(300)
    }
    items = create_report_df(
        spark, list(vectors.items()), "title_id bigint, features array<double>"
    )
    expected = brute_force.find_all_neighbors(
        vectors, brute_force.DISTANCES["euclidean"]
    )
    assert_same_rows(VectorIndex(items).nearest_others("euclidean", 5), expected)


@pytest.mark.parametrize("name", ["euclidean", "cosine_similarity", "inner_product"])
def test_partitioned_search_returns_bounded_superset_of_neighbors(
    spark, configure, name
):
    configure({"spark.reelkin.broadcast_rows": 0, "spark.reelkin.tile_rows": 64})
    rng = np.random.default_rng(5)
    metric = resolve_metric(name)
    vectors = rng.normal(size=(4000, 6)) * rng.lognormal(size=(4000, 1))
    items = create_report_df(
        spark,
        list(enumerate(vectors.tolist())),
        "title_id bigint, features array<double>",
    )
    queries = items.filter("title_id < 200").selectExpr(
        "title_id AS query", "features", "5L AS depth"
    )
    candidates = {
        row[:2] for row in collect_rows(VectorIndex(items)._candidates(queries, metric))
    }
    points = metric.prepare(vectors)
    closest = metric.cost(points[:200, None], points[None]).argsort(axis=1)[:, :5]
    assert candidates >= {
        (query, item) for query, row in enumerate(closest) for item in row
    }
    assert len(candidates) <= 10 * closest.size


@pytest.mark.parametrize("broadcast_rows", [1_000, 0], ids=["broadcast", "regions"])
def test_seen_titles_are_masked_during_search(spark, configure, broadcast_rows):
    configure(
        {"spark.reelkin.broadcast_rows": broadcast_rows, "spark.reelkin.tile_rows": 200}
    )
    vectors = dict(enumerate(np.random.default_rng(6).normal(size=(400, 3)).tolist()))
    items = create_report_df(
        spark, list(vectors.items()), "title_id bigint, features array<double>"
    )
    seen = {0: range(8, 400), 1: range(400), 2: range(0), 3: range(2, 400)}
    seen_df = create_report_df(
        spark,
        [(user, key) for user in seen for key in seen[user]],
        "user_id bigint, title_id bigint",
    )
    users = items.filter("title_id < 4").withColumnRenamed("title_id", "user_id")
    index = VectorIndex(items)

    def get_expected_neighbors(user):
        distances = {
            key: math.dist(vectors[user], vectors[key])
            for key in vectors.keys() - set(seen[user])
        }
        return [(user, *hit) for hit in brute_force.best(distances, descending=False)]

    assert_same_rows(
        index.nearest_unseen(users, "euclidean", 5, seen_df),
        chain(*map(get_expected_neighbors, seen)),
    )
    candidates_df = index._candidates(
        users.withColumn("depth", lit(5)),
        resolve_metric("l2"),
        seen_df.toDF("user_id", "item"),
    )
    n_tiles = 1 if broadcast_rows else 4
    assert (
        max(row[1] for row in candidates_df.groupBy("user_id").count().collect())
        <= 5 * n_tiles
    )


def test_unbounded_top_n_supports_any_n_and_uses_partial_limit(spark):
    df = spark.range(6_000).selectExpr(
        "id", "id % 3 AS shelf", "array(2, 1500, 9999)[int(id % 3)] AS n"
    )
    ranked_df = top_n_per_group_unbounded(df, ["shelf"], ["id"], col("n")).select(
        "id", "rank"
    )
    assert_same_rows(
        ranked_df,
        [
            (key, key // 3 + 1)
            for key in range(6_000)
            if key // 3 < (2, 1500, 9999)[key % 3]
        ],
    )
    assert "row_number(), 1000, Partial" in get_executed_plan(ranked_df)


def test_approximate_match_is_independent_of_other_queries(spark, sample_dir):
    titles = JobInputs(spark, sample_dir).catalogue.titles
    matcher = TitleMatcher(titles)
    queries = titles.select(reverse(lower("title")).alias("query"))
    in_sample = xxhash64("query") % 7 == 0
    expected_df = matcher.likely_best(queries, cutoff=1, window=1).filter(in_sample)
    assert_same_rows(
        matcher.likely_best(queries.filter(in_sample), cutoff=1, window=1),
        collect_rows(expected_df),
    )


def test_staged_tables_are_released_and_input_tables_are_preserved(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    input_df = spark.read.parquet(f"{tmp_path}/given")
    staged_files = []

    @staged
    def double_ids(df):
        staged_files.extend(stage(df).inputFiles())
        return df.selectExpr("2 * id AS id")

    result = double_ids(input_df)
    release(input_df)
    assert sorted(collect_rows(result)) == [(0,), (2,), (4,)] and input_df.count() == 3
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled", None)
        is None
    )
    assert staged_files and not any(
        fs.exists(path)
        for fs, path in (resolve_hadoop_path(spark, uri) for uri in staged_files)
    )


def test_support_filter_uses_skew_join_for_hot_title(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    columns = (
        "id div 3 AS user_id",
        "if(id % 3 = 0, 0, id % 997) AS title_id",
        "rand(1) AS rating",
    )
    assert "skew=true" in get_executed_plan(
        filter_by_min_support(stage(spark.range(60_000).selectExpr(*columns)), 2, 2)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_n_per_group(
            spark.range(100).selectExpr("id", "id % 2 AS shelf"), ["shelf"], ["id"], 5
        )
    )
    assert "row_number(), 5, Partial" in plan
