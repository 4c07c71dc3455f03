"""Tests for executor disk usage and Python worker load when iterating on partitioned blocks."""

from __future__ import annotations

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from reelkin.operators.panels import open_panel
from tests.compare import collect_rows
from tests.disk import get_shuffle_file_sizes

N_TITLES, WIDTH = 9_000, 16


@pytest.fixture
def panel(spark, configure):
    """Yield a panel in which users rate disjoint pairs of titles, so multiplication averages each pair's rows."""
    configure({"spark.reelkin.iteration_bytes": 0})
    ids = spark.range(N_TITLES, numPartitions=1)
    entries = ids.selectExpr(
        "id div 2 AS user_id", "id AS title_id", "sqrt(0.5) AS value"
    )
    initial_vector = expr(
        f"transform(sequence(1, {WIDTH}), j -> double(id * j))"
    ).alias("x")
    titles = ids.select(
        col("id").alias("title_id"), lit(1).alias("n_cells"), initial_vector
    )
    with open_panel(entries, titles, "x", WIDTH) as initial_panel:
        yield initial_panel


def test_multiply_cleans_up_shuffle_files_and_survives_cache_loss(spark, panel):
    existing_files = get_shuffle_file_sizes(spark)
    sizes = []
    for _ in range(10):
        panel = panel.multiply("x", "x")
        panel.inner("x", "x")
        sizes.append(
            sum(
                size
                for file, size in get_shuffle_file_sizes(spark).items()
                if file not in existing_files
            )
        )
    assert 0 < max(sizes) < 3 * sizes[0]

    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master().removeRdd(
            rdd_id, True
        )
    actual = [
        row
        for _, row in sorted(collect_rows(panel.to_frame("x").select("title_id", "x")))
    ]
    np.testing.assert_allclose(
        actual, np.outer(np.arange(N_TITLES) // 2 * 2 + 0.5, np.arange(1, WIDTH + 1))
    )


def test_worker_processes_blocks_in_small_chunks(panel):
    max_chunk_bytes = panel.multiply("x", "y").fold(
        lambda chunk: np.array(len(pickle.dumps(chunk))), np.maximum
    )
    assert max_chunk_bytes < 2 * 8 * N_TITLES * WIDTH / 4


def test_multiply_in_strips_uses_two_python_workers_per_core(panel):
    worker_counts = []

    def count_chained_workers(rdd):
        deps = [rdd.dependencies().apply(i) for i in range(rdd.dependencies().size())]
        upstream_counts = [
            count_chained_workers(dep.rdd())
            * ("Shuffle" not in dep.getClass().getName())
            for dep in deps
        ]
        worker_counts.append(
            max(upstream_counts, default=0)
            + (rdd.getClass().getSimpleName() == "PythonRDD")
        )
        return 0 if rdd.getStorageLevel().useMemory() else worker_counts[-1]

    product = replace(panel, n_strips=2).multiply("x", "y")
    count_chained_workers(product.runs._jrdd.rdd())
    assert max(worker_counts) == 2
    np.testing.assert_array_equal(
        product.inner("x", "y"), panel.multiply("x", "y").inner("x", "y")
    )
