"""Tests for shuffle and checkpoint disk usage when decomposing a large matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD

from reelkin.operators.cells import RatingMatrix
from reelkin.operators.embedding import Embedding
from reelkin.scratch import stage
from tests.compare import assert_same_rows, collect_rows
from tests.disk import watched_shuffles


def make_random_cells(spark, n_titles, n_users):
    rng = np.random.default_rng(3)
    titles, users = np.nonzero(rng.random((n_titles, n_users)) < 0.2)
    ratings = pa.array(
        rng.integers(1, 11, len(users)) / 2, mask=rng.random(len(users)) < 0.1
    )
    return stage(
        spark.createDataFrame(
            pa.table({"user_id": users, "title_id": titles, "rating": ratings})
        )
    )


@pytest.mark.parametrize("centered", [False, True])
def test_materialized_and_lazy_matrices_have_same_entries(spark, centered):
    cells = (
        make_random_cells(spark, 25, 40)
        .replace(0, None, "user_id")
        .replace(0, None, "title_id")
    )
    materialized_df, lazy_df = (
        RatingMatrix.of(cells, 5, 7, reused).entries(centered)
        for reused in (True, False)
    )
    assert 0 < materialized_df.count() < cells.count() / 2
    assert_same_rows(lazy_df, collect_rows(materialized_df))


def test_centered_fit_retains_at_most_two_cell_shuffles(spark, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.reelkin.iteration_bytes": 0}
    )
    cells = make_random_cells(spark, 16, 100_000)
    matrix = RatingMatrix.of(cells, 1, 1, reused=False)
    with watched_shuffles(spark) as baseline_sizes:
        cells.repartition("user_id").write.format("noop").mode("append").save()
    with watched_shuffles(spark) as fit_sizes:
        assert Embedding.of(matrix, 2, centered=True).width == 2
    assert max(fit_sizes) < 3 * max(baseline_sizes)


def test_basis_is_checkpointed_only_after_truncation(spark, configure, monkeypatch):
    configure({"spark.reelkin.iteration_bytes": 0})
    original_checkpoint, widths = RDD.checkpoint, []

    def checkpoint_and_record_width(rdd):
        original_checkpoint(rdd)
        widths.append(rdd.map(lambda blocks: blocks["basis"].shape[1]).max())

    monkeypatch.setattr(RDD, "checkpoint", checkpoint_and_record_width)
    Embedding.of(
        RatingMatrix.of(make_random_cells(spark, 300, 400), 1, 1),
        10,
        centered=True,
        tolerance=1e-3,
    )
    assert set(widths) == {48}
