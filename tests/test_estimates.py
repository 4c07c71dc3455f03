"""Tests that compare approximate jobs against exact results."""

from __future__ import annotations

from datetime import date
from itertools import combinations

import numpy as np
import pytest

from reelkin.plans import audience, profiling, similar
from tests.brute_force import (
    COSINE,
    EUCLIDEAN,
    candidates,
    get_expected_results,
    group_by_key,
    is_finite,
    ratio,
)
from tests.compare import collect_rows
from tests.made_up import at, write_tables


@pytest.fixture(params=["odd_dir", "taste_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def check_neighbors_and_get_recall(rows, vectors):
    """Validate scores and ranks, and return recall@5 against the exact nearest neighbors."""
    index_by_key = {key: index for index, key in enumerate(vectors)}
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )
    true_positives = 0
    for seed, hits in group_by_key((row[0], row[1:]) for row in rows).items():
        cosines = unit_vectors @ unit_vectors[index_by_key[seed]]
        cosines[index_by_key[seed]] = -2
        assert [
            rank for rank, _, _ in sorted(hits, key=lambda hit: (-hit[2], hit[1]))
        ] == list(range(1, len(hits) + 1))
        assert len({key for _, key, _ in hits}) == len(hits) <= 5
        for _, key, score in hits:
            assert score == pytest.approx(cosines[index_by_key[key]], abs=2e-9)
            true_positives += (cosines > score + 2e-9).sum() <= 4
    return true_positives / (5 * len(vectors))


def test_approx_similar_titles(spark, data_dir, configure):
    configure({"spark.reelkin.tile_rows": 64})
    rows = collect_rows(similar.approx_similar_titles(spark, data_dir))
    assert (
        check_neighbors_and_get_recall(
            rows, get_expected_results(data_dir).model(COSINE).directed
        )
        >= 0.9
    )


def test_approx_similar_users(spark, data_dir, configure):
    configure({"spark.reelkin.tile_rows": 128})
    model = get_expected_results(data_dir).model(EUCLIDEAN)
    vectors = dict(zip(model.users, model.right * model.sigma[:10]))
    vectors = {
        user: vector
        for user, vector in vectors.items()
        if np.linalg.norm(vector) >= 1e-9 * model.sigma[0]
    }
    assert (
        check_neighbors_and_get_recall(
            collect_rows(similar.approx_similar_users(spark, data_dir)), vectors
        )
        >= 0.8
    )


def test_approx_audience_overlap(spark, data_dir):
    raters = group_by_key(
        (title, user) for user, title in get_expected_results(data_dir).rated
    )
    audiences = sorted(
        (title, set(users)) for title, users in raters.items() if len(users) >= 8
    )
    pairs = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(audiences, 2)
    }
    identical = {pair for pair in pairs if pair[3] == 1}
    close = {pair for pair in pairs if 0.5 <= pair[3] < 1}
    rows = collect_rows(audience.approx_audience_overlap(spark, data_dir))
    assert identical and len(rows) == len(set(rows))
    assert identical <= set(rows) <= identical | close
    assert len(close & set(rows)) >= int(0.9 * len(close))


def test_audience_overlap_finds_pairs_at_threshold_with_hot_user(
    spark, tmp_path, tight_limits
):
    movies = [(movie, f"Film {movie:03}", None) for movie in range(120)]
    raters = {
        movie: [0, *range(100 * (movie // 2) + 3 * (movie % 2) + 1, 10**6)[:8]]
        for movie in range(120)
    }
    ratings = [
        (user, movie, 4.0, at(), at())
        for movie, users in raters.items()
        for user in users
    ]
    rows = collect_rows(
        audience.approx_audience_overlap(
            spark, write_tables(tmp_path, {"movies": movies, "ratings": ratings})
        )
    )
    assert set(rows) <= {
        (f"Film {movie:03}", f"Film {movie + 1:03}", 6, 0.5)
        for movie in range(0, 120, 2)
    }
    assert len(rows) >= 57


def test_approx_support_quantiles(spark, data_dir):
    rated = get_expected_results(data_dir).rated
    supports = {
        "user": group_by_key(rated),
        "title": group_by_key(key[::-1] for key in rated),
    }
    rows = collect_rows(profiling.approx_support_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == [
        (side, pct) for side in sorted(supports) for pct in profiling.PERCENTILES
    ]
    for side, pct, n_entities, support in rows:
        sizes = np.array([len(members) for members in supports[side].values()])
        assert n_entities == len(sizes) and support in sizes
        assert 100 * np.mean(sizes <= support) >= pct - 0.5
        assert 100 * np.mean(sizes < support) <= pct + 0.5


def test_approx_title_reach(spark, data_dir):
    expected = get_expected_results(data_dir)
    titles = {movie.movie_id: movie.title for movie in expected.movies}
    raters = group_by_key(
        (
            titles[row.movie_id],
            (
                date(row.received_at.year, (row.received_at.month - 1) // 3 * 3 + 1, 1),
                row.user_id,
            ),
        )
        for row in expected.ratings
        if titles.get(row.movie_id) is not None and is_finite(row.rating)
    )
    rows = collect_rows(profiling.approx_title_reach(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        {(title, day) for title in raters for day, _ in raters[title]}
    )
    for title, quarter, n_ratings, quarter_users, users_to_date in rows:
        users = [user for day, user in raters[title] if day == quarter]
        assert n_ratings == len(users)
        assert quarter_users == pytest.approx(len(set(users)), rel=0.05, abs=2)
        assert users_to_date == pytest.approx(
            len({user for day, user in raters[title] if day <= quarter}),
            rel=0.05,
            abs=2,
        )
