"""Tests that the partitioned execution paths for large tables give the same results as the broadcast paths."""

from __future__ import annotations

import random

import pytest
from reelkin.plans import audience, content, recommend
from tests.brute_force import get_expected_results
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.made_up import at, write_tables
from tests.test_jobs import SQL_JOBS, job_name

SPARSE_JOBS = [
    audience.corated_neighbors,
    audience.also_liked_titles,
    content.genre_neighbors,
    content.tag_neighbors,
]


@pytest.mark.parametrize("job", SPARSE_JOBS, ids=job_name)
def test_partitioned_sparse_products_equal_sql(spark, odd_dir, tight_limits, job):
    assert_same_rows(job(spark, odd_dir), collect_rows(run_sql(SQL_JOBS[job], odd_dir)))


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write skewed synthetic tables in which two users rate nearly every title and one tag is on most titles."""
    rng = random.Random(11)
    movies = [(movie, f"Film {movie:03}", None) for movie in range(260)]
    rated_pairs = [
        (user, movie) for user in (0, 1) for movie in range(260) if rng.random() < 0.9
    ]
    rated_pairs += [
        (user, (user // 4 * 3 + rng.randrange(7)) % 260)
        for user in range(2, 700)
        for _ in range(7)
    ]
    rating_values = [5.0] * 12 + [4.0] * 4 + [1.0, 0.0, -1.0, -8.0]
    ratings = [
        (user, movie, rng.choice(rating_values), None, at(rng.randrange(50)))
        for user, movie in rated_pairs
    ]
    tags = [
        (rng.randrange(3), movie, "hot", None) for movie in range(220) for _ in range(2)
    ]
    tags += [
        (1, rng.randrange(100, 260), f"tag {rng.randrange(40)}", None)
        for _ in range(150)
    ]
    requests = [(i, i % 3, f"film {i:03}", None, None, at(i)) for i in range(70)]
    tables = {
        "movies": movies,
        "ratings": ratings,
        "movie_tags": tags,
        "title_requests": requests,
    }
    return write_tables(tmp_path_factory.mktemp("hot"), tables)


def test_recommend_unseen_handles_users_who_rated_most_titles(
    spark, hot_dir, configure
):
    configure({"spark.reelkin.tile_rows": 16})
    recommendations_df = recommend.recommend_unseen_for_requests(spark, hot_dir)
    assert_same_rows(
        recommendations_df,
        get_expected_results(hot_dir).recommend_unseen_for_requests(),
    )
