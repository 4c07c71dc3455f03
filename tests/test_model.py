"""Tests for the recommender and CLI on a synthetic catalogue small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from reelkin import (
    EmptyModelError,
    ModelSettings,
    NoMatchError,
    Recommender,
    read_published,
    scratch,
)
from reelkin.plans.recommend import recommend_from_files
from reelkin.sources.csv_files import read_movies, read_ratings
from tests.compare import assert_same_rows, collect_rows

MOVIES_CSV = """movieId,title
1,Amber Road (1990)
2,Amber Road (1994)
3,"Blue Harbor, The (2001)"
4,Cold Orbit (2010)
5,Cold Orbit (2010)
6,Dust Waltz (1985)
7,Echo Field (2020)
8,Far Lantern (1972)
"""
# (movie ID, rating) pairs per user. Includes a duplicate title (movies 4 and 5), a repeated rating (user 2)
# and an unknown movie ID (99).
RATINGS = {
    1: [(1, 5.0), (2, 4.5), (3, 1.0), (4, 2.0), (5, 3.0)],
    2: [(1, 4.0), (1, 5.0), (2, 4.0), (6, 3.0)],
    3: [(3, 5.0), (4, 4.0), (6, 3.0)],
    4: [(1, 1.0), (3, 4.0), (5, 5.0)],
    5: [(2, 2.0), (4, 3.5), (7, 5.0)],
    6: [(6, 0.5), (99, 4.0), (1, 2.0)],
}
SETTINGS = ModelSettings(user_min=3, title_min=3, rank=2)
SEED_TITLE = "Amber Road (1990)"
CANDIDATE_TITLES = [
    "Amber Road (1994)",
    "Dust Waltz (1985)",
    "Cold Orbit (2010)",
    "Blue Harbor, The (2001)",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("csv")
    lines = [
        f"{user},{movie},{rating}\n"
        for user, user_ratings in RATINGS.items()
        for movie, rating in user_ratings
    ]
    (path / "movies.csv").write_text(MOVIES_CSV)
    (path / "ratings.csv").write_text("userId,movieId,rating\n" + "".join(lines))
    dense_lines = [
        f"{user},{movie},{1 + user * movie % 5}\n"
        for user in range(9)
        for movie in range(1, 8)
    ]
    (path / "crowd.csv").write_text("userId,movieId,rating\n" + "".join(dense_lines))
    return str(path)


@pytest.fixture(scope="module")
def fit(spark, folder):
    movies = read_movies(spark, f"{folder}/movies.csv")
    ratings = read_ratings(spark, f"{folder}/ratings.csv")
    return lambda **overrides: Recommender.fit(
        movies, ratings, replace(SETTINGS, **overrides)
    )


@pytest.fixture(scope="module")
def model(fit):
    return fit()


def assert_scores(model, metric, scores):
    recommendations_df = model.recommend_title(SEED_TITLE, metric=metric).answers
    assert_same_rows(
        recommendations_df.select("title", "score"),
        zip(CANDIDATE_TITLES, scores),
        tolerance=1e-6,
    )


def test_support_filter_is_single_pass(model):
    assert dict(collect_rows(model.titles.select("title", "n_users"))) == dict(
        zip([SEED_TITLE, *CANDIDATE_TITLES], [3, 3, 2, 4, 3])
    )
    assert model.singular_values == pytest.approx([11.038583, 7.975991])


@pytest.mark.parametrize(
    ("metric", "scores"),
    [
        ("cosine_similarity", [0.999744, 0.801416, 0.375581, 0.179232]),
        ("euclidean", [0.454844, 4.812460, 7.919721, 8.296135]),
        ("cityblock", [0.593750, 6.577983, 9.301288, 8.518715]),
        (lambda x, y: np.abs(x - y).sum(), [0.593750, 6.577983, 9.301288, 8.518715]),
    ],
)
def test_scores(model, metric, scores):
    assert_scores(model, metric, scores)


def test_centered_scores(fit):
    model = fit(centered=True)
    assert model.singular_values == pytest.approx([4.237949, 2.017175])
    assert_scores(model, "cosine_similarity", [0.486276, None, -0.959776, -0.595661])
    assert_scores(model, "euclidean", [2.710213, 3.070287, 4.764596, 5.323874])


def test_recommend_splits_requests_into_answers_and_rejects(spark, model):
    queries = ["AMBER ROAD (1990)", "amber road", "cold orbt", "echo field", "", None]
    result = model.recommend(
        spark.createDataFrame(enumerate(queries), "request_id long, query_text string"),
        top_n=1,
    )
    assert_same_rows(
        result.answers.select("request_id", "seed_title"),
        [(0, SEED_TITLE), (1, CANDIDATE_TITLES[0]), (2, CANDIDATE_TITLES[2])],
    )
    assert_same_rows(
        result.rejects,
        [(3, "echo field", "no_match"), (4, "", "empty_text"), (5, None, "empty_text")],
    )


def test_title_queries_return_ranked_match_candidates(model):
    expected = [
        ("amber road", 1, CANDIDATE_TITLES[0], 74),
        ("amber road", 2, SEED_TITLE, 74),
    ]
    assert_same_rows(model.recommend_title("amber road").candidates, expected)
    result = model.recommend_titles(["amber road", "cold orbt", "echo field"])
    assert_same_rows(
        result.candidates, [*expected, ("cold orbt", 1, CANDIDATE_TITLES[2], 69)]
    )
    assert_same_rows(
        result.answers.select("n_seeds", "title"),
        [(2, SEED_TITLE), (2, CANDIDATE_TITLES[1]), (2, CANDIDATE_TITLES[3])],
    )
    assert collect_rows(result.rejects) == [(0, "echo field", "no_match")]


def test_file_job_stages_six_tables_and_releases_fit_tables(
    spark, folder, tmp_path, monkeypatch
):
    staging_dirs, new_folder = [], scratch.new_folder
    monkeypatch.setattr(
        scratch,
        "new_folder",
        lambda *args: staging_dirs.append(new_folder(*args)) or staging_dirs[-1],
    )
    requests = spark.createDataFrame(
        [(1, "cold orbt")], "request_id long, query_text string"
    )
    assert (
        recommend_from_files(
            spark, folder, requests, settings=SETTINGS, output=str(tmp_path)
        ).count()
        == 4
    )
    paths = (
        scratch.resolve_hadoop_path(spark, staging_dir) for staging_dir in staging_dirs
    )
    assert [fs.exists(path) for fs, path in paths] == [False] * 4 + [True] * 2


def test_invalid_inputs_raise_descriptive_errors(model, fit):
    with pytest.raises(NoMatchError):
        model.recommend_titles(["echo field", ""])
    with pytest.raises(NoMatchError):
        model.recommend_title("echo field")
    with pytest.raises(ValueError, match="unknown metric"):
        model.similar_titles(metric="closest")
    with pytest.raises(EmptyModelError, match="50"):
        fit(title_min=50)


def test_rank_is_capped_at_smaller_dimension(fit):
    assert fit(rank=10).width == 5
    assert fit(rank=10, user_min=4, title_min=1).width == 1


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(str(tmp_path))
    loaded = Recommender.load(spark, str(tmp_path))
    assert (loaded.settings, loaded.singular_values) == (
        SETTINGS,
        model.singular_values,
    )
    assert_same_rows(
        loaded.titles.select("title_id", "title"),
        enumerate(sorted([SEED_TITLE, *CANDIDATE_TITLES])),
    )
    assert_same_rows(loaded.similar_titles(), collect_rows(model.similar_titles()))


def test_file_job_writes_recommendations_and_model_shape(spark, folder, tmp_path):
    recommend_from_files(
        spark,
        folder,
        "amber road 1990",
        top_n=2,
        rank=3,
        settings=SETTINGS,
        output=str(tmp_path),
    )
    recommendations_df = read_published(spark, f"{tmp_path}/recommendations")
    assert_same_rows(
        recommendations_df.select("rank", "title"), enumerate(CANDIDATE_TITLES[:2], 1)
    )
    assert collect_rows(read_published(spark, f"{tmp_path}/shape")) == [(5, 3)]
    assert read_published(spark, f"{tmp_path}/rejects").isEmpty()
