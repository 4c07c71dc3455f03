"""Tests for the holdout accuracy of trained models and for data leakage."""

from __future__ import annotations

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from reelkin import read_published
from reelkin.plans import content, prediction
from reelkin.plans.inputs import HOLDOUT_START
from tests.brute_force import best, get_expected_results, group_by_key
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_edge_case_tables, write_tables


def rmse(pairs):
    return math.sqrt(fmean((predicted - actual) ** 2 for predicted, actual in pairs))


def assert_valid_predictions(rows, expected):
    assert {row[:2]: row[2] for row in rows} == pytest.approx(expected.test)
    assert len(rows) == len(expected.test)
    assert all(0.5 <= row[4] <= 5 for row in rows)


def assert_valid_user_recommendations(rows, seen, titles):
    recommendations = group_by_key((row[0], row[1:]) for row in rows)
    history = group_by_key(seen)
    assert recommendations.keys() <= history.keys()
    for user, rated in history.items():
        assert sorted(recommendations[user]) == best(
            {title: score for _, title, score in recommendations[user]}
        )
        assert len(recommendations[user]) >= min(5, len(titles - set(rated)))
        assert not any(title in rated for _, title, _ in recommendations[user])


@pytest.mark.parametrize(
    "task_entries", [2_000_000, 1_500], ids=["whole", "hot_title_split"]
)
def test_factor_model_beats_title_mean_baseline(
    spark, taste_dir, tmp_path, configure, task_entries
):
    configure({"spark.reelkin.task_entries": task_entries})
    expected = get_expected_results(taste_dir)
    rows = collect_rows(
        prediction.predict_ratings_factors(spark, taste_dir, str(tmp_path))
    )
    assert_valid_predictions(rows, expected)
    users = group_by_key(expected.training)
    title_ratings = group_by_key(
        (key[1], value) for key, value in expected.training.items()
    )
    assert all(
        warm == (user in users and title in title_ratings)
        for user, title, _, warm, _ in rows
    )
    means = {title: fmean(values) for title, values in title_ratings.items()}
    error = rmse((row[4], row[2]) for row in rows if row[3])
    baseline = rmse((means[row[1]], row[2]) for row in rows if row[3])
    assert error <= 0.83 * baseline
    assert_same_rows(
        read_published(spark, f"{tmp_path}/report"),
        [(sum(row[3] for row in rows), error, baseline)],
    )
    assert read_published(spark, f"{tmp_path}/model").count() == len(users) + len(
        title_ratings
    )


def test_content_model_beats_global_mean_baseline(spark, taste_dir, tmp_path):
    expected = get_expected_results(taste_dir)
    rows = collect_rows(
        prediction.predict_ratings_content(spark, taste_dir, str(tmp_path))
    )
    assert_valid_predictions(rows, expected)
    users = group_by_key(expected.training)
    mean = fmean(expected.training.values())
    assert all(row[3] == (row[0] in users) for row in rows)
    by_user_and_genres = group_by_key(
        ((row[0], frozenset(expected.genres[row[1]])), row[4]) for row in rows
    )
    assert all(
        len(set(predictions)) == 1 for predictions in by_user_and_genres.values()
    )
    error = rmse((row[4], row[2]) for row in rows if row[3])
    baseline = rmse((mean, row[2]) for row in rows if row[3])
    assert error <= 0.83 * baseline
    assert_same_rows(
        read_published(spark, f"{tmp_path}/report"),
        [(sum(row[3] for row in rows), error, baseline)],
    )


@pytest.mark.parametrize(
    "job", [prediction.predict_ratings_factors, prediction.predict_ratings_content]
)
def test_holdout_ratings_do_not_leak_into_predictions(spark, odd_dir, tmp_path, job):
    tables = make_edge_case_tables()
    tables["ratings"] = [
        (
            user,
            movie,
            6 - rating if rating and received_at >= HOLDOUT_START else rating,
            rated_at,
            received_at,
        )
        for user, movie, rating, rated_at, received_at in tables["ratings"]
    ]
    rows = collect_rows(job(spark, odd_dir))
    assert_valid_predictions(rows, get_expected_results(odd_dir))
    flipped_df = job(spark, write_tables(tmp_path, tables)).drop("actual")
    assert_same_rows(flipped_df, [row[:2] + row[3:] for row in rows], tolerance=1e-5)


def test_inferred_genres_beat_most_frequent_baseline(spark, taste_dir):
    expected = get_expected_results(taste_dir)
    rows = collect_rows(content.infer_genres(spark, taste_dir))
    rater_counts = Counter(title for _, title in expected.rated)
    assert sorted(row[0] for row in rows) == sorted(
        title for title in rater_counts if rater_counts[title] >= 8
    )
    genre_counts = Counter(genre for row in rows for genre in expected.genres[row[0]])
    for title, labeled, genre, is_correct in rows:
        assert labeled == bool(expected.genres[title]) and genre in genre_counts
        assert is_correct == (genre in expected.genres[title] if labeled else None)
    assert sum(bool(row[3]) for row in rows) >= 4 * max(genre_counts.values())


def test_own_genre_labels_do_not_leak_into_prediction(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    movie_id, title, _ = tables["movies"][0]
    tables["movies"][0] = (movie_id, title, "Aardvarks")
    data_dirs = odd_dir, write_tables(tmp_path, tables)
    before, after = (
        {row[0]: row[2] for row in collect_rows(content.infer_genres(spark, path))}
        for path in data_dirs
    )
    assert before[title] == after[title]
