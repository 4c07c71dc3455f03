"""Tests that compare each exact job against a SQL or brute-force reference implementation."""

from __future__ import annotations

import pyarrow as pa
import pytest

from reelkin.plans import (
    audience,
    audience_sql,
    content,
    content_sql,
    loading,
    loading_sql,
    matrix,
    matrix_sql,
    prediction,
    profiling,
    profiling_sql,
    recommend,
    similar,
)
from reelkin.streaming import requests, results_sql
from tests.brute_force import get_expected_results
from tests.compare import assert_same_rows, collect_rows, run_sql

SQL_JOBS = {
    loading.load_movies_csv: loading_sql.MOVIE_LINES,
    loading.load_ratings_csv: loading_sql.RATING_LINES,
    matrix.join_ratings_items: matrix_sql.JOINED_RATINGS,
    matrix.mean_user_title: matrix_sql.MEAN_USER_TITLE,
    matrix.popular_items: matrix_sql.POPULAR_TITLES,
    matrix.active_users: matrix_sql.ACTIVE_USERS,
    matrix.support_filter: matrix_sql.SUPPORTED_CELLS,
    matrix.item_index: matrix_sql.TITLE_INDEX,
    matrix.prepare_matrix: matrix_sql.ZERO_FILLED_MATRIX,
    matrix.prepare_matrix_centered: matrix_sql.CENTERED_MATRIX,
    matrix.sparse_matrix_rows: matrix_sql.SPARSE_ROWS,
    matrix.filled_cell_lookup: matrix_sql.FILLED_CELLS,
    profiling.title_support: profiling_sql.TITLE_SUPPORT,
    profiling.user_activity: profiling_sql.USER_ACTIVITY,
    profiling.preparation_funnel: profiling_sql.PREPARATION_FUNNEL,
    profiling.threshold_sweep: profiling_sql.THRESHOLD_SWEEP,
    profiling.rating_quality_audit: profiling_sql.RATING_QUALITY,
    profiling.title_eligibility_times: profiling_sql.ELIGIBILITY_TIMES,
    audience.corated_neighbors: audience_sql.CORATED_NEIGHBORS,
    audience.also_liked_titles: audience_sql.ALSO_LIKED,
    audience.rated_next_titles: audience_sql.RATED_NEXT,
    content.genre_neighbors: content_sql.GENRE_NEIGHBORS,
    content.tag_neighbors: content_sql.TAG_NEIGHBORS,
    content.top_titles_by_genre: content_sql.TOP_TITLES,
    requests.stream_request_followups: results_sql.REQUEST_FOLLOWUPS,
}

BRUTE_FORCE_JOBS = [
    recommend.recommend_from_tables,
    recommend.recommend_knn_centered,
    recommend.recommend_cosine_centered,
    recommend.recommend_from_saved_model,
    recommend.recommend_unseen_for_requests,
    recommend.recommend_from_several_titles,
    recommend.request_seed_vectors,
    similar.similar_titles_cosine,
    similar.similar_titles_euclidean,
    similar.similar_titles_whitened,
    similar.seed_scores,
    similar.fold_in_rare_titles,
    similar.diverse_neighbors,
    audience.support_core,
    audience.rating_graph_components,
    audience.genre_walk_ranking,
    content.hybrid_neighbors,
    prediction.rating_biases,
    prediction.predict_ratings_neighbors,
    requests.stream_recommendations,
]


def job_name(job):
    return job.__name__


def get_column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize("job", SQL_JOBS, ids=job_name)
def test_job_equals_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    actual = job(spark, data_dir).toArrow()
    expected = run_sql(SQL_JOBS[job], data_dir)
    assert expected.num_rows
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, collect_rows(expected))


@pytest.mark.parametrize("job", BRUTE_FORCE_JOBS, ids=job_name)
def test_job_equals_brute_force(spark, odd_dir, job):
    expected = list(getattr(get_expected_results(odd_dir), job.__name__)())
    assert expected
    assert_same_rows(job(spark, odd_dir), expected)
