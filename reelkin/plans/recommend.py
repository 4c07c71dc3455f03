"""Main recommendation jobs: fit on a catalogue and ratings, then serve requests using fuzzy title matching."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkin.model import Recommender
from reelkin.operators.neighbors import join_seed_vectors
from reelkin.plans.inputs import JobInputs, resolve_output_dir
from reelkin.settings import (
    COSINE_PRESET,
    EUCLIDEAN_PRESET,
    DEFAULT_TOP_N,
    ModelSettings,
)
from reelkin.sources.csv_files import read_movies, read_ratings

CENTERED_EUCLIDEAN = replace(EUCLIDEAN_PRESET, centered=True)
CENTERED_COSINE = replace(COSINE_PRESET, centered=True)


def recommend_from_files(
    spark: SparkSession,
    data_dir: str,
    query: str | Sequence[str] | DataFrame,
    *,
    movies_file: str = "movies.csv",
    ratings_file: str = "ratings.csv",
    top_n: int = DEFAULT_TOP_N,
    rank: int | None = None,
    settings: ModelSettings = EUCLIDEAN_PRESET,
    output: str | None = None,
) -> DataFrame:
    """Fit a model on two CSV files and return recommendations for ``query``.

    ``query`` is a title, a list of titles or a DataFrame of ``(request_id, query_text)``.

    Writes ``recommendations``, the unmatched requests as ``rejects`` and the model's ``shape``. A title or list query
    also writes its match ``candidates``, or raises :class:`reelkin.NoMatchError` if none of its titles match.
    """
    movies_df = read_movies(spark, f"{data_dir}/{movies_file}")
    ratings_df = read_ratings(spark, f"{data_dir}/{ratings_file}")
    model = Recommender.fit(
        movies_df,
        ratings_df,
        settings if rank is None else replace(settings, rank=rank),
    )
    if isinstance(query, DataFrame):
        result = model.recommend(query, top_n)
    else:
        result = (
            model.recommend_title if isinstance(query, str) else model.recommend_titles
        )(query, top_n)
    return result.publish(resolve_output_dir(spark, output), shape=model.shape())


def recommend_from_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = COSINE_PRESET,
) -> DataFrame:
    """Fit a model on the Parquet tables and write ``recommendations`` and ``rejects`` for all requests."""
    inputs = JobInputs(spark, data_dir)
    result = inputs.model(settings).recommend(inputs.table("title_requests"))
    return result.publish(resolve_output_dir(spark, output))


def recommend_knn_centered(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = CENTERED_EUCLIDEAN,
) -> DataFrame:
    """Recommend the nearest titles on mean-centered ratings, so rating agreement counts, not audience overlap."""
    return recommend_from_tables(spark, data_dir, output, settings)


def recommend_cosine_centered(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = CENTERED_COSINE,
) -> DataFrame:
    """Recommend by cosine similarity on mean-centered ratings. Titles with constant ratings get a null score."""
    return recommend_from_tables(spark, data_dir, output, settings)


def recommend_from_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and reload a model, then serve each request using its own ``top_n`` and ``metric``."""
    inputs = JobInputs(spark, data_dir)
    output = resolve_output_dir(spark, output)
    inputs.model(EUCLIDEAN_PRESET).save(f"{output}/model")
    model = Recommender.load(spark, f"{output}/model")
    return model.recommend_as_asked(inputs.table("title_requests")).publish(output)


def recommend_from_several_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend for each multi-title request using the mean of its title vectors. Also writes ``rejects``."""
    inputs = JobInputs(spark, data_dir)
    result = inputs.model(EUCLIDEAN_PRESET).recommend_lists(
        inputs.table("title_list_requests")
    )
    return result.publish(resolve_output_dir(spark, output))


def recommend_unseen_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest titles per request, excluding those the user had rated as of the request time."""
    inputs = JobInputs(spark, data_dir)
    history_df = inputs.table("ratings").join(inputs.table("movies"), "movie_id")
    return (
        inputs.model(EUCLIDEAN_PRESET)
        .recommend_unseen(inputs.table("title_requests"), history_df)
        .answers
    )


def request_seed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched request's seed title and latent vector, for vector search in downstream services."""
    inputs = JobInputs(spark, data_dir)
    model = inputs.model(EUCLIDEAN_PRESET)
    resolved_df = model.resolve(
        inputs.table("title_requests").select("request_id", "query_text")
    )
    seeds_df = join_seed_vectors(resolved_df, model.titles, "title")
    return seeds_df.select("request_id", col("title").alias("seed_title"), "features")
