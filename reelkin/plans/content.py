"""Content-based jobs that use genres and tags, so they also cover titles with few or no ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, desc, lit, try_divide

from reelkin.functions.numbers import round_score
from reelkin.learning.genres import likely_genres
from reelkin.operators.catalogue import decode_ranked_lists
from reelkin.operators.cells import aggregate_cells, popular_titles, title_totals
from reelkin.operators.content import genre_lists, hybrid_lists, tag_weights
from reelkin.operators.overlap import sparse_cosine_lists
from reelkin.operators.ranking import top_n_per_group
from reelkin.plans.inputs import JobInputs
from reelkin.scratch import stage
from reelkin.settings import COSINE_PRESET, DEFAULT_TOP_N

ALL_GENRES = "(all)"


def genre_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue title's nearest neighbors by genre similarity, breaking ties by higher rater count."""
    inputs = JobInputs(spark, data_dir)
    title_stats = title_totals(aggregate_cells(inputs.titled_ratings))
    neighbors = genre_lists(inputs.catalogue.genre_sets(), title_stats, DEFAULT_TOP_N)
    return decode_ranked_lists(neighbors, inputs.catalogue.titles, "n_users")


def tag_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's nearest neighbors by cosine similarity of TF-IDF weighted user tags."""
    inputs = JobInputs(spark, data_dir)
    weights = tag_weights(inputs.catalogue.attach(inputs.table("movie_tags")))
    return decode_ranked_lists(
        sparse_cosine_lists(weights, DEFAULT_TOP_N), inputs.catalogue.titles
    )


def hybrid_neighbors(
    spark: SparkSession, data_dir: str, genre_share: float = 0.5
) -> DataFrame:
    """Return nearest neighbors by combined rating and genre similarity, which also covers titles outside the model."""
    inputs = JobInputs(spark, data_dir)
    neighbors = hybrid_lists(
        inputs.catalogue, inputs.embedding(COSINE_PRESET), genre_share, DEFAULT_TOP_N
    )
    return decode_ranked_lists(neighbors, inputs.catalogue.titles)


def top_titles_by_genre(
    spark: SparkSession, data_dir: str, min_users: int = 8
) -> DataFrame:
    """Return the top-rated titles overall and per genre, for use as fallback recommendations.

    The score is a Bayesian average that adds ``min_users`` pseudo-ratings at the global mean, so a few
    high ratings cannot push a title to the top.
    """
    inputs = JobInputs(spark, data_dir)
    title_stats = stage(title_totals(aggregate_cells(inputs.titled_ratings)))
    n_users = col("n_users")
    rating_sum = col("title_mean") * col("n_users")
    global_mean = (
        title_stats.agg(try_divide(F.sum(rating_sum), F.sum(n_users))).first()[0] or 0.0
    )
    score = round_score((rating_sum + min_users * global_mean) / (n_users + min_users))
    scored = title_stats.filter(n_users >= min_users).withColumn("score", score)
    by_genre = scored.join(
        inputs.catalogue.genres().filter(col("genre") != ALL_GENRES), "title_id"
    )
    candidates = by_genre.unionByName(scored.withColumn("genre", lit(ALL_GENRES)))
    top_titles = top_n_per_group(
        candidates, ["genre"], [desc("score"), "title_id"], DEFAULT_TOP_N
    )
    return inputs.catalogue.decode(top_titles).select(
        "genre", "rank", "title", "n_users", "score"
    )


def infer_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each popular title's genre from its raters alone, to fill missing labels and flag suspect ones."""
    inputs = JobInputs(spark, data_dir)
    popular = popular_titles(inputs.cells, COSINE_PRESET.title_min)
    titles = stage(popular.join(inputs.catalogue.genre_sets(), "title_id", "left"))
    return inputs.catalogue.decode(likely_genres(inputs.observed_cells, titles)).select(
        "title",
        col("genres").isNotNull().alias("labeled"),
        "predicted_genre",
        array_contains("genres", col("predicted_genre")).alias("agrees"),
    )
