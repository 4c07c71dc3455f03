"""Jobs that build the rating matrix and expose its intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.functions.numbers import finite_or_null, round_score
from reelkin.operators.cells import (
    active_raters,
    filter_by_min_support,
    aggregate_cells,
    mean_centered_rating,
    popular_titles,
)
from reelkin.plans.inputs import JobInputs, resolve_output_dir
from reelkin.settings import COSINE_PRESET, EUCLIDEAN_PRESET
from reelkin.sources.stored import publish, publish_all


def join_ratings_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join ratings to movies to add the title, dropping orphan ratings and unrated movies."""
    inputs = JobInputs(spark, data_dir)
    joined = inputs.table("ratings").join(inputs.table("movies"), "movie_id")
    return joined.select(
        "user_id", "movie_id", "title", finite_or_null("rating").alias("rating")
    )


def mean_user_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean rating per title, averaged over repeat ratings and movie ids that share the title."""
    inputs = JobInputs(spark, data_dir)
    return inputs.catalogue.decode(aggregate_cells(inputs.titled_ratings)).select(
        "user_id", "title", "rating"
    )


def popular_items(
    spark: SparkSession, data_dir: str, title_min: int = EUCLIDEAN_PRESET.title_min
) -> DataFrame:
    """Return the titles with at least ``title_min`` raters, with their rater counts."""
    inputs = JobInputs(spark, data_dir)
    popular = popular_titles(aggregate_cells(inputs.titled_ratings), title_min)
    return inputs.catalogue.decode(popular).select("title", "n_users")


def active_users(
    spark: SparkSession, data_dir: str, user_min: int = EUCLIDEAN_PRESET.user_min
) -> DataFrame:
    """Return the users who rated at least ``user_min`` titles, with their title counts."""
    return active_raters(
        aggregate_cells(JobInputs(spark, data_dir).titled_ratings), user_min
    )


def support_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that meet both the user and title support thresholds, preserving null ratings."""
    inputs = JobInputs(spark, data_dir)
    supported_cells = filter_by_min_support(
        inputs.cells, EUCLIDEAN_PRESET.user_min, EUCLIDEAN_PRESET.title_min
    )
    return inputs.catalogue.decode(supported_cells).select("user_id", "title", "rating")


def item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row index and mean rating of each title in the matrix."""
    inputs = JobInputs(spark, data_dir)
    return inputs.catalogue.index(inputs.model_titles(EUCLIDEAN_PRESET)).select(
        "title", "item_idx", "title_mean"
    )


def prepare_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the support-filtered ``matrix`` and its ``title_index``."""
    inputs = JobInputs(spark, data_dir)
    output = resolve_output_dir(spark, output)
    matrix = inputs.matrix(EUCLIDEAN_PRESET)
    index = inputs.catalogue.index(matrix.titles)
    entries = (
        matrix.entries()
        .join(index, "title_id")
        .select("title", "user_id", "item_idx", "value")
    )
    return publish_all(
        output, matrix=entries, title_index=index.select("title", "item_idx")
    )["matrix"]


def prepare_matrix_centered(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ``matrix`` with each title's mean subtracted, and its ``title_index`` with the means."""
    inputs = JobInputs(spark, data_dir)
    output = resolve_output_dir(spark, output)
    matrix = inputs.matrix(COSINE_PRESET)
    index = inputs.catalogue.index(matrix.titles)
    value = round_score(mean_centered_rating()).alias("value")
    entries = matrix.cells.join(index, "title_id").select(
        "title", "user_id", "item_idx", "title_mean", value
    )
    return publish_all(
        output,
        matrix=entries,
        title_index=index.select("title", "item_idx", "title_mean"),
    )["matrix"]


def sparse_matrix_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chunk_length: int = 1000,
) -> DataFrame:
    """Write the matrix as sparse rows per title, chunked to bound the row size for downstream readers."""
    inputs = JobInputs(spark, data_dir)
    chunks = inputs.catalogue.decode(
        inputs.matrix(EUCLIDEAN_PRESET).sparse_rows(chunk_length)
    )
    rows = chunks.select("title", "chunk", "n_cells", "user_ids", "cell_values")
    return publish(rows, f"{resolve_output_dir(spark, output)}/sparse_rows")


def filled_cell_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the zero-filled, mean-imputed and centered matrix values for each tagged user-title pair."""
    inputs = JobInputs(spark, data_dir)
    filled = inputs.matrix(EUCLIDEAN_PRESET).filled_at(
        inputs.catalogue.attach(inputs.table("movie_tags"))
    )
    return inputs.catalogue.decode(filled).select(
        "user_id", "title", "observed", "zero_filled", "imputed", "centered"
    )
