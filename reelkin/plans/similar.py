"""Jobs that find similar titles or users by nearest-neighbour search over their latent vectors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, desc_nulls_last, lit

from reelkin.functions.numbers import round_score
from reelkin.functions.vectors import cosine, euclidean, is_nonzero
from reelkin.operators.catalogue import decode_ranked_lists
from reelkin.operators.cells import observed
from reelkin.operators.diversity import rerank_by_mmr
from reelkin.operators.neighbors import VectorIndex
from reelkin.operators.ranking import add_row_numbers
from reelkin.operators.whitening import WHITENED_METRICS
from reelkin.plans.inputs import JobInputs, resolve_output_dir
from reelkin.scratch import run_concurrently, stage
from reelkin.settings import COSINE_PRESET, EUCLIDEAN_PRESET, DEFAULT_TOP_N
from reelkin.sources.stored import publish


def similar_titles_cosine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each title's nearest neighbours by cosine similarity as ``similar_titles``."""
    neighbors_df = JobInputs(spark, data_dir).model(COSINE_PRESET).similar_titles()
    return publish(neighbors_df, f"{resolve_output_dir(spark, output)}/similar_titles")


def similar_titles_euclidean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each title's nearest neighbours by Euclidean distance as ``nearest_titles``."""
    neighbors_df = JobInputs(spark, data_dir).model(EUCLIDEAN_PRESET).similar_titles()
    return publish(neighbors_df, f"{resolve_output_dir(spark, output)}/nearest_titles")


def similar_titles_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest titles by standardised and Mahalanobis distance, so that no latent feature dominates."""
    model = JobInputs(spark, data_dir).model(EUCLIDEAN_PRESET)

    def find_neighbors(metric: str) -> DataFrame:
        return model.similar_titles(metric=metric).select(
            lit(metric).alias("metric"), "*"
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, find_neighbors, WHITENED_METRICS)
    )


def seed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank all other titles against the most rated title, by cosine similarity and Euclidean distance."""
    model = JobInputs(spark, data_dir).model(COSINE_PRESET)
    most_rated_df = model.titles.orderBy(desc("n_users"), desc("title_id")).select(
        "title", "features"
    )
    seed_title, seed_vector = most_rated_df.first() or ("", [])
    candidates_df = model.titles.filter(col("title") != seed_title).withColumn(
        "seed", lit(seed_vector).cast("array<double>")
    )
    scores_df = candidates_df.select(
        lit(seed_title).alias("seed_title"),
        "title",
        round_score(cosine("seed", "features", model.width)).alias("cosine"),
        round_score(euclidean("seed", "features", model.width)).alias("distance"),
    )
    for rank_col, sort_key in (
        ("cosine_rank", desc_nulls_last("cosine")),
        ("distance_rank", asc("distance")),
    ):
        scores_df = add_row_numbers(
            scores_df, [sort_key, "title"], rank_col
        ).withColumn(rank_col, col(rank_col) + 1)
    return scores_df


def fold_in_rare_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbours for titles dropped by the support filter by projecting them into the fitted latent space."""
    inputs = JobInputs(spark, data_dir)
    embedding = inputs.embedding(COSINE_PRESET)
    rare_ratings_df = observed(inputs.cells).join(
        embedding.vectors, "title_id", "left_anti"
    )
    projected_df = embedding.fold_in(
        rare_ratings_df.withColumnRenamed("rating", "value")
    ).filter(is_nonzero("features"))
    seeds_df = projected_df.withColumnRenamed("title_id", "seed_id")
    neighbors_df = VectorIndex(embedding.directed).nearest(
        seeds_df, "cosine_similarity", DEFAULT_TOP_N
    )
    return decode_ranked_lists(neighbors_df, inputs.catalogue.titles)


def diverse_neighbors(
    spark: SparkSession, data_dir: str, pool_size: int = 20
) -> DataFrame:
    """Return each title's neighbours, reranked by maximal marginal relevance (MMR) to avoid near-duplicates."""
    inputs = JobInputs(spark, data_dir)
    neighbors_df = rerank_by_mmr(
        inputs.embedding(COSINE_PRESET).directed, pool_size, DEFAULT_TOP_N
    )
    return decode_ranked_lists(neighbors_df, inputs.catalogue.titles)


def approx_similar_titles(
    spark: SparkSession, data_dir: str, probe_fraction: float = 0.25
) -> DataFrame:
    """Return each title's approximate nearest neighbours by cosine, probing only the closest index partitions."""
    inputs = JobInputs(spark, data_dir)
    index = VectorIndex(inputs.embedding(COSINE_PRESET).directed, reach=probe_fraction)
    return decode_ranked_lists(
        index.nearest_others("cosine_similarity", DEFAULT_TOP_N),
        inputs.catalogue.titles,
    )


def approx_similar_users(
    spark: SparkSession, data_dir: str, probe_fraction: float = 0.15
) -> DataFrame:
    """Return each active user's approximate nearest neighbours by cosine similarity."""
    user_vectors_df = (
        JobInputs(spark, data_dir).embedding(EUCLIDEAN_PRESET).user_vectors()
    )
    candidates_df = stage(
        user_vectors_df.withColumnRenamed("user_id", "neighbor_id")
    ).filter(is_nonzero("features"))
    return VectorIndex(candidates_df, "neighbor_id", probe_fraction).nearest_others(
        "cosine_similarity", DEFAULT_TOP_N, "user_id"
    )
