"""Jobs on the bipartite user-title rating graph."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkin.learning.genres import genre_walks
from reelkin.operators.audiences import find_overlapping_audiences
from reelkin.operators.catalogue import decode_ranked_lists
from reelkin.operators.cells import observed
from reelkin.operators.graph import compute_k_core, title_components
from reelkin.operators.overlap import lift_lists, sparse_cosine_lists
from reelkin.operators.personal import liked
from reelkin.operators.sequences import rank_next_titles
from reelkin.plans.inputs import JobInputs
from reelkin.settings import COSINE_PRESET, DEFAULT_TOP_N


def corated_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's nearest neighbors by cosine similarity of the full rating vectors, without factorization."""
    inputs = JobInputs(spark, data_dir)
    cells = observed(inputs.matrix(COSINE_PRESET).cells)
    weights = cells.withColumnsRenamed({"user_id": "feature", "rating": "weight"})
    return decode_ranked_lists(
        sparse_cosine_lists(weights, DEFAULT_TOP_N), inputs.catalogue.titles, "n_common"
    )


def also_liked_titles(
    spark: SparkSession, data_dir: str, min_fans: int = 4
) -> DataFrame:
    """For each title, return the other titles liked by the same users, ranked by lift."""
    inputs = JobInputs(spark, data_dir)
    ranked = lift_lists(liked(inputs.cells), min_fans, DEFAULT_TOP_N)
    return decode_ranked_lists(
        ranked, inputs.catalogue.titles, "n_common", "confidence"
    ).select(
        "seed_title",
        "rank",
        "title",
        col("n_common").alias("n_both"),
        "confidence",
        col("score").alias("lift"),
    )


def rated_next_titles(
    spark: SparkSession, data_dir: str, longest_pause: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return watch-next recommendations: for each title, the titles most often rated immediately after it."""
    inputs = JobInputs(spark, data_dir)
    ranked = rank_next_titles(
        observed(inputs.titled_ratings).dropna(subset="rated_at"),
        longest_pause,
        DEFAULT_TOP_N,
    )
    decoded = inputs.catalogue.decode(ranked, seed_title="seed_id", title="title_id")
    return decoded.select("seed_title", "rank", "title", "n_users", "share")


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find title pairs whose raters have high Jaccard similarity, such as double features or coordinated ratings."""
    inputs = JobInputs(spark, data_dir)
    pairs = find_overlapping_audiences(
        inputs.observed_cells, COSINE_PRESET.title_min, threshold
    )
    return inputs.catalogue.decode(pairs, title_a="a", title_b="b").select(
        "title_a", "title_b", "n_common", "jaccard"
    )


def support_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core: the cells left after repeating the support filter until every user and title passes it."""
    inputs = JobInputs(spark, data_dir)
    k_core = compute_k_core(
        inputs.observed_cells, COSINE_PRESET.user_min, COSINE_PRESET.title_min
    )
    return inputs.catalogue.decode(k_core).select(
        "user_id", "title", "rating", "user_cells", "title_cells"
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's connected component in the rating graph. Similarities across components are meaningless."""
    inputs = JobInputs(spark, data_dir)
    components = title_components(inputs.observed_cells)
    decoded = inputs.catalogue.decode(
        components, title="title_id", component_title="component"
    )
    return decoded.select("title", "component_title", "n_titles", "n_users", "n_links")


def genre_walk_ranking(
    spark: SparkSession, data_dir: str, restart: float = 0.15
) -> DataFrame:
    """Score every title's affinity to each genre using random walks with restart on the user-title graph."""
    inputs = JobInputs(spark, data_dir)
    scores = genre_walks(inputs.observed_cells, inputs.catalogue.genres(), restart)
    return inputs.catalogue.decode(scores).select("genre", "title", "in_genre", "score")
