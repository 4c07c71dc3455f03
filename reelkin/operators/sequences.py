"""Title-to-title transitions in users' rating sequences."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead, unix_micros

from reelkin.operators.cells import CELL_KEY
from reelkin.operators.ranking import top_n_per_group
from reelkin.scratch import stage


def rank_next_titles(ratings: DataFrame, max_gap: timedelta, top_n: int) -> DataFrame:
    """Rank the titles most often rated right after each seed, as ``(seed_id, rank, title_id, n_users, share)``.

    Only a user's first rating of each title counts. A title follows a seed if it has the user's next distinct
    timestamp and that falls within ``max_gap``, so titles with the same timestamp never follow each other.
    ``share`` is relative to the users for whom any title follows the seed.
    Each window partition holds one user's distinct timestamps, so it has at most one row per title.
    """
    first_ratings = stage(
        ratings.groupBy(CELL_KEY).agg(F.min(unix_micros("rated_at")).alias("at"))
    )
    next_at = lead("at").over(Window.partitionBy("user_id").orderBy("at"))
    timestamps = (
        first_ratings.select("user_id", "at").distinct().withColumn("next_at", next_at)
    )
    transitions = timestamps.filter(
        col("next_at") - col("at") <= max_gap // timedelta(microseconds=1)
    )
    seeds = stage(
        first_ratings.withColumnRenamed("title_id", "seed_id")
        .join(transitions, ["user_id", "at"])
        .drop("at")
    )

    pairs = seeds.join(
        first_ratings.withColumnRenamed("at", "next_at"), ["user_id", "next_at"]
    )
    pair_counts = pairs.groupBy("seed_id", "title_id").agg(count("*").alias("n_users"))
    top_titles = top_n_per_group(
        pair_counts, ["seed_id"], [desc("n_users"), "title_id"], top_n
    )
    seed_counts = seeds.groupBy("seed_id").agg(count("*").alias("n_followed"))
    share = (col("n_users") / col("n_followed")).alias("share")
    return top_titles.join(seed_counts, "seed_id").select(
        "seed_id", "rank", "title_id", "n_users", share
    )
