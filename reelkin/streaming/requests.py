"""Streaming jobs that process title requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, inline, size, struct

from reelkin.functions.times import period_number
from reelkin.model import Recommender
from reelkin.operators.cells import observed
from reelkin.operators.followups import (
    USER_DAY_KEY,
    count_followups,
    explode_request_days,
)
from reelkin.plans.inputs import JobInputs, resolve_output_dir
from reelkin.settings import COSINE_PRESET
from reelkin.sources.stored import StoredTable, merge_latest_by
from reelkin.sources.tables import stream_table
from reelkin.streaming.running import run_batches


def stream_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the result of each new request to ``recommendations`` or ``rejects`` exactly once.

    The ``model`` is fitted and saved on the first run, then reused when the stream resumes.
    """
    output = resolve_output_dir(spark, output)
    if not StoredTable(spark, f"{output}/model").exists():
        JobInputs(spark, data_dir).model(COSINE_PRESET).save(f"{output}/model")
    model = Recommender.load(spark, f"{output}/model")
    recommendations_table, rejects_table = (
        StoredTable(spark, f"{output}/{name}")
        for name in ("recommendations", "rejects")
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        result = model.recommend(batch_df)
        recommendations_table.add(result.answers, batch_id)
        rejects_table.add(result.rejects, batch_id)

    requests_df = stream_table(
        spark, data_dir, "title_requests", files_per_batch
    ).select("request_id", "query_text")
    run_batches(
        requests_df.dropDuplicates(["request_id"]), process_batch, f"{output}/progress"
    )
    return recommendations_table.read()


def stream_request_followups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert into ``followups`` the number of movies the user rated and liked within 24 hours of each request.

    Either stream may be arbitrarily late, so the state for each user and day holds that day's requests and the
    ratings that could follow them. Each micro-batch recomputes counts only for the user-days it updates.
    """
    output = resolve_output_dir(spark, output)
    followups_table = StoredTable(
        spark, f"{output}/followups", merge_latest_by("request_id")
    )
    request_struct = struct("request_id", "requested_at").alias("request")
    rating_struct = struct("movie_id", "rating", "rated_at").alias("rating")
    requests_df = stream_table(
        spark, data_dir, "title_requests", files_per_batch
    ).dropna(subset="user_id")
    requests_df = requests_df.select(
        "user_id", period_number("requested_at").alias("day"), request_struct
    )
    ratings_df = observed(
        stream_table(spark, data_dir, "ratings", files_per_batch)
    ).dropna(subset="rated_at")
    events_df = requests_df.unionByName(
        ratings_df.select("user_id", explode_request_days(), rating_struct),
        allowMissingColumns=True,
    )
    user_days_df = events_df.groupBy(USER_DAY_KEY).agg(
        collect_set("request").alias("asked"), collect_set("rating").alias("rated")
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        counts_df = count_followups(
            *(
                batch_df.select("user_id", inline(array_col))
                for array_col in ("asked", "rated")
            )
        )
        followups_table.add(
            counts_df.select(
                "request_id", "user_id", "n_films", "n_liked", "first_rated_at"
            ),
            batch_id,
        )

    run_batches(
        user_days_df.filter(size("asked") > 0), process_batch, f"{output}/progress"
    )
    return followups_table.read()
