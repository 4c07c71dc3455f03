"""Jobs that profile the rating log to check data quality and choose support thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    isnan,
    lit,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from reelkin.functions.numbers import (
    thresholds_met,
    finite_or_null,
    highest_threshold_met,
)
from reelkin.functions.times import arrived_late, period_start
from reelkin.operators.audiences import (
    build_quarterly_sketches,
    estimate_cumulative_reach,
)
from reelkin.operators.cells import (
    CELL_KEY,
    aggregate_cells,
    observed,
    popular_titles,
    title_totals,
    user_totals,
)
from reelkin.operators.ranking import top_n_per_group
from reelkin.operators.tallies import sum_counts_by_settings
from reelkin.plans.inputs import JobInputs, resolve_output_dir
from reelkin.scratch import stage, stage_all
from reelkin.settings import COSINE_PRESET, EUCLIDEAN_PRESET, MAX_RATING, MIN_RATING
from reelkin.sources.stored import publish

FUNNEL_STAGES = ("raw", "joined", "titled", "cells", "kept")
PERCENTILES = (10, 25, 50, 75, 90, 99)


def title_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue title's id, rating and rater counts, mean rating, and whether it has enough raters."""
    inputs = JobInputs(spark, data_dir)
    id_counts = inputs.catalogue.movies.groupBy("title_id").agg(
        count("*").alias("n_ids")
    )
    support = (
        aggregate_cells(inputs.titled_ratings)
        .groupBy("title_id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            count("rating").alias("n_users"),
            avg("rating").alias("mean_rating"),
        )
    )
    titles = inputs.catalogue.decode(
        id_counts.join(support, "title_id", "left").fillna(0, ["n_ratings", "n_users"])
    )
    is_popular = (col("n_users") >= COSINE_PRESET.title_min).alias("popular")
    return titles.select(
        "title", "n_ids", "n_ratings", "n_users", "mean_rating", is_popular
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's row and title counts, mean rating, and number of cells that pass the support filter."""
    inputs = JobInputs(spark, data_dir)
    ratings = inputs.table("ratings").join(inputs.catalogue.movies, "movie_id", "left")
    valid_rating = when(col("title_id").isNotNull(), finite_or_null("rating"))
    cells = stage(
        ratings.groupBy(CELL_KEY).agg(
            count("*").alias("n_rows"), avg(valid_rating).alias("rating")
        )
    )
    popular = stage(popular_titles(cells, EUCLIDEAN_PRESET.title_min))
    is_active = count("rating") >= EUCLIDEAN_PRESET.user_min
    n_supported = count_if(col("rating").isNotNull() & col("n_users").isNotNull())
    return (
        cells.join(popular, "title_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("rating").alias("n_titles"),
            avg("rating").alias("mean_rating"),
            is_active.alias("active"),
            when(is_active, n_supported).otherwise(0).alias("n_kept"),
        )
    )


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, missing values, users and movies at each stage from the raw rating log to the matrix.

    The stages are nested, so the log is grouped only once by movie and by user, recording the last stage reached.
    """
    inputs = JobInputs(spark, data_dir)
    count_aggs = [F.sum(name).alias(name) for name in ("n_rows", "n_missing")]
    count_cols = {
        "n_rows": lit(1),
        "n_missing": finite_or_null("rating").isNull().cast("int"),
    }

    movie_stages = inputs.table("movies").select(
        "movie_id", when(col("title").isNull(), 1).otherwise(2).alias("last")
    )
    ratings = inputs.table("ratings").withColumns(count_cols)
    by_movie = (
        ratings.groupBy("movie_id")
        .agg(*count_aggs, lit(1).alias("n_films"))
        .join(movie_stages, "movie_id", "left")
    )
    by_user = (
        ratings.join(movie_stages, "movie_id", "left")
        .groupBy("user_id")
        .agg(F.max("last").alias("last"))
    )
    stages_reached = explode(
        F.slice(lit(list(FUNNEL_STAGES)), 1, zeroifnull("last") + 1)
    ).alias("stage")
    partial_counts = [
        by_movie.select(stages_reached, "n_rows", "n_missing", "n_films"),
        by_user.select(stages_reached, lit(1).alias("n_users")),
    ]

    for stage_name, cells in {
        "cells": inputs.cells,
        "kept": inputs.matrix(EUCLIDEAN_PRESET).cells,
    }.items():
        stage_col = lit(stage_name).alias("stage")
        by_title = cells.withColumns(count_cols).groupBy("title_id").agg(*count_aggs)
        partial_counts.append(
            by_title.select(stage_col, "n_rows", "n_missing", lit(1).alias("n_films"))
        )
        partial_counts.append(
            cells.select("user_id")
            .distinct()
            .select(stage_col, lit(1).alias("n_users"))
        )
    return sum_counts_by_settings(partial_counts, stage=FUNNEL_STAGES).select(
        "stage", "n_rows", "n_missing", "n_users", "n_films"
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    user_mins: Sequence[int] = (4, 5, 10, 20, 50),
    title_mins: Sequence[int] = (4, 8, 20, 50),
) -> DataFrame:
    """Compute the matrix size and density for a grid of support thresholds.

    Cells, users and titles are counted once, at the highest thresholds they meet.
    """
    cells = JobInputs(spark, data_dir).cells
    users, titles = stage_all(
        user_totals(cells)
        .select(
            "user_id", highest_threshold_met("n_titles", user_mins).alias("user_min")
        )
        .dropna(),
        title_totals(cells)
        .select(
            "title_id", highest_threshold_met("n_users", title_mins).alias("title_min")
        )
        .dropna(),
    )
    cell_thresholds = stage(cells.join(titles, "title_id").join(users, "user_id"))
    threshold_cols = ["user_min", "title_min"]
    max_thresholds = [F.max(col_name).alias(col_name) for col_name in threshold_cols]
    entities_by_metric = {
        "n_cells": cell_thresholds,
        "n_users": cell_thresholds.groupBy("user_id").agg(*max_thresholds),
        "n_titles": cell_thresholds.groupBy("title_id").agg(*max_thresholds),
    }
    partial_counts = [
        df.groupBy(threshold_cols)
        .agg(count("*").alias(metric))
        .withColumn("user_min", explode(thresholds_met("user_min", user_mins)))
        .withColumn("title_min", explode(thresholds_met("title_min", title_mins)))
        for metric, df in entities_by_metric.items()
    ]
    sizes = sum_counts_by_settings(
        partial_counts, user_min=user_mins, title_min=title_mins
    )
    return sizes.withColumn(
        "density",
        try_divide("n_cells", col("n_users").cast("double") * col("n_titles")),
    )


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, missing, off-scale, orphaned, untitled, undated, late and future-dated ratings per month."""
    inputs = JobInputs(spark, data_dir)
    ratings = inputs.table("ratings")
    movies = inputs.table("movies").select(
        "movie_id", col("title").isNull().alias("untitled")
    )
    rating = col("rating")
    is_missing = rating.isNull() | isnan(rating)
    quality_checks = {
        "n_missing": is_missing,
        "n_off_scale": ~is_missing
        & ~(rating.between(MIN_RATING, MAX_RATING) & (rating % 0.5 == 0)),
        "n_orphan": col("untitled").isNull(),
        "n_untitled": col("untitled"),
        "n_undated": col("rated_at").isNull(),
        "n_late": arrived_late(days=1),
        "n_ahead": col("rated_at") > col("received_at"),
    }
    return (
        ratings.groupBy(ratings.columns)
        .agg(count("*").alias("copies"))
        .join(movies, "movie_id", "left")
        .groupBy(period_start("received_at", "month").alias("month_start"))
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum(col("copies") - 1).alias("n_repeats"),
            *[
                F.sum(when(condition, col("copies")).otherwise(0)).alias(name)
                for name, condition in quality_checks.items()
            ],
        )
    )


def title_eligibility_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cold start: when each title got its first rater, and the fourth and eighth that the models require."""
    inputs = JobInputs(spark, data_dir)
    milestones = {"first_at": 1, "fourth_at": 4, "eighth_at": 8}
    first_received_at = F.min("received_at").alias("since")
    first_ratings = stage(
        observed(inputs.titled_ratings)
        .groupBy(CELL_KEY)
        .agg(first_received_at)
        .drop("user_id")
    )
    milestone_times = (
        top_n_per_group(
            first_ratings, ["title_id"], ["since"], max(milestones.values())
        )
        .groupBy("title_id")
        .agg(
            *[
                F.max(when(col("rank") == rank, col("since"))).alias(name)
                for name, rank in milestones.items()
            ]
        )
    )
    user_counts = first_ratings.groupBy("title_id").agg(count("*").alias("n_users"))
    return inputs.catalogue.decode(
        user_counts.join(milestone_times, "title_id")
    ).select("title", "n_users", *milestones)


def approx_support_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of titles per user and users per title using mergeable, bounded-size quantile sketches."""
    cells = JobInputs(spark, data_dir).observed_cells

    def compute_percentiles(entity_type: str, key_col: str) -> DataFrame:
        quantiles = percentile_approx(
            "count", [pct / 100 for pct in PERCENTILES], 2000
        ).alias("support")
        summary = (
            cells.groupBy(key_col)
            .count()
            .agg(count("*").alias("n_entities"), quantiles)
        )
        percentile_cols = inline(arrays_zip(lit(list(PERCENTILES)), "support")).alias(
            "pct", "support"
        )
        return summary.select(
            lit(entity_type).alias("side"), "n_entities", percentile_cols
        )

    percentiles = compute_percentiles("user", "user_id").union(
        compute_percentiles("title", "title_id")
    )
    return percentiles.select("side", "pct", "n_entities", "support")


def approx_title_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write mergeable ``sketches`` and use them to estimate each title's quarterly and cumulative distinct raters."""
    inputs = JobInputs(spark, data_dir)
    ratings = observed(inputs.table("ratings")).join(
        inputs.table("movies").dropna(subset="title"), "movie_id"
    )
    return estimate_cumulative_reach(
        publish(
            build_quarterly_sketches(ratings),
            f"{resolve_output_dir(spark, output)}/sketches",
        )
    )
