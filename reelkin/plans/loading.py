"""Jobs that load raw CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelkin.functions.vectors import norm
from reelkin.model import Recommender
from reelkin.plans.inputs import resolve_output_dir
from reelkin.scratch import run_concurrently
from reelkin.sources.csv_lines import LINE_KEY, MOVIE_FIELDS, RATING_FIELDS, load_lines
from reelkin.sources.tables import read_table

_CSV_SOURCES = {
    "movies": ("movie_csv_lines", MOVIE_FIELDS),
    "ratings": ("rating_csv_lines", RATING_FIELDS),
}


def load_movies_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the catalogue exports into a typed table, quarantine invalid lines, and return each line's status."""
    return _union_line_statuses(
        *_load_csv_source(spark, data_dir, resolve_output_dir(spark, output), "movies")
    )


def load_ratings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the rating exports into a typed table, quarantine invalid lines, and return each line's status."""
    return _union_line_statuses(
        *_load_csv_source(spark, data_dir, resolve_output_dir(spark, output), "ratings")
    )


def fit_model_from_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load both exports, fit and save a model, and return a summary row for each title in the saved model."""
    output = resolve_output_dir(spark, output)
    (movies, _), (ratings, _) = run_concurrently(
        spark,
        lambda name: _load_csv_source(spark, data_dir, output, name),
        _CSV_SOURCES,
    )
    Recommender.fit(movies, ratings).save(f"{output}/model")
    model = Recommender.load(spark, f"{output}/model")
    return model.titles.select(
        "title",
        col("title_id").alias("item_idx"),
        "n_users",
        lit(model.width).alias("width"),
        norm("features", model.width).alias("norm"),
    )


def _load_csv_source(
    spark: SparkSession, data_dir: str, output: str, source_name: str
) -> tuple[DataFrame, DataFrame]:
    table_name, fields = _CSV_SOURCES[source_name]
    return load_lines(
        read_table(spark, data_dir, table_name), fields, f"{output}/{source_name}"
    )


def _union_line_statuses(
    valid_rows: DataFrame, quarantined_rows: DataFrame
) -> DataFrame:
    valid_with_status = valid_rows.withColumn("status", lit("ok"))
    return quarantined_rows.select(*LINE_KEY, "status").unionByName(
        valid_with_status, allowMissingColumns=True
    )
