"""Batch and streaming readers for the service's Parquet tables, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.scratch import resolve_hadoop_path

_CSV_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp, received_at timestamp",
    "title_requests": (
        "request_id bigint, user_id bigint, query_text string, top_n int, metric string, "
        "requested_at timestamp"
    ),
    "title_list_requests": (
        "request_id bigint, user_id bigint, query_texts array<string>, top_n int, requested_at timestamp"
    ),
    "movie_tags": "user_id bigint, movie_id bigint, tag_text string, tagged_at timestamp",
    "rating_changes": (
        "change_id bigint, user_id bigint, movie_id bigint, change_type string, rating double, "
        "changed_at timestamp"
    ),
    "movie_changes": (
        "change_id bigint, movie_id bigint, change_type string, title string, genres string, "
        "changed_at timestamp"
    ),
    "movie_csv_lines": _CSV_LINES_SCHEMA,
    "rating_csv_lines": _CSV_LINES_SCHEMA,
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream. By default, each micro-batch processes all available files."""
    location = f"{data_dir}/{table_name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, path = resolve_hadoop_path(spark, location)
    if fs.getFileStatus(path).isFile():
        # The file stream source requires a directory or a glob, so express a single file as a glob.
        location = f"{data_dir}/{{{table_name}.parquet}}"
    return reader.parquet(location)
