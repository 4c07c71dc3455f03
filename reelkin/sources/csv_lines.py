"""Permissive loading of CSV exports with varying column layouts and one record per line.

Input rows are ``(file_name, line_no, line_text)``. The first line of each file is its header, and every
other non-empty line gets a status, so no record is dropped silently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    col,
    get,
    lit,
    monotonically_increasing_id,
    size,
    transform,
    when,
)

from reelkin.functions.csv_fields import (
    as_decimal,
    as_id,
    as_text,
    strip_bom_and_cr,
    split_fields,
    unquote,
)
from reelkin.operators.ranking import add_group_row_numbers
from reelkin.operators.tiles import get_parallelism, repartition_evenly
from reelkin.scratch import run_concurrently, stage, temporary_stages
from reelkin.sources.stored import StoredTable

LINE_KEY = ["file_name", "line_no"]


@dataclass(frozen=True)
class CsvField:
    """A CSV column matched by ``header``. Lines whose value fails to ``parse`` get ``error`` as their status."""

    header: str
    name: str
    parse: Callable[[Column], Column]
    error: str | None = None
    optional: bool = False


MOVIE_FIELDS = (
    CsvField("movieId", "movie_id", as_id, "bad_id"),
    CsvField("title", "title", as_text, optional=True),
)
RATING_FIELDS = (
    CsvField("userId", "user_id", as_id, "bad_id"),
    CsvField("movieId", "movie_id", as_id, "bad_id"),
    CsvField("rating", "rating", as_decimal, "bad_rating", optional=True),
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with 1-based line numbers. Large files are read and numbered in parallel."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    numbered_df = add_group_row_numbers(
        lines_df, "file_name", ["split", "place"], "line_no"
    )
    return numbered_df.select(
        "file_name", (col("line_no") + 1).alias("line_no"), "line_text"
    )


def parse_lines(lines_df: DataFrame, fields: Sequence[CsvField]) -> DataFrame:
    """Parse non-empty data lines into a ``status`` and typed fields, which are null unless the status is ``ok``.

    ``bad_header`` marks lines from a file without a valid header. ``bad_shape`` marks lines with
    malformed quoting or a field count that differs from the header's.
    """
    non_empty_df = lines_df.withColumn(
        "bare", strip_bom_and_cr(col("line_text"))
    ).filter(col("bare") != "")
    tokenized_df = non_empty_df.withColumn("cells", split_fields(col("bare")))
    layouts_df = stage(
        _parse_header_layouts(tokenized_df.filter(col("line_no") == 1), fields)
    )
    raw_cols = {
        field.name: unquote(get("cells", col("places")[i]))
        for i, field in enumerate(fields)
    }
    typed_cols = [
        when(col("status") == "ok", field.parse(col(field.name))).alias(field.name)
        for field in fields
    ]
    return (
        tokenized_df.filter(col("line_no") != 1)
        .join(layouts_df, "file_name", "left")
        .withColumns(raw_cols)
        .withColumn("status", _get_line_status(fields))
        .select(*LINE_KEY, "line_text", "status", *typed_cols)
    )


def load_lines(
    lines_df: DataFrame, fields: Sequence[CsvField], output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Append new lines to the ``<output_dir>/rows`` and ``<output_dir>/quarantine`` tables and return both.

    The load is idempotent, so it can be rerun or resumed, and files may grow between loads. Raises ``ValueError``
    if a previously loaded line has changed, for example because it was truncated in an earlier delivery.
    """
    spark = lines_df.sparkSession
    if lines_df.rdd.getNumPartitions() < get_parallelism(spark):
        lines_df = repartition_evenly(lines_df)
    tables = {
        name: StoredTable(spark, f"{output_dir}/{name}")
        for name in ("rows", "quarantine")
    }
    existing_dfs = {
        name: table.read() for name, table in tables.items() if table.exists()
    }
    with temporary_stages():
        parsed_df = stage(parse_lines(lines_df, fields))
        is_ok = col("status") == "ok"
        new_dfs = {
            "rows": parsed_df.filter(is_ok).drop("line_text", "status"),
            "quarantine": parsed_df.filter(~is_ok).select(
                *LINE_KEY, "line_text", "status"
            ),
        }
        new_dfs |= {
            name: stage(new_dfs[name].subtract(df)) for name, df in existing_dfs.items()
        }
        for new_df, existing_df in product(new_dfs.values(), existing_dfs.values()):
            if changed_row := new_df.join(existing_df, LINE_KEY, "left_semi").first():
                raise ValueError(
                    f"line {changed_row.line_no} of {changed_row.file_name} has changed since it was loaded"
                )
        run_concurrently(spark, lambda name: tables[name].add(new_dfs[name]), tables)
    return tables["rows"].read(), tables["quarantine"].read()


def _parse_header_layouts(
    headers_df: DataFrame, fields: Sequence[CsvField]
) -> DataFrame:
    """Return the column count (``width``) and field indices (``places``) of each file whose header has all fields."""
    header_names = transform("cells", unquote)
    field_indices = array(
        *[
            array_position(header_names, field.header).cast("int") - 1
            for field in fields
        ]
    )
    layouts_df = headers_df.select(
        "file_name", size("cells").alias("width"), field_indices.alias("places")
    )
    return layouts_df.filter(array_min("places") >= 0)


def _get_line_status(fields: Sequence[CsvField]) -> Column:
    status = when(col("width").isNull(), "bad_header")
    status = status.when(~array_size("cells").eqNullSafe(col("width")), "bad_shape")
    for field in fields:
        if field.error:
            raw_value = col(field.name)
            must_parse = as_text(raw_value).isNotNull() if field.optional else lit(True)
            status = status.when(
                must_parse & field.parse(raw_value).isNull(), field.error
            )
    return status.otherwise("ok")
