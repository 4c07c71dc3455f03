"""Strict CSV readers for catalogue and rating files: any invalid row fails the job.

See :mod:`reelkin.sources.csv_lines` to quarantine malformed lines instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    raise_error,
    regexp_count,
    struct,
    when,
)

from reelkin.functions.csv_fields import as_text

_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 1_000_000,
}


def read_movies(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read ``(movie_id, title)`` from the ``movieId`` and ``title`` columns of a CSV file or directory.

    Files are split across tasks unless a quoted field spans lines. If ``multi_line`` is None, it is
    inferred by a parallel scan for lines with unbalanced quotes.
    """
    if multi_line is None:
        multi_line = (
            not spark.read.text(path)
            .filter(regexp_count("value", lit('"')) % 2 == 1)
            .isEmpty()
        )
    raw_df = _read_columns(spark, path, ["movieId", "title"], multi_line)
    return _select_validated(
        raw_df, movie_id=_parse_required_id("movieId"), title=as_text(col("title"))
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(user_id, movie_id, rating)`` from the CSV columns ``userId``, ``movieId`` and ``rating``."""
    raw_df = _read_columns(
        spark, path, ["userId", "movieId", "rating"], multi_line=False
    )
    raw_rating = as_text(col("rating"))
    rating = when(
        raw_rating.isNotNull(),
        coalesce(
            raw_rating.try_cast("double"), _raise_invalid_value("rating", "a number")
        ),
    )
    return _select_validated(
        raw_df,
        user_id=_parse_required_id("userId"),
        movie_id=_parse_required_id("movieId"),
        rating=rating,
    )


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write CSV files with headers to a new directory, escaping quotes by doubling and preserving whitespace.

    Gzip files are not splittable, so ``compressed`` output caps the number of records per file.
    """
    writer = df.write.options(**_GZIP_OPTIONS) if compressed else df.write
    writer.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _read_columns(
    spark: SparkSession, path: str, col_names: list[str], multi_line: bool
) -> DataFrame:
    """Read the given columns as strings. Fails if their positions in a file differ from those in the first file."""
    raw_df = spark.read.csv(
        path, header=True, escape='"', multiLine=multi_line, enforceSchema=False
    )
    if missing_cols := [name for name in col_names if name not in raw_df.columns]:
        raise ValueError(
            f"{path} lacks the column {', '.join(missing_cols)}; its header is {raw_df.columns}"
        )
    return raw_df.select(col_names)


def _select_validated(df: DataFrame, **columns: Column) -> DataFrame:
    """Select through a generator so every field of every row is validated, even if pruned or filtered downstream."""
    return df.select(
        inline(array(struct(*[column.alias(name) for name, column in columns.items()])))
    )


def _parse_required_id(col_name: str) -> Column:
    return coalesce(
        col(col_name).try_cast("bigint"), _raise_invalid_value(col_name, "an integer")
    )


def _raise_invalid_value(col_name: str, expected: str) -> Column:
    return raise_error(
        concat(
            lit(f"{col_name} must be {expected}, got: "),
            coalesce(col_name, lit("nothing")),
        )
    )
