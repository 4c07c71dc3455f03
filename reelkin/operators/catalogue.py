"""Title ids and genres.

A movie is identified by its exact title, so movie ids with the same title are merged. Titles are
encoded as order-preserving surrogate keys, which keeps strings out of the large shuffles and makes
breaking ties by id equivalent to breaking them by title.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    sort_array,
    split,
)

from reelkin.operators.ranking import add_row_numbers
from reelkin.scratch import stage

# Placeholder values that indicate a missing genre.
UNKNOWN_GENRES = ("", "(none)")


def index_titles(titles: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``item_idx`` to rows with distinct titles, in code point order."""
    return add_row_numbers(titles, ["title"], "item_idx")


def decode_titles(rows: DataFrame, titles: DataFrame, **id_columns: str) -> DataFrame:
    """Look up the title for each given id column, e.g. ``seed_title="seed_id"``. Null ids yield null titles."""
    for title_column, id_column in id_columns.items():
        lookup = titles.select(
            col("title_id").alias(id_column), col("title").alias(title_column)
        )
        rows = rows.join(lookup, id_column, "left")
    return rows


def decode_ranked_lists(
    ranked_lists: DataFrame, titles: DataFrame, *extra_columns: str
) -> DataFrame:
    """Decode ``seed_id`` and ``title_id``, returning ``(seed_title, rank, title, score)`` and any extra columns."""
    decoded = decode_titles(
        ranked_lists, titles, seed_title="seed_id", title="title_id"
    )
    return decoded.select("seed_title", "rank", "title", "score", *extra_columns)


@dataclass(frozen=True)
class Catalogue:
    """Lookup tables ``titles(title, title_id)`` and ``movies(movie_id, title_id, genres)``, without untitled movies."""

    titles: DataFrame
    movies: DataFrame

    @classmethod
    def of(cls, movies: DataFrame) -> Catalogue:
        """Assign a ``title_id`` to each distinct non-null title in a table with ``movie_id`` and ``title``."""
        sorted_movies = (
            movies.dropna(subset="title")
            .repartitionByRange("title")
            .sortWithinPartitions("title")
        )
        with_row_ids = sorted_movies.withColumn("_place", monotonically_increasing_id())
        with_title_ids = stage(
            with_row_ids.withColumn(
                "title_id", F.min("_place").over(Window.partitionBy("title"))
            )
        )
        titles = with_title_ids.filter(col("_place") == col("title_id")).select(
            "title", "title_id"
        )
        return cls(titles, with_title_ids.drop("title", "_place"))

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add ``title_id`` by joining on ``movie_id``, dropping rows for unknown or untitled movies."""
        return rows.join(self.movies.select("movie_id", "title_id"), "movie_id")

    def decode(self, rows: DataFrame, **id_columns: str) -> DataFrame:
        """Look up titles for the given id columns; by default, add ``title`` for ``title_id``."""
        return decode_titles(rows, self.titles, **(id_columns or {"title": "title_id"}))

    def index(self, subset: DataFrame) -> DataFrame:
        """Add ``title`` and a contiguous ``item_idx`` to a subset of the titles."""
        return index_titles(self.decode(subset))

    def genres(self) -> DataFrame:
        """Return the distinct ``(title_id, genre)`` pairs across each title's movie ids."""
        exploded = self.movies.select(
            "title_id", explode(split("genres", r"\|")).alias("genre")
        )
        return exploded.filter(~col("genre").isin(*UNKNOWN_GENRES)).distinct()

    def genre_sets(self) -> DataFrame:
        """Return ``(title_id, genres)`` with a sorted genre array for each title that has at least one genre."""
        return (
            self.genres()
            .groupBy("title_id")
            .agg(sort_array(collect_list("genre")).alias("genres"))
        )
