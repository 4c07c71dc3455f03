"""Build the support-filtered rating matrix from rating rows.

A *cell* ``(user_id, title_id, rating)`` is one user's mean rating of one title. It is null when the
user has rows for the title but none with a finite rating; null cells do not count toward support.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from reelkin.functions.numbers import finite_or_null, round_score
from reelkin.operators.panels import repartition_by_user
from reelkin.operators.ranking import add_group_row_numbers
from reelkin.scratch import stage

CELL_KEY = ["user_id", "title_id"]


def aggregate_cells(ratings: DataFrame) -> DataFrame:
    """Average ratings per user and title, including duplicates. ``n_ratings`` counts the finite ratings."""
    rating = finite_or_null("rating")
    return ratings.groupBy(CELL_KEY).agg(
        avg(rating).alias("rating"), count(rating).alias("n_ratings")
    )


def observed(df: DataFrame) -> DataFrame:
    """Filter to the rows or cells with a finite rating."""
    return df.filter(finite_or_null("rating").isNotNull())


def split_cells(ratings: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Return training cells from ratings received before ``cutoff``, and test cells first rated at or after it."""
    training_rating = when(col("received_at") < lit(cutoff), col("rating"))
    cells = stage(
        observed(ratings)
        .groupBy(CELL_KEY)
        .agg(avg(training_rating).alias("early"), avg("rating").alias("rating"))
    )
    training = cells.filter(col("early").isNotNull()).select(
        *CELL_KEY, col("early").alias("rating")
    )
    return training, cells.filter(col("early").isNull()).drop("early")


def title_totals(cells: DataFrame) -> DataFrame:
    """Compute each title's rater count ``n_users``, mean rating ``title_mean`` and ``n_cells`` (including nulls)."""
    return cells.groupBy("title_id").agg(
        count("rating").alias("n_users"),
        avg("rating").alias("title_mean"),
        count("*").alias("n_cells"),
    )


def user_totals(cells: DataFrame) -> DataFrame:
    """Count each user's rated titles as ``n_titles``."""
    return cells.groupBy("user_id").agg(count("rating").alias("n_titles"))


def popular_titles(cells: DataFrame, title_min: int) -> DataFrame:
    """Return totals for the titles with at least ``title_min`` raters."""
    return title_totals(cells).filter(col("n_users") >= title_min)


def active_raters(cells: DataFrame, user_min: int) -> DataFrame:
    """Return totals for the users who rated at least ``user_min`` titles."""
    return user_totals(cells).filter(col("n_titles") >= user_min)


def filter_by_min_support(cells: DataFrame, user_min: int, title_min: int) -> DataFrame:
    """Keep the cells whose user and title both meet the minimum support.

    Support is counted once, before filtering, so the remaining users and titles may fall below the thresholds.
    """
    titles = popular_titles(cells, title_min)
    users = active_raters(cells, user_min)
    eligible_ids = stage(
        titles.select("title_id").unionByName(
            users.select("user_id"), allowMissingColumns=True
        )
    )
    for key in ("title_id", "user_id"):
        cells = cells.join(eligible_ids.select(key).dropna(), key, "left_semi")
    return cells.select(*CELL_KEY, "rating")


def zero_filled() -> Column:
    """Return ``rating`` with nulls replaced by 0."""
    return zeroifnull("rating")


def mean_imputed_rating() -> Column:
    """Return ``rating`` with nulls replaced by ``title_mean``."""
    return coalesce("rating", "title_mean")


def mean_centered_rating() -> Column:
    """Return ``rating`` minus ``title_mean``, or exactly 0 if the rating is null."""
    return zeroifnull(col("rating") - col("title_mean"))


@dataclass(frozen=True)
class RatingMatrix:
    """The title-by-user matrix in long format: its ``cells`` and their :func:`title_totals`."""

    cells: DataFrame
    titles: DataFrame

    @classmethod
    def of(
        cls, cells: DataFrame, user_min: int, title_min: int, reused: bool = True
    ) -> RatingMatrix:
        """Apply the support filter, materializing the filtered cells only if they are ``reused`` beyond one fit."""
        filtered_cells = filter_by_min_support(cells, user_min, title_min)
        if not reused:
            return _LazyRatingMatrix(
                filtered_cells, stage(title_totals(filtered_cells)), cells, user_min
            )
        filtered_cells = stage(filtered_cells)
        return cls(filtered_cells, stage(title_totals(filtered_cells)))

    def entries(self, centered: bool = False) -> DataFrame:
        """Return sparse entries ``(user_id, title_id, value)``. Null cells are 0, and missing pairs are implicitly 0.

        Imputing a title's mean and then subtracting it also gives 0, so centering preserves sparsity.
        """
        if centered:
            return self.cells.join(self.titles, "title_id").select(
                *CELL_KEY, mean_centered_rating().alias("value")
            )
        return self.cells.select(*CELL_KEY, zero_filled().alias("value"))

    def filled_at(self, pairs: DataFrame) -> DataFrame:
        """Look up dense matrix values for the given pairs, dropping those whose user or title is not in the matrix.

        Where ``observed`` is false, ``zero_filled`` is 0 and ``imputed`` is the title's mean;
        ``centered`` is ``imputed`` minus that mean.
        """
        users = stage(self.cells.select("user_id").distinct())
        valid_pairs = (
            pairs.select(CELL_KEY)
            .distinct()
            .join(users, "user_id", "left_semi")
            .join(self.titles, "title_id")
        )
        return valid_pairs.join(self.cells, CELL_KEY, "left").select(
            *CELL_KEY,
            col("rating").isNotNull().alias("observed"),
            zero_filled().alias("zero_filled"),
            mean_imputed_rating().alias("imputed"),
            round_score(mean_centered_rating()).alias("centered"),
        )

    def sparse_rows(self, chunk_length: int) -> DataFrame:
        """Return each title's observed cells, sorted by user and split into arrays of at most ``chunk_length``."""
        numbered_cells = add_group_row_numbers(
            observed(self.cells), "title_id", ["user_id"], "place"
        )
        chunk = (
            call_function("div", col("place"), lit(chunk_length))
            .cast("int")
            .alias("chunk")
        )
        row = sort_array(collect_list(struct("user_id", "rating"))).alias("row")
        # Repartition explicitly; otherwise the groupBy would reuse the partitioning by title alone.
        return (
            numbered_cells.select("*", chunk)
            .repartition("title_id", "chunk")
            .groupBy("title_id", "chunk")
            .agg(row)
            .select(
                "title_id",
                "chunk",
                size("row").alias("n_cells"),
                col("row.user_id").alias("user_ids"),
                col("row.rating").alias("cell_values"),
            )
        )


@dataclass(frozen=True)
class _LazyRatingMatrix(RatingMatrix):
    """A rating matrix that applies the support filter to ``all_cells`` on every read."""

    all_cells: DataFrame
    user_min: int

    def entries(self, centered: bool = False) -> DataFrame:
        """Filter and center by title in one join, and count user support in the shuffle that a panel already needs."""
        titles = self.titles.select(
            "title_id", "title_mean", lit(True).alias("popular")
        )
        partitioned = repartition_by_user(
            self.all_cells.select(*CELL_KEY, "rating").join(titles, "title_id", "left"),
            self.titles,
        )
        is_active = count("rating").over(Window.partitionBy("user_id")) >= self.user_min
        filtered_cells = partitioned.withColumn("active", is_active).filter(
            "popular AND active AND user_id IS NOT NULL"
        )
        return filtered_cells.select(
            *CELL_KEY,
            (mean_centered_rating() if centered else zero_filled()).alias("value"),
        )
