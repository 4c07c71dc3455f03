"""Baseline rating model with per-user and per-title biases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, sqrt, zeroifnull

from reelkin.operators.iteration import solve_shifted
from reelkin.operators.panels import open_panel
from reelkin.scratch import stage
from reelkin.settings import MAX_RATING, MIN_RATING


def mean_rating(ratings_df: DataFrame) -> float:
    """Return the mean rating, or the midpoint of the rating scale if there are no ratings."""
    mean = ratings_df.agg(avg("rating")).first()[0]
    return (MIN_RATING + MAX_RATING) / 2 if mean is None else mean


def regularized_means(
    ratings_df: DataFrame, key: str, residual: Column, penalty: float, output_col: str
) -> DataFrame:
    """Compute the row count ``n_cells`` and mean residual per key, smoothed with ``penalty`` extra zero residuals."""
    row_count = count("*")
    return stage(
        ratings_df.groupBy(key).agg(
            row_count.alias("n_cells"),
            (F.sum(residual) / (row_count + penalty)).alias(output_col),
        )
    )


@dataclass(frozen=True)
class BiasModel:
    """A global ``mean`` with ``users(user_id, n_cells, user_bias)`` and ``titles(title_id, n_cells, title_bias)``."""

    mean: float
    users: DataFrame
    titles: DataFrame

    @classmethod
    def quick(cls, ratings_df: DataFrame, penalty: float) -> BiasModel:
        """Closely approximate :meth:`exact` in two passes: fit title biases, then user biases on the residuals."""
        mean = mean_rating(ratings_df)
        titles_df = regularized_means(
            ratings_df, "title_id", col("rating") - mean, penalty, "title_bias"
        )
        return cls._given_titles(ratings_df, mean, titles_df, penalty)

    @classmethod
    def exact(cls, ratings_df: DataFrame, penalty: float) -> BiasModel:
        """Fit the biases that minimise the squared error with L2 regularization of strength ``penalty``.

        User biases are determined by the title biases, so they are eliminated. After scaling by the square roots
        of the regularized rating counts, the remaining equations have the form ``(I - M Mᵀ) x = b``.
        """
        mean = mean_rating(ratings_df)
        weight = 1 / sqrt(col("n_cells") + penalty)
        users_df = regularized_means(
            ratings_df, "user_id", col("rating") - mean, penalty, "user_bias"
        )
        weighted_df = ratings_df.join(
            users_df.select("user_id", "user_bias", weight.alias("user_weight")),
            "user_id",
        )
        residual_sum = F.sum(col("rating") - mean - col("user_bias")).alias(
            "unexplained"
        )
        totals_df = stage(
            weighted_df.groupBy("title_id").agg(
                count("*").alias("n_cells"), residual_sum
            )
        )

        entries_df = weighted_df.join(totals_df, "title_id").withColumn(
            "value", col("user_weight") * weight
        )
        rhs_df = totals_df.withColumn("residual", array(col("unexplained") * weight))
        with open_panel(entries_df, rhs_df, "residual", 1) as panel:
            solution_df = solve_shifted(panel).to_frame("solution")
        titles_df = solution_df.select(
            "title_id", "n_cells", (col("solution")[0] * weight).alias("title_bias")
        )
        return cls._given_titles(ratings_df, mean, titles_df, penalty)

    @classmethod
    def _given_titles(
        cls, ratings_df: DataFrame, mean: float, titles_df: DataFrame, penalty: float
    ) -> BiasModel:
        residual = col("rating") - mean - col("title_bias")
        users_df = regularized_means(
            ratings_df.join(titles_df, "title_id"),
            "user_id",
            residual,
            penalty,
            "user_bias",
        )
        return cls(mean, users_df, titles_df)

    def with_baseline(self, pairs_df: DataFrame) -> DataFrame:
        """Add a ``baseline`` prediction to each user-title pair. Unknown users and titles have a bias of 0."""
        joined_df = pairs_df.join(self.users, "user_id", "left").join(
            self.titles, "title_id", "left"
        )
        baseline = self.mean + zeroifnull("user_bias") + zeroifnull("title_bias")
        return joined_df.select(*pairs_df.columns, baseline.alias("baseline"))
