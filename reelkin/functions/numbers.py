"""Column expressions for ratings and scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from reelkin.kernels.arrays import DECIMALS
from reelkin.settings import MAX_RATING, MIN_RATING


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(F.abs(col_name) < float("inf"), col(col_name))


def round_score(score: Column) -> Column:
    """Round the score to ranking precision so that floating-point summation order cannot break ties."""
    return F.round(score, DECIMALS)


def clip_rating(rating: Column) -> Column:
    """Clip the rating to ``[MIN_RATING, MAX_RATING]``."""
    return least(greatest(rating, lit(MIN_RATING)), lit(MAX_RATING))


def highest_threshold_met(col_name: str, thresholds: Sequence[int]) -> Column:
    """Return the highest threshold less than or equal to the column value, or null if there is none."""
    return coalesce(
        *[
            when(col(col_name) >= threshold, threshold)
            for threshold in sorted(thresholds, reverse=True)
        ]
    )


def thresholds_met(col_name: str, thresholds: Sequence[int]) -> Column:
    """Return an array of the thresholds less than or equal to the column value."""
    return F.filter(lit(list(thresholds)), lambda threshold: threshold <= col(col_name))
