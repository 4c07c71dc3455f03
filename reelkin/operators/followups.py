"""Count the movies that users rated within 24 hours after a request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    inline,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from reelkin.functions.times import DAY_MICROS, period_number, time_of_day
from reelkin.scratch import stage
from reelkin.settings import LIKE_THRESHOLD

USER_DAY_KEY = ["user_id", "day"]


def explode_request_days() -> Column:
    """Explode a rating into one row per UTC ``day`` its request could fall on: the previous day and the same day."""
    day = period_number("rated_at")
    return explode(array(day - 1, day)).alias("day")


def count_followups(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``n_films``, ``n_liked`` and ``first_rated_at`` for the user's ratings in the next 24 hours.

    A range join of requests to ratings would be quadratic for heavy users, so this uses a sweep line. A movie
    counts for a day's requests made up to its last rating that day, and for those made after the time of day
    of its first rating on the next day. These interval boundaries become +1 and -1 events, which a running
    sum accumulates per user and day.
    """
    keyed_requests = requests.withColumns(
        {"day": period_number("requested_at"), "at": time_of_day("requested_at")}
    )
    keyed_ratings = ratings.select("*", explode_request_days()).join(
        stage(keyed_requests.select(USER_DAY_KEY).distinct()), USER_DAY_KEY
    )
    keyed_ratings = stage(
        keyed_ratings.withColumn(
            "at", unix_micros("rated_at") - col("day") * DAY_MICROS
        )
    )
    offset = col("at")

    def build_events(
        condition: Column, film_delta: int, like_delta: int
    ) -> list[Column]:
        last_same_day = F.max(when(condition & (offset < DAY_MICROS), offset))
        first_next_day = F.min(
            when(condition & (offset >= DAY_MICROS), offset - DAY_MICROS)
        )
        rated_next_day = first_next_day.isNotNull()
        boundaries = [
            (last_same_day, 1),
            (when(rated_next_day, DAY_MICROS), 1),
            (when(rated_next_day, greatest(last_same_day, first_next_day)), -1),
        ]
        return [
            struct(
                boundary.alias("at"),
                lit(sign * film_delta).alias("films"),
                lit(sign * like_delta).alias("likes"),
            )
            for boundary, sign in boundaries
        ]

    film_events = array(
        *build_events(lit(True), 1, 0),
        *build_events(col("rating") >= LIKE_THRESHOLD, 0, 1),
    )
    timeline = (
        keyed_ratings.groupBy(*USER_DAY_KEY, "movie_id")
        .agg(film_events.alias("steps"))
        .select(*USER_DAY_KEY, inline("steps"))
        .dropna()
        .unionByName(
            keyed_ratings.select(*USER_DAY_KEY, "at", "rated_at"),
            allowMissingColumns=True,
        )
        .unionByName(
            keyed_requests.select(*USER_DAY_KEY, "at"), allowMissingColumns=True
        )
        .groupBy(*USER_DAY_KEY, "at")
        .agg(
            F.sum("films").alias("films"),
            F.sum("likes").alias("likes"),
            F.min("rated_at").alias("rated_at"),
        )
    )
    lookahead_window = Window.partitionBy(USER_DAY_KEY).orderBy(desc("at"))
    totals = timeline.select(
        *USER_DAY_KEY,
        "at",
        zeroifnull(F.sum("films").over(lookahead_window)).alias("n_films"),
        zeroifnull(F.sum("likes").over(lookahead_window)).alias("n_liked"),
        F.min("rated_at").over(lookahead_window).alias("next_at"),
    )
    first_rated_at = when(col("n_films") > 0, col("next_at")).alias("first_rated_at")
    return keyed_requests.join(totals, [*USER_DAY_KEY, "at"]).select(
        *requests.columns, "n_films", "n_liked", first_rated_at
    )
