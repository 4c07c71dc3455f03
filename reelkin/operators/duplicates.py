"""Detect and group near-duplicate titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, when

from reelkin.operators.graph import connected_components
from reelkin.operators.matching import TitleMatcher
from reelkin.operators.ranking import add_running_totals
from reelkin.scratch import stage

# Event types in sort order. If a title has both spellings of a pair, its _SECOND event precedes its _FIRST event.
_EDGE, _SECOND, _FIRST = range(3)
_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1


def find_duplicate_groups(titles: DataFrame, cutoff: int) -> DataFrame:
    """Return ``(title_id, n_links, group_id, group_size)`` for each title that is linked to another.

    Two titles are linked if the one that sorts first, scored against the other, reaches ``cutoff``. A group
    is a connected component of the links, identified by its minimum ``title_id``.
    """
    links = stage(_links_per_spelling(titles, cutoff))
    members = connected_components(
        links.select(col("title_id").alias("a"), col("anchor").alias("b"))
    )
    members = members.withColumnsRenamed({"node": "title_id", "component": "group_id"})
    group_sizes = stage(members.groupBy("group_id").agg(count("*").alias("group_size")))
    link_counts = links.groupBy("title_id").agg(F.sum("n_links").alias("n_links"))
    return members.join(group_sizes, "group_id").join(link_counts, "title_id")


def _matching_spellings(
    titles: DataFrame, normalized_titles: DataFrame, cutoff: int
) -> DataFrame:
    """Return the matching ``(spelling, query)`` pairs that link at least two titles.

    ``spelling`` has ``n_first`` titles with minimum id ``least``; ``query`` has ``n_second`` titles with
    maximum id ``greatest``.
    """
    spelling_stats = stage(
        normalized_titles.groupBy("spelling").agg(
            count("*"), F.min("title_id"), F.max("title_id")
        )
    )
    first_stats = spelling_stats.toDF("spelling", "n_first", "least", "greatest").drop(
        "greatest"
    )
    second_stats = spelling_stats.toDF("query", "n_second", "least", "greatest").drop(
        "least"
    )
    pairs = (
        TitleMatcher(titles)
        .own_pairs(cutoff)
        .join(first_stats, "spelling")
        .join(second_stats, "query")
    )
    return stage(pairs.filter(col("least") < col("greatest")))


def _links_per_spelling(titles: DataFrame, cutoff: int) -> DataFrame:
    """Return ``n_links`` and one linked title as ``anchor`` for each title and spelling that it is linked to.

    Any number of titles can share a lowercased spelling, so links are counted rather than enumerated. A sweep
    over each pair's titles in id order keeps two running totals: the first spelling's titles seen so far, and
    the second spelling's titles remaining. Sentinel rows around each pair ensure both totals return to zero.
    """
    normalized_titles = titles.select("title_id", lower("title").alias("spelling"))
    pairs = _matching_spellings(titles, normalized_titles, cutoff)

    def build_events(
        df: DataFrame,
        event_type: int,
        first_delta: Column | int,
        second_delta: Column | int,
    ) -> DataFrame:
        event_columns = {
            "turn": lit(event_type),
            "rise": lit(first_delta),
            "fall": lit(second_delta),
        }
        return df.withColumns(event_columns).select(
            "least", "greatest", "title_id", *event_columns
        )

    events = (
        build_events(
            pairs.withColumn("title_id", lit(_BEFORE_ALL)), _EDGE, 0, col("n_second")
        )
        .union(
            build_events(
                pairs.join(normalized_titles.toDF("title_id", "query"), "query"),
                _SECOND,
                0,
                -1,
            )
        )
        .union(build_events(pairs.join(normalized_titles, "spelling"), _FIRST, 1, 0))
        .union(
            build_events(
                pairs.withColumn("title_id", lit(_AFTER_ALL)), _EDGE, -col("n_first"), 0
            )
        )
    )
    running_totals = add_running_totals(
        events, ["least", "greatest", "title_id", "turn"], lesser="rise", greater="fall"
    )
    is_first = col("turn") == _FIRST
    links = running_totals.filter(col("turn") != _EDGE).select(
        "title_id",
        when(is_first, col("greater")).otherwise(col("lesser")).alias("n_links"),
        when(is_first, col("greatest")).otherwise(col("least")).alias("anchor"),
    )
    return links.filter(col("n_links") > 0)
