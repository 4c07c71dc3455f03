"""Fuzzy similarity joins between query texts and titles.

Both sides are lower-cased and deduplicated first, so even a text shared by a third of all requests
is scored only once. Scores are defined by :func:`reelkin.kernels.text.match_score`.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from reelkin.kernels.text import length_ratio_limit, find_matching_pairs
from reelkin.operators.ranking import first_per_group, add_running_totals
from reelkin.operators.tiles import (
    TileComparator,
    broadcast_if_small,
    compare_in_tiles,
    compare_with_broadcast,
    repartition_evenly,
)
from reelkin.scratch import stage, staged
from reelkin.settings import MATCH_CUTOFF, Limits

_PAIR_SCHEMA = (
    "query string, spelling string, title_id bigint, n_tied bigint, match_score int"
)
# String lengths within one band differ by less than this factor.
_BAND_RATIO = 1.1
# Below this length, only an exact match can score 100.
_EXACT_MATCH_MAX_LENGTH = 99
_FRAGMENT_LENGTH = 12
_QUERIES_PER_BLOCK = 16
# Tile size multipliers (queries, titles) for tiles that return only each query's best matches.
_BEST_MATCH_TILE_SHAPE = (4, 16)


def query_text() -> Column:
    """Return the request text normalized for matching: lower-cased, with nulls replaced by an empty string."""
    return coalesce(lower("query_text"), lit("")).alias("query")


class TitleMatcher:
    """Reusable fuzzy matcher between ``titles(title_id, title)`` and DataFrames with a ``query`` column."""

    def __init__(self, titles: DataFrame) -> None:
        spelling = lower("title").alias("spelling")
        self._titles = titles.filter(col("title") != "").select("title_id", spelling)
        spellings = self._titles.groupBy("spelling").agg(
            F.max("title_id").alias("title_id"),
            F.min("title_id").alias("least"),
            count("*").alias("n_tied"),
        )
        self._copy = broadcast_if_small(
            spellings, octet_length("spelling") + 28, "spelling"
        )
        self._spellings = stage(spellings) if self._copy is None else spellings
        self._tile_rows = Limits.of(titles.sparkSession).tile_rows

    def candidates(self, queries: DataFrame, cutoff: int = MATCH_CUTOFF) -> DataFrame:
        """Return ``(query, title_id, match_score)`` for every pair that scores at least ``cutoff``."""
        pairs = self._scan(_distinct_queries(queries, cutoff), _score_tile).select(
            "query", "spelling", "match_score"
        )
        return pairs.join(self._titles, "spelling").drop("spelling")

    def score_counts(self, queries: DataFrame, cutoff: int = MATCH_CUTOFF) -> DataFrame:
        """Return partial counts of :meth:`candidates` as ``(query, match_score, n_titles)``, aggregated per tile."""

        def count_by_score(probes: pa.Table, targets: pa.Table) -> pa.Table:
            counts = (
                _score_tile(probes, targets)
                .group_by(["query", "match_score"])
                .aggregate([("n_tied", "sum")])
            )
            return counts.rename_columns({"n_tied_sum": "n_titles"})

        return self._scan(
            _distinct_queries(queries, cutoff),
            count_by_score,
            "query string, match_score int, n_titles bigint",
        )

    def matched(self, queries: DataFrame, cutoff: int = MATCH_CUTOFF) -> DataFrame:
        """Return each ``query`` that has a candidate, possibly with duplicates. Searches stop at the first match."""
        query_texts = _distinct_queries(queries, cutoff)
        find_first_match = partial(_score_tile, any_one=True)
        if self._copy is not None:
            return self._scan(query_texts, find_first_match).select("query")
        prematched = self.likely_best(queries, cutoff).select("query")
        return prematched.union(
            self._scan(
                query_texts.join(prematched, "query", "left_anti"), find_first_match
            ).select("query")
        )

    def own_pairs(self, cutoff: int) -> DataFrame:
        """Self-join the titles, returning matching ``(spelling, query)`` pairs.

        A pair is kept only if the minimum title ID of ``spelling`` is below the maximum title ID of ``query``.
        """

        def compare(probes: pa.Table, targets: pa.Table) -> pa.Table:
            max_ids = probes["title_id"].to_numpy()
            min_ids = targets["least"].to_numpy()
            return _score_tile(
                probes,
                targets,
                allowed=lambda rows, columns: min_ids[columns] < max_ids[rows, None],
            )

        query_texts = self._spellings.select(
            col("spelling").alias("query"), "title_id", _min_score_column(cutoff)
        )
        return self._scan(query_texts, compare).select("spelling", "query")

    def best(self, queries: DataFrame, cutoff: int = MATCH_CUTOFF) -> DataFrame:
        """Return the best match as ``(query, title_id, match_score, n_tied)`` for each query with a candidate.

        Ties among the ``n_tied`` top-scoring titles are broken by the highest title ID. When the titles are too large
        to broadcast, the exact score found by :meth:`likely_best` becomes a per-query cutoff. This lower bound prunes
        most length bands and nearly all pairs in each tile without dropping the best match.
        """
        query_texts = _distinct_queries(queries, cutoff)
        find_best = partial(_score_tile, best_only=True)
        if self._copy is not None:
            return _select_best_matches(self._scan(query_texts, find_best))
        short_titles = self._spellings.filter(
            F.length("spelling") < _EXACT_MATCH_MAX_LENGTH
        ).drop("least")
        joined = stage(
            query_texts.join(short_titles, col("query") == col("spelling"), "left")
        )
        exact_matches = (
            joined.dropna().drop("floor").withColumn("match_score", lit(100))
        )
        unmatched = joined.filter(col("spelling").isNull()).select("query", "floor")
        bounded = unmatched.join(
            self.likely_best(unmatched, cutoff, window=1), "query", "left"
        )
        bounded = bounded.select(
            "query", greatest("floor", "match_score").alias("floor")
        )
        return _select_best_matches(
            exact_matches.unionByName(
                self._scan(bounded, find_best, scale=_BEST_MATCH_TILE_SHAPE)
            )
        )

    @staged
    def likely_best(
        self, queries: DataFrame, cutoff: int = MATCH_CUTOFF, window: int = 6
    ) -> DataFrame:
        """Approximate :meth:`best` with sorted-neighbourhood blocking, at a cost linear in both tables.

        Fragments (substrings) of the queries and titles are sorted together. A query is scored against the
        titles of the ``window`` title fragments on either side of each of its own fragments, as those share
        the longest prefixes with it. Scores are exact, but a better title can be missed.
        Each query's result is independent of the other queries, so they are matched in batches, each of which
        shuffles about as many pairs as there are fragments.
        """
        query_texts = stage(
            _distinct_queries(queries, cutoff).withColumn(
                "owner", monotonically_increasing_id()
            )
        )
        spellings = self._spellings.withColumn("owner", col("title_id"))
        fragments = _extract_fragments(query_texts, "query", step=1).withColumn(
            "is_title", lit(0)
        )
        fragments = fragments.union(
            _extract_fragments(spellings, "spelling", step=3).withColumn(
                "is_title", lit(1)
            )
        )
        positions = stage(
            add_running_totals(
                fragments, ["fragment", "is_title", "owner"], slot="is_title"
            ).drop("fragment")
        )

        block = pmod(
            xxhash64("query"), lit(query_texts.count() // _QUERIES_PER_BLOCK + 1)
        )
        probes = query_texts.withColumn("block", block)
        window_slots = explode(
            sequence(col("slot") - window + 1, col("slot") + window)
        ).alias("slot")
        n_query_fragments, n_fragments = positions.agg(
            count_if(col("is_title") == 0), count("*")
        ).first()
        n_batches = (
            math.ceil(
                2
                * window
                * n_query_fragments
                / max(n_fragments, Limits.of(query_texts.sparkSession).task_entries)
            )
            or 1
        )

        @staged
        def match_batch(batch_id: int) -> DataFrame:
            batch = probes.filter(col("block") % n_batches == batch_id)
            query_positions = positions.filter(col("is_title") == 0).join(
                batch, "owner"
            )
            candidate_slots = query_positions.select(
                "block", col("owner").alias("asker"), window_slots
            )
            grouped_candidates = (
                positions.filter(col("is_title") == 1)
                .join(candidate_slots, "slot")
                .groupBy("block", "owner")
            )
            targets = stage(
                grouped_candidates.agg(collect_set("asker").alias("askers")).join(
                    spellings, "owner"
                )
            )
            return _select_best_matches(
                compare_in_tiles(
                    batch,
                    targets,
                    _best_candidate_per_query,
                    _PAIR_SCHEMA,
                    self._tile_rows,
                )
            )

        return reduce(DataFrame.union, map(match_batch, range(n_batches)))

    def _scan(
        self,
        queries: DataFrame,
        compare: TileComparator,
        schema: str = _PAIR_SCHEMA,
        scale: tuple[int, int] = (1, 1),
    ) -> DataFrame:
        """Compare queries with the broadcast spellings, or in tiles of the length bands that can reach ``floor``."""
        if self._copy is not None:
            return compare_with_broadcast(queries, self._copy, compare, schema)
        length = F.length("query")
        max_ratio = length_ratio_limit(col("floor"))
        bands = sequence(
            _length_band(ceil(length / max_ratio)),
            _length_band(floor(length * max_ratio)),
        )
        targets = self._spellings.withColumn(
            "block", _length_band(F.length("spelling"))
        )
        probes = stage(queries).withColumn("block", explode(bands))
        return compare_in_tiles(
            probes,
            targets,
            compare,
            schema,
            *(factor * self._tile_rows for factor in scale),
        )


def _select_best_matches(pairs: DataFrame) -> DataFrame:
    max_title_id = F.max("title_id").alias("title_id")
    n_tied = F.sum("n_tied").alias("n_tied")
    per_score = (
        pairs.repartition("query")
        .groupBy("query", "match_score")
        .agg(max_title_id, n_tied)
    )
    return first_per_group(per_score, ["query"], [desc("match_score")])


def _min_score_column(cutoff: int) -> Column:
    if not 1 <= cutoff <= 100:
        raise ValueError(f"the cut-off must be from 1 to 100, got {cutoff}")
    return lit(cutoff).alias("floor")


def _distinct_queries(queries: DataFrame, cutoff: int) -> DataFrame:
    """Deduplicate the non-empty ``query`` values and add the minimum match score as ``floor``."""
    return (
        queries.select("query")
        .filter(col("query") != "")
        .distinct()
        .select("query", _min_score_column(cutoff))
    )


def _extract_fragments(df: DataFrame, text_col: str, step: int) -> DataFrame:
    """Return the distinct substrings that start at every ``step``-th position of each text."""
    starts = sequence(lit(1), F.length(text_col), lit(step))
    substrings = transform(
        starts, lambda start: col(text_col).substr(start, lit(_FRAGMENT_LENGTH))
    )
    return repartition_evenly(df).select(
        explode(array_distinct(substrings)).alias("fragment"), "owner"
    )


def _length_band(length: Column) -> Column:
    return floor(log(length) / math.log(_BAND_RATIO))


def _score_tile(probes: pa.Table, targets: pa.Table, **options: object) -> pa.Table:
    """Return the matching pairs in a tile, forwarding ``options`` to :func:`find_matching_pairs`."""
    texts = probes["query"].to_pylist(), targets["spelling"].to_pylist()
    matches = list(find_matching_pairs(*texts, probes["floor"].to_numpy(), **options))
    rows, columns, scores = np.array(matches, dtype=np.int32).reshape(-1, 3).T
    title_data = {
        name: targets[name].take(columns) for name in ("spelling", "title_id", "n_tied")
    }
    return pa.table(
        {"query": probes["query"].take(rows), **title_data, "match_score": scores}
    )


def _best_candidate_per_query(probes: pa.Table, targets: pa.Table) -> pa.Table:
    """Return each query's best match among the titles whose ``askers`` column contains its ID."""
    query_ids = targets["askers"].combine_chunks()
    candidate_mask = np.zeros((len(probes) + 1, len(targets)), bool)
    candidate_mask[
        pc.index_in(query_ids.flatten(), probes["owner"]).fill_null(-1),
        pc.list_parent_indices(query_ids),
    ] = True
    return _score_tile(
        probes,
        targets,
        best_only=True,
        allowed=lambda rows, columns: candidate_mask[np.ix_(rows, columns)],
    )
