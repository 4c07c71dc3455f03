"""Exact nearest-neighbour joins between tables of vectors.

Small item tables are broadcast and scanned. Large ones are partitioned into spatial regions: a query
first searches its most promising region, which gives an upper bound on the cost of its k-th neighbour, and then
only the regions whose bounding boxes lie within that bound. Those are searched in rounds that tighten the bound.
Exact search uses large regions so that each query is shuffled only a few times. Each task splits its region
into leaves and prunes those in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    when,
    xxhash64,
)

from reelkin.kernels.metrics import Metric, MetricLike, resolve_metric
from reelkin.kernels.nearest import (
    Hits,
    find_nearest_in_ranges,
    find_nearest_rows,
    find_nearest_excluding,
    prepare_tile_vectors,
)
from reelkin.kernels.regions import LeafIndex
from reelkin.operators.ranking import (
    MAX_MAP_SIDE_RANK,
    top_n_per_group_unbounded,
    top_n_per_group,
)
from reelkin.operators.regions import RegionIndex
from reelkin.operators.tiles import (
    TileComparator,
    broadcast_if_small,
    get_schema_string,
    compare_in_tiles,
    compare_with_broadcast,
)
from reelkin.scratch import lasting_stages, release, stage
from reelkin.settings import Limits

_HIT_SCHEMA = "item bigint, cost double"


class VectorIndex:
    """Reusable nearest-neighbour index over items with a numeric ``key`` and finite, equal-length ``features``.

    A query table also has ``features``; its other columns identify the query and are returned with
    each hit's ``key``, ``score`` and ``rank``. Scores are compared at 9 decimal places, undefined scores are
    null and sort last, and ties are broken by the smallest key. Both sides may include ``labels`` for metrics
    that use them.

    With ``reach`` below 1 the search is approximate: it skips regions that could improve on a
    query's k-th neighbour by less than that factor, measured from a perfect match.
    """

    def __init__(
        self, items: DataFrame, key: str = "title_id", reach: float = 1.0
    ) -> None:
        if not 0 < reach <= 1:
            raise ValueError(f"reach must be above 0 and at most 1, got {reach}")
        self._key, self._reach = key, reach
        self._point = [name for name in ("features", "labels") if name in items.columns]
        self._items = _cast_features_to_double(
            items.select(col(key).cast("bigint").alias("item"), *self._point)
        )
        self._regions: dict[Callable, RegionIndex] = {}
        row_bytes = 16 + 8 * size("features")
        if "labels" in self._point:
            row_bytes += 4 * size("labels") + octet_length(array_join("labels", ""))
        is_exact = reach == 1 or self._items.isEmpty()
        self._copy = (
            broadcast_if_small(self._items, row_bytes, "item") if is_exact else None
        )

    def nearest(
        self,
        queries: DataFrame,
        metric: MetricLike,
        top_n: int | Column,
        skip: str | None = None,
    ) -> DataFrame:
        """Return each query's ``top_n`` nearest items, excluding the item whose key is in the ``skip`` column."""
        metric = resolve_metric(metric)
        depth = lit(top_n).cast("bigint") + int(skip is not None)
        hits = self._candidates(queries.withColumn("depth", depth), metric)
        if skip:
            hits = hits.filter(col("item") != col(skip))
        return rank_hits(hits, metric, top_n).withColumnRenamed("item", self._key)

    def nearest_others(
        self, metric: MetricLike, top_n: int, seed: str = "seed_id"
    ) -> DataFrame:
        """Return each item's nearest neighbours, excluding itself, with its own key in the ``seed`` column."""
        return self.nearest(
            self._items.withColumnRenamed("item", seed), metric, top_n, skip=seed
        )

    def nearest_unseen(
        self,
        queries: DataFrame,
        metric: MetricLike,
        top_n: int | Column,
        seen: DataFrame,
    ) -> DataFrame:
        """Return each query's nearest items that are not in ``seen``, a table of query ID columns and item keys.

        Seen items are masked during the search, so a tile returns at most ``top_n`` rows per query. A query's
        exclusion list is restricted to the broadcast items or the current region, which bounds its size.
        """
        metric = resolve_metric(metric)
        queries = queries.withColumn("depth", lit(top_n).cast("bigint"))
        hits = self._candidates(
            queries, metric, seen.withColumnRenamed(self._key, "item")
        )
        return rank_hits(hits, metric, top_n).withColumnRenamed("item", self._key)

    def _candidates(
        self, queries: DataFrame, metric: Metric, seen: DataFrame | None = None
    ) -> DataFrame:
        """Return the query columns, ``item`` and ``cost`` for at least each query's ``depth`` nearest unseen items."""
        search_cols = [*self._point, "depth"]
        names = [name for name in queries.columns if name not in search_cols]
        queries = _cast_features_to_double(queries).filter(col("depth") > 0)
        seen_keys = [] if seen is None else seen.drop("item").columns
        if self._copy is not None:
            if seen is not None:
                seen_lists = (
                    seen.join(self._items, "item", "left_semi")
                    .groupBy(seen_keys)
                    .agg(_collect_seen_items())
                )
                queries = queries.join(seen_lists, seen_keys, "left")
            schema = f"{get_schema_string(queries, names)}, {_HIT_SCHEMA}"
            hits = compare_with_broadcast(
                queries, self._copy, _make_tile_search(metric, names), schema
            )
        else:
            # Deduplicate identical queries into one probe. Stage them first so the float join keys stay bit-identical.
            queries, search_cols = stage(queries), [*search_cols, *seen_keys]
            probes = stage(
                queries.select(search_cols)
                .distinct()
                .withColumn("probe", monotonically_increasing_id())
            )
            seen = (
                None
                if seen is None
                else seen.join(probes, seen_keys).select("probe", "item")
            )
            hits = queries.join(probes, search_cols).join(
                self._search_regions(probes.drop(*seen_keys), metric, seen), "probe"
            )
        return hits.select(*names, "item", "cost")

    def _search_regions(
        self, probes: DataFrame, metric: Metric, seen: DataFrame | None
    ) -> DataFrame:
        cache_key = metric.locate or metric.prepare
        if cache_key not in self._regions:
            with lasting_stages():
                self._regions[cache_key] = RegionIndex.of(
                    self._items, metric, coarse=self._reach == 1
                )
        regions = self._regions[cache_key]
        tile_rows = Limits.of(probes.sparkSession).tile_rows
        items, max_depth = regions.items, probes.agg(F.max("depth")).first()[0] or 0
        if seen is not None:
            seen = stage(
                seen.join(items, "item")
                .groupBy("probe", "block")
                .agg(_collect_seen_items())
            )
        elif regions.largest > regions.task_rows and max_depth <= MAX_MAP_SIDE_RANK:
            # Duplicate vectors cannot be split across regions, but no query needs more than max_depth of them.
            items = stage(
                top_n_per_group(items, self._point, ["item"], max_depth).drop("rank")
            )

        compare = _make_tile_search(metric, ["probe", "depth"], tile_rows)
        schema = f"probe bigint, depth bigint, {_HIT_SCHEMA}"
        probe_rows = max(tile_rows, regions.task_rows // 8)

        def search(assignments: DataFrame) -> DataFrame:
            assignments = (
                assignments
                if seen is None
                else assignments.join(seen, ["probe", "block"], "left")
            )
            return stage(
                compare_in_tiles(
                    assignments, items, compare, schema, probe_rows, regions.task_rows
                )
            )

        initial_assignments = regions.first_visits(probes, metric)
        hits = search(initial_assignments)
        for search_round in regions.waves():
            bounded = initial_assignments.join(
                _compute_search_radii(hits, tile_rows), "probe", "left"
            ).fillna({"radius": math.inf})
            assignments = regions.further_visits(
                bounded, metric, self._reach, search_round
            )
            if assignments.isEmpty():
                break
            hits = hits.union(search(assignments))
            release(assignments)
        release(initial_assignments, *([] if seen is None else [seen]))
        return hits.drop("depth")


def find_nearest_in_group(
    queries: DataFrame,
    items: DataFrame,
    group_col: str,
    key: str,
    metric: MetricLike,
    top_n: int,
) -> DataFrame:
    """Like :meth:`VectorIndex.nearest`, but search only items with the query's value of the numeric ``group_col``."""
    metric = resolve_metric(metric)
    names = [name for name in queries.columns if name != "features"]
    tile_rows = 8 * Limits.of(items.sparkSession).tile_rows
    block = pmod(xxhash64(group_col), lit(2 * items.count() // tile_rows + 1)).alias(
        "block"
    )

    def compare(probes: pa.Table, targets: pa.Table) -> pa.Table:
        targets = targets.sort_by([(group_col, "ascending"), ("item", "ascending")])
        target_groups = targets[group_col].to_numpy()
        probe_groups = probes[group_col].to_numpy()
        starts = np.searchsorted(target_groups, probe_groups)
        ends = np.searchsorted(target_groups, probe_groups, side="right")
        vectors = prepare_tile_vectors(probes, targets, metric)
        rows, columns, costs = find_nearest_in_ranges(
            *vectors, starts, ends - starts, top_n, metric
        )
        query_data = {name: probes[name].take(rows) for name in names}
        return pa.table(
            query_data | {"item": targets["item"].take(columns), "cost": costs}
        )

    hits = compare_in_tiles(
        queries.select("*", block),
        items.select(group_col, col(key).alias("item"), "features", block),
        compare,
        f"{get_schema_string(queries, names)}, {_HIT_SCHEMA}",
        tile_rows,
    )
    return rank_hits(hits, metric, top_n).withColumnRenamed("item", key)


def join_seed_vectors(
    seeds: DataFrame, vectors: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join ``features`` and ``extra_cols`` from ``vectors`` on ``seed_id``, dropping rows with no matching seed."""
    return seeds.join(
        vectors.select(col("title_id").alias("seed_id"), "features", *extra_cols),
        "seed_id",
    )


def rank_hits(hits: DataFrame, metric: Metric, top_n: int | Column) -> DataFrame:
    """Rank hits (query columns, ``item``, ``cost``) and return each query's ``top_n`` with ``rank`` and ``score``."""
    query_cols = [name for name in hits.columns if name not in ("item", "cost")]
    cost = col("cost")
    score = when(cost < math.inf, 0.0 - cost if metric.similarity else cost)
    return top_n_per_group_unbounded(hits, query_cols, ["cost", "item"], top_n).select(
        *query_cols, "rank", "item", score.alias("score")
    )


def _compute_search_radii(hits: DataFrame, max_rank: int) -> DataFrame:
    """Return a ``radius`` containing at least ``depth`` hits for each probe that has enough.

    When ``depth`` exceeds ``max_rank``, hits are hashed into buckets that each contribute an equal quota,
    so that no single task ranks the whole list.
    """
    n_buckets = ceil(col("depth") / max_rank)
    quota = ceil(col("depth") / n_buckets)
    bucketed = hits.withColumn("part", pmod(xxhash64("item"), n_buckets))
    boundary_hits = top_n_per_group(
        bucketed, ["probe", "part"], ["cost"], quota
    ).filter(col("rank") == quota)
    return boundary_hits.groupBy("probe").agg(
        when(count("*") == F.max(n_buckets), F.max("cost")).alias("radius")
    )


def _cast_features_to_double(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("features", col("features").cast("array<double>"))


def _collect_seen_items() -> Column:
    return collect_list("item").alias("seen")


def _make_tile_search(
    metric: Metric, names: list[str], max_scan_rows: float = math.inf
) -> TileComparator:
    """Build a tile comparator that skips each query's ``seen`` items and keeps the hits within its ``radius``.

    Tiles with more than ``max_scan_rows`` items are first partitioned into leaves.
    """

    def scan(queries: pa.Table, items: pa.Table) -> Hits:
        vectors = prepare_tile_vectors(queries, items, metric)
        depths = queries["depth"].to_numpy()
        if "seen" not in queries.column_names:
            return find_nearest_rows(*vectors, depths, metric)
        seen = queries["seen"].combine_chunks()
        seen_indices = pc.index_in(seen.flatten(), items["item"])
        excluded_pairs = (
            pc.list_parent_indices(seen).filter(seen_indices.is_valid()).to_numpy(),
            seen_indices.drop_null().to_numpy(),
        )
        return find_nearest_excluding(*vectors, depths, excluded_pairs, metric)

    def compare(queries: pa.Table, items: pa.Table) -> pa.Table:
        items, depths = items.sort_by("item"), queries["depth"].to_numpy()
        radii = (
            queries["radius"].to_numpy()
            if "radius" in queries.column_names
            else np.full(len(queries), np.inf)
        )
        if len(items) > max_scan_rows:
            leaf_index = LeafIndex.of(
                metric.positions(items), math.ceil(max_scan_rows / 4)
            )
            points = metric.positions(queries)
            rows, columns, costs = leaf_index.nearest(
                points,
                depths,
                radii,
                metric,
                lambda query_idx, item_idx: scan(
                    queries.take(query_idx), items.take(item_idx)
                ),
            )
        else:
            rows, columns, costs = scan(queries, items)
        query_data = {name: queries[name].take(rows) for name in names}
        return pa.table(
            query_data | {"item": items["item"].take(columns), "cost": costs}
        ).filter(costs <= radii[rows])

    return compare
