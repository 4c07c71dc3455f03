"""Point-in-time recommendations: the nearest titles a user had not yet rated at request time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    xxhash64,
)

from reelkin.kernels.metrics import Metric
from reelkin.kernels.nearest import find_nearest_unexpired, prepare_tile_vectors
from reelkin.operators.cells import CELL_KEY
from reelkin.operators.neighbors import VectorIndex, rank_hits, join_seed_vectors
from reelkin.operators.ranking import top_n_per_group
from reelkin.operators.tiles import compare_in_tiles
from reelkin.scratch import stage
from reelkin.settings import Limits

# Over-fetch factor: each seed's shared candidate list holds this multiple of top_n titles.
_EXTRA_CANDIDATES = 6
_USERS_PER_BLOCK = 256
_OUTPUT_COLUMNS = ["request_id", "seed_id", "rank", "title_id", "score"]


def recommend_unseen_as_of_request(
    requests: DataFrame,
    history: DataFrame,
    vectors: DataFrame,
    index: VectorIndex,
    metric: Metric,
    top_n: int,
) -> DataFrame:
    """Recommend titles for ``requests(request_id, user_id, seed_id, requested_at)``, excluding those rated earlier.

    ``history(user_id, title_id, first_at)`` has one row per user-title pair. Nearly all requests are served
    from an over-fetched candidate list shared per seed. The rest fall back to an exhaustive search.
    """
    seeds = join_seed_vectors(requests.select("seed_id").distinct(), vectors)
    neighbors = index.nearest(seeds, metric, _EXTRA_CANDIDATES * top_n, skip="seed_id")
    candidates = requests.join(
        stage(neighbors.withColumnRenamed("rank", "place")), "seed_id"
    ).join(history, CELL_KEY, "left")
    unseen = candidates.filter(
        col("first_at").isNull() | (col("first_at") >= col("requested_at"))
    )
    results = stage(
        top_n_per_group(unseen, ["request_id"], ["place"], top_n).select(
            _OUTPUT_COLUMNS
        )
    )
    incomplete_requests = stage(
        requests.join(results.filter(col("rank") == top_n), "request_id", "left_anti")
    )
    if incomplete_requests.isEmpty():
        return results
    complete_results = results.join(incomplete_requests, "request_id", "left_anti")
    return complete_results.unionByName(
        _search_all_titles(incomplete_requests, history, vectors, metric, top_n)
    )


def _search_all_titles(
    requests: DataFrame,
    history: DataFrame,
    vectors: DataFrame,
    metric: Metric,
    top_n: int,
) -> DataFrame:
    """Search all titles per block of users, joining each title to the times at which those users rated it."""
    users = stage(requests.select("user_id").distinct())
    n_blocks = users.count() // _USERS_PER_BLOCK + 1
    block = pmod(xxhash64("user_id"), lit(n_blocks)).alias("block")
    raters = collect_list(struct("user_id", unix_micros("first_at").alias("at"))).alias(
        "raters"
    )
    title_raters = (
        history.join(users, "user_id", "left_semi")
        .groupBy(block, "title_id")
        .agg(raters)
    )
    titles = vectors.select(
        "title_id",
        "features",
        explode(sequence(lit(0), lit(n_blocks - 1))).alias("block"),
    )
    requested_at = unix_micros("requested_at").alias("at")
    probes = join_seed_vectors(requests, vectors).select(
        "request_id", "seed_id", "user_id", requested_at, "features", block
    )

    def compare(request_batch: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("title_id")
        queries, points = prepare_tile_vectors(request_batch, items, metric)
        ratings = pc.list_flatten(items["raters"])
        rated_rows = pc.list_parent_indices(items["raters"])
        encoded_users = (
            request_batch["user_id"].combine_chunks().dictionary_encode("encode")
        )
        results = []
        for user_index, user_id in enumerate(encoded_users.dictionary):
            user_rows = np.flatnonzero(encoded_users.indices.to_numpy() == user_index)
            user_mask = pc.equal(pc.struct_field(ratings, 0), user_id)
            expires_at = np.full(items.num_rows, np.iinfo(np.int64).max)
            expires_at[rated_rows.filter(user_mask).to_numpy()] = (
                pc.struct_field(ratings, 1).filter(user_mask).to_numpy()
            )
            rows, *hits = find_nearest_unexpired(
                queries[user_rows],
                points,
                request_batch["at"].to_numpy()[user_rows],
                expires_at,
                top_n + 1,
                metric,
            )
            results.append((user_rows[rows], *hits))
        rows, columns, costs = map(np.concatenate, zip(*results))
        key_columns = {
            name: request_batch[name].take(rows) for name in ("request_id", "seed_id")
        }
        return pa.table(
            key_columns | {"item": items["title_id"].take(columns), "cost": costs}
        )

    hits = compare_in_tiles(
        probes,
        titles.withColumn("block", col("block").cast("bigint")).join(
            title_raters, ["block", "title_id"], "left"
        ),
        compare,
        "request_id bigint, seed_id bigint, item bigint, cost double",
        Limits.of(requests.sparkSession).tile_rows,
    )
    non_seed_hits = hits.filter(col("item") != col("seed_id"))
    return rank_hits(non_seed_hits, metric, top_n).withColumnRenamed("item", "title_id")
