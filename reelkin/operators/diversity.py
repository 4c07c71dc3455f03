"""Rerank recommendations to balance relevance to the seed with diversity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from reelkin.kernels.arrays import round_scores, to_matrix
from reelkin.kernels.metrics import inner, unit
from reelkin.operators.neighbors import VectorIndex
from reelkin.operators.tiles import map_arrow_tables


def rerank_by_mmr(vectors: DataFrame, pool_size: int, top_n: int) -> DataFrame:
    """Rerank each non-zero vector's ``pool_size`` nearest cosine neighbors by maximal marginal relevance (MMR).

    Each step selects the candidate that maximizes its cosine similarity to the seed minus its highest
    cosine similarity to an already selected title.
    """
    candidate_pools = (
        VectorIndex(vectors)
        .nearest_others("cosine_similarity", pool_size)
        .join(vectors, "title_id")
        .groupBy("seed_id")
        .agg(
            sort_array(collect_list(struct("title_id", "score", "features"))).alias(
                "pool"
            )
        )
    )

    def rerank_batch(batch: pa.Table) -> pa.Table:
        # All pools have the same length: pool_size, or the number of other titles if that is smaller.
        seed_idx = np.arange(batch.num_rows)
        candidates = pc.list_flatten(batch["pool"]).combine_chunks()
        ids, scores = (
            candidates.field(name).to_numpy().reshape(len(seed_idx), -1)
            for name in ("title_id", "score")
        )
        unit_vectors = unit(to_matrix(candidates.field("features"))).reshape(
            *ids.shape, -1
        )
        mmr_scores = scores
        max_similarity = np.full(ids.shape, -np.inf)
        rank_tables = []
        for rank in range(1, min(top_n, ids.shape[1]) + 1):
            selected = seed_idx, mmr_scores.argmax(axis=1)
            columns = [
                batch["seed_id"],
                np.full(len(seed_idx), rank, np.int32),
                ids[selected],
                scores[selected],
            ]
            rank_tables.append(
                pa.table(columns, names=["seed_id", "rank", "title_id", "score"])
            )
            max_similarity = np.maximum(
                max_similarity,
                round_scores(inner(unit_vectors, unit_vectors[selected][:, None])),
            )
            max_similarity[selected] = np.inf
            mmr_scores = round_scores(scores - max_similarity)
        return pa.concat_tables(rank_tables)

    return map_arrow_tables(
        candidate_pools,
        rerank_batch,
        "seed_id bigint, rank int, title_id bigint, score double",
    )
