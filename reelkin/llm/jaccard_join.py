"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

1. Identical texts are deduplicated into one node, with a MinHash sketch and one LSH bucket per band.
2. Nodes that share a bucket are candidates. Their sketches are compared a few values at a time, and a pair
   is pruned as soon as it is too unlikely to reach the threshold. This step does not shuffle any text.
3. A node's primary cell is its largest bucket, so near-duplicates usually share one. A node with a remaining
   candidate in a larger cell is replicated to that cell. Each remaining pair is therefore compared exactly once,
   regardless of how many buckets it shares, and no table of pairs is materialized.
4. Shingles are fetched only for those nodes. Within each tile, pairs that pass pruning are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from reelkin.kernels.arrays import from_matrix, run_starts, spread, to_matrix
from reelkin.llm.links import link_cells, map_tiles, name_classes
from reelkin.llm.minhash import MinHashScheme
from reelkin.llm.tables import broadcast_if_small, text_digest, row_as_struct
from reelkin.llm.words import RaggedArray, lean_task, split_batches
from reelkin.scratch import stage, staged

# Texts with more shingles than this count as multiple rows when sizing tiles.
_SHINGLES_PER_ROW = 512


def find_jaccard_clusters(
    documents: DataFrame, scheme: MinHashScheme = MinHashScheme(), tile_rows: int = 1024
) -> DataFrame:
    """Return ``(doc_id, class_id, n_links, kept)`` for each row of ``documents(doc_id, text)``.

    Two rows match if the Jaccard similarity of their shingle sets is at least the scheme's threshold.
    ``n_links`` counts a row's direct matches, ``class_id`` is the minimum id in its connected component, and
    ``kept`` flags that id's row. ``tile_rows`` limits the rows per tile side and does not affect the result.

    A text shorter than one shingle is treated as a single shingle. Rows with a null id or a null or blank text
    never match. Repeated rows count as duplicates of each other. Other columns are ignored.
    """
    digests_df = documents.select("doc_id", text_digest().alias("digest"))
    clusters = _cluster_distinct_texts(documents, scheme, tile_rows)
    clustered_df = digests_df.join(
        clusters,
        (digests_df.digest == clusters.digest) & digests_df.doc_id.isNotNull(),
        "left",
    )
    cluster_id = coalesce("class_id", "doc_id")
    return clustered_df.select(
        "doc_id",
        cluster_id.alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        cluster_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHashScheme = MinHashScheme(), tile_rows: int = 1024
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`find_jaccard_clusters` cluster, preserving all columns.

    If that id occurs more than once in a cluster, only one of its rows is kept. All unmatched rows are kept.
    """
    clusters = _cluster_distinct_texts(documents, scheme, tile_rows)
    representatives = (
        clusters.filter("least_id = class_id")
        .groupBy("class_id")
        .agg(F.min("digest").alias("digest"))
    )
    lookup_df = broadcast_if_small(
        stage(
            clusters.select("digest")
            .join(representatives, "digest", "left")
            .toDF("linked", "head_id")
        )
    )
    keyed_df = documents.select(
        "doc_id", text_digest().alias("digest"), row_as_struct(documents)
    )
    same_text = keyed_df.digest == lookup_df.linked
    unmatched_df = keyed_df.join(
        lookup_df, same_text & keyed_df.doc_id.isNotNull(), "left_anti"
    )
    deduped_df = keyed_df.join(
        lookup_df, same_text & (keyed_df.doc_id == lookup_df.head_id), "left_semi"
    ).dropDuplicates(["digest"])
    return unmatched_df.unionByName(deduped_df).select("row.*")


@staged
def _cluster_distinct_texts(
    documents: DataFrame, scheme: MinHashScheme, tile_rows: int
) -> DataFrame:
    """Return ``(digest, least_id, n_links, class_id)`` for each distinct text with at least one match."""
    texts = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", text_digest().alias("digest"), "text"
    )
    nodes = stage(_build_minhash_nodes(texts, scheme))
    assignments = _find_candidates(nodes, scheme, tile_rows)
    cells_by_node = assignments.groupBy("node").agg(
        collect_list(struct("cell", "home")).alias("cells")
    )
    node_metadata = nodes.select("node", "digest", "least_id", "copies")
    candidates = stage(
        node_metadata.join(cells_by_node, "node").withColumnRenamed(
            "least_id", "doc_id"
        )
    )

    load = least(
        greatest(col("n_shingles") / _SHINGLES_PER_ROW, lit(1)) / tile_rows, lit(1)
    )
    shingled = stage(_with_shingles(texts, candidates, scheme))
    cell_rows = shingled.select(
        "node", "copies", "shingles", "sketch", load.alias("load"), inline("cells")
    )
    links = link_cells(cell_rows, ["cell"], partial(_verify_candidate_pairs, scheme))
    return name_classes(node_metadata, links)


def _build_minhash_nodes(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return ``(node, digest, least_id, copies, sketch, buckets)`` for each distinct text with at least one word."""

    @lean_task
    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            values, sizes = scheme.shingles(batch["text"])
            sketches, buckets = map(
                from_matrix, scheme.sketch(RaggedArray(values, sizes[sizes > 0]))
            )
            non_empty = batch.drop_columns("text").filter(sizes > 0)
            yield non_empty.append_column("sketch", sketches).append_column(
                "buckets", buckets
            )

    schema = f"{texts.drop('text').schema.toDDL()}, sketch array<tinyint>, buckets array<long>"
    nodes = (
        texts.mapInArrow(compute_sketches, schema)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("least_id"),
            count("*").alias("copies"),
            first("sketch").alias("sketch"),
            first("buckets").alias("buckets"),
        )
    )
    return nodes.withColumn("node", monotonically_increasing_id())


@staged
def _find_candidates(
    nodes: DataFrame, scheme: MinHashScheme, tile_rows: int
) -> DataFrame:
    """Return ``(node, cell, home)`` for each cell in which a node has an unpruned candidate pair to verify."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = stage(
        node_buckets.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    largest_bucket = F.max(struct("size", "bucket"))
    members = (
        node_buckets.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            largest_bucket["size"].alias("cell_size"),
            largest_bucket["bucket"].alias("cell"),
            collect_list("bucket").alias("buckets"),
        )
    )
    members = stage(members.join(nodes.select("node", "sketch"), "node"))
    exploded = members.withColumn("bucket", explode("buckets")).drop("buckets")

    # Nodes in the same cell are compared in that cell's bucket, so other buckets containing only them are redundant.
    cell_ranges = exploded.groupBy("bucket").agg(
        F.min("cell").alias("least"), F.max("cell").alias("greatest")
    )
    required_buckets = stage(
        cell_ranges.filter("least <> greatest OR least = bucket").select("bucket")
    )
    bucket_rows = exploded.join(required_buckets, "bucket").withColumns(
        {"home": lit(True), "load": lit(1 / tile_rows)}
    )
    return map_tiles(
        bucket_rows,
        ["bucket"],
        partial(_prune_tile, scheme),
        "node long, cell long, home boolean",
    ).distinct()


def _prune_tile(scheme: MinHashScheme, left: pa.Table, right: pa.Table) -> pa.Table:
    """Prune a tile's candidate pairs and assign both nodes of each remaining pair to the larger of their cells."""
    combined = pa.concat_tables([left, right])
    nodes, cells, sizes = (
        combined[name].to_numpy() for name in ("node", "cell", "cell_size")
    )
    left_rows = slice(len(left))
    right_rows = slice(len(left), None)
    is_candidate = (cells[left_rows, None] != cells[right_rows]) | (
        cells[right_rows] == combined["bucket"][0].as_py()
    )
    if right is left:
        is_candidate = np.triu(is_candidate, 1)
    if is_candidate.any():
        is_candidate = scheme.surviving(
            to_matrix(left["sketch"]), to_matrix(right["sketch"]), is_candidate
        )

    size_order = np.lexsort((cells, sizes))
    cell_starts = run_starts(cells[size_order])
    ranks = np.searchsorted(cell_starts, np.argsort(size_order), side="right") - 1
    left_idx, right_idx = np.nonzero(is_candidate)
    right_idx = right_idx + len(left)
    is_assigned = np.zeros((len(combined), len(cell_starts)), bool)
    target_ranks = np.maximum(ranks[left_idx], ranks[right_idx])
    is_assigned[left_idx, target_ranks] = is_assigned[right_idx, target_ranks] = True
    row_idx, rank = np.nonzero(is_assigned)
    return pa.table(
        {
            "node": nodes[row_idx],
            "cell": cells[size_order[cell_starts[rank]]],
            "home": rank == ranks[row_idx],
        }
    )


def _with_shingles(
    texts: DataFrame, candidates: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Add ``shingles``, ``n_shingles`` and ``sketch`` to the candidate nodes by reading their texts a second time."""
    join_keys = ["doc_id", "digest"]

    @lean_task
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = scheme.shingles(batch["text"])
            signed = RaggedArray(shingles.values.view(np.int64), shingles.sizes)
            new_columns = (
                signed.as_lists(),
                signed.sizes,
                from_matrix(scheme.sketch(shingles)[0]),
            )
            yield pa.record_batch(
                [*batch.select(join_keys).columns, *new_columns],
                [*join_keys, "shingles", "n_shingles", "sketch"],
            )

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select(join_keys)), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    schema = f"{texts.select(join_keys).schema.toDDL()}, shingles array<long>, n_shingles long, sketch array<tinyint>"
    return (
        candidate_texts.mapInArrow(compute_shingles, schema)
        .join(candidates, join_keys)
        .drop(*join_keys)
    )


def _verify_candidate_pairs(
    scheme: MinHashScheme, left: pa.Table, right: pa.Table
) -> np.ndarray:
    """Return a mask of the tile's pairs that pass pruning and whose exact similarity meets the threshold."""
    is_candidate = np.ones((len(left), len(right)), bool)
    sketches = to_matrix(left["sketch"]), to_matrix(right["sketch"])
    is_match = scheme.surviving(
        *sketches, np.triu(is_candidate, 1) if right is left else is_candidate
    )
    combined = left if right is left else pa.concat_tables([left, right])
    left_idx, right_idx = np.nonzero(is_match)
    is_match[left_idx, right_idx] = (
        _exact_jaccard(
            RaggedArray.of(combined["shingles"]),
            left_idx,
            right_idx + len(combined) - len(right),
        )
        >= scheme.threshold
    )
    return is_match


def _exact_jaccard(
    shingles: RaggedArray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of shingle sets ``left_idx[i]`` and ``right_idx[i]``. ``left_idx`` must be sorted.

    Each set is delta-encoded as its symmetric difference from the shingles present in most sets. This preserves
    pairwise differences and keeps near-duplicates small, so a pair's cost depends only on its edits.
    """
    n_sets = len(shingles.sizes)
    vocab, shingle_ids = np.unique(shingles.values, return_inverse=True)
    vocab_size = len(vocab)
    entries = np.sort(shingles.owners * vocab_size + shingle_ids)
    entries = entries[run_starts(entries)]
    sizes = np.bincount(entries // vocab_size, minlength=n_sets)

    majority_ids = np.flatnonzero(np.bincount(entries % vocab_size) > n_sets / 2)
    baseline = (np.arange(n_sets)[:, None] * vocab_size + majority_ids).ravel()
    set_ids, shingle_ids = np.divmod(
        np.setxor1d(entries, baseline, assume_unique=True), vocab_size
    )
    delta_sizes = np.bincount(set_ids, minlength=n_sets)
    is_shared = np.bincount(shingle_ids, minlength=vocab_size)[shingle_ids] > 1
    deltas = RaggedArray(
        shingle_ids[is_shared], np.bincount(set_ids[is_shared], minlength=n_sets)
    )

    diff_sizes = delta_sizes[left_idx] + delta_sizes[right_idx]
    in_left = np.zeros(vocab_size, bool)
    starts = deltas.starts
    bounds = np.searchsorted(left_idx, np.arange(n_sets + 1))
    for set_id in np.flatnonzero((np.diff(bounds) > 0) & (deltas.sizes > 0)):
        pairs = slice(bounds[set_id], bounds[set_id + 1])
        left_delta = deltas.values[starts[set_id] :][: deltas.sizes[set_id]]
        pair_idx, value_idx = spread(
            starts[right_idx[pairs]], deltas.sizes[right_idx[pairs]]
        )
        in_left[left_delta] = True
        diff_sizes[pairs] -= 2 * np.bincount(
            pair_idx[in_left[deltas.values[value_idx]]], minlength=len(right_idx[pairs])
        )
        in_left[left_delta] = False
    total_sizes = sizes[left_idx] + sizes[right_idx]
    return (total_sizes - diff_sizes) / (total_sizes + diff_sizes)
