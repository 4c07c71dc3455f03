"""Detect near-duplicate vectors with an exact metric range join.

On the unit sphere, a cosine similarity of at least ``t`` means a distance of at most ``r = sqrt(2 - 2t)``.
Pivots partition each label's vectors into Voronoi cells. The segment between two matching vectors in different
cells crosses the hyperplane separating their pivots, so by the triangle inequality one of them lies within
``r / 2`` of it. Those vectors are replicated to the neighboring cell, and each cell is joined independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    sqrt,
)

from reelkin.kernels.arrays import to_matrix
from reelkin.llm.links import link_cells, name_classes
from reelkin.llm.tables import sample_by_hash
from reelkin.llm.words import RaggedArray
from reelkin.scratch import stage, staged

# Added to every bound so that rounding errors can only cause extra replication.
_TOLERANCE = 1e-7
# Limits how many cosine similarities are held in memory at once during cell assignment.
_ROUTING_ENTRIES = 1 << 21


@staged
def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    pivot_bytes: int = 16 << 20,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each row of ``vectors(vec_id, embedding, label)``.

    Two rows match if they have the same label and dimension and a double-precision cosine similarity of at least
    ``min_cosine``. ``component_id`` is the minimum id in the connected component, and ``kept`` flags that id's row.
    ``pivot_bytes`` limits the broadcast pivots and ``tile_rows`` the rows per tile side; neither affects the result.

    A row never matches if its id or label is null, or if its vector is null, empty, all zeros or contains a null
    or non-finite value. Duplicate rows count as separate vectors. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"min_cosine must lie between -1 and 1, got {min_cosine}")
    flagged_df = vectors.select(
        "vec_id", "label", "embedding", _is_comparable().alias("comparable")
    )
    valid_df = flagged_df.filter("comparable")
    grouped = valid_df.groupBy("label", "embedding")
    distinct_df = grouped.agg(
        F.min("vec_id").alias("least_id"), F.count("*").alias("copies")
    )
    nodes = stage(
        distinct_df.withColumns(
            {"node": monotonically_increasing_id(), "width": size("embedding")}
        )
    )

    assignments = _assign_cells(nodes, min_cosine, pivot_bytes)
    cell_rows = assignments.withColumns(
        {"home": col("cell") == col("origin"), "load": lit(1 / tile_rows)}
    )
    clusters = name_classes(
        nodes,
        link_cells(cell_rows, ["space", "cell"], partial(_find_tile_edges, min_cosine)),
    )

    clustered_df = valid_df.join(clusters, ["label", "embedding"], "left")
    all_rows = clustered_df.unionByName(
        flagged_df.filter("NOT comparable"), allowMissingColumns=True
    )
    component_id = coalesce("class_id", "vec_id").cast("long")
    return all_rows.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_comparable() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    return coalesce(is_valid & isnotnull("vec_id") & isnotnull("label"), lit(False))


@staged
def _assign_cells(nodes: DataFrame, min_cosine: float, pivot_bytes: int) -> DataFrame:
    """Return one row per node and assigned ``cell``, with the node's primary cell in ``origin``.

    On the primary cell's row, ``visits`` lists all assigned cells. A ``space`` identifies a label and dimension.
    A space of n vectors uses about sqrt(n) / 2 pivots, which balances assignment cost against join cost.
    """
    n_pivots = ceil(sqrt(F.count("*")) / 2)
    spaces = stage(
        nodes.groupBy("label", "width").agg(
            F.min("node").alias("space"), n_pivots.alias("n_pivots")
        )
    )
    pivots_broadcast = nodes.sparkSession.sparkContext.broadcast(
        _sample_pivots(nodes, spaces, pivot_bytes)
    )
    margin = math.sqrt(2 - 2 * min_cosine) / 2

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.c_[batch["width"].to_numpy(), batch["n_pivots"].to_numpy()]
            for dim, count in np.unique(shapes, axis=0).tolist():
                group = batch.filter((shapes == (dim, count)).all(axis=1)).drop_columns(
                    ["width", "n_pivots"]
                )
                pivots = pivots_broadcast.value.get(dim, np.eye(1, dim))[:count]
                chunk_size = max(1, _ROUTING_ENTRIES // (len(pivots) * dim))
                for start in range(0, len(group), chunk_size):
                    yield _replicate_to_cells(
                        group.slice(start, chunk_size), pivots, margin
                    )

    input_df = nodes.join(spaces, ["label", "width"]).select(
        "space", "node", "copies", "embedding", "width", "n_pivots"
    )
    passthrough_schema = input_df.drop("width", "n_pivots").schema.toDDL()
    return input_df.mapInArrow(
        assign_batches,
        f"{passthrough_schema}, cell long, origin long, visits array<long>",
    )


def _sample_pivots(
    nodes: DataFrame, spaces: DataFrame, pivot_bytes: int
) -> dict[int, np.ndarray]:
    """Sample unit-norm pivots, keyed by dimension, capping the sample size to fit in ``pivot_bytes``."""
    max_pivots, max_dim = spaces.agg(F.max("n_pivots"), F.max("width")).first()
    sample_size = min(max_pivots, pivot_bytes // (8 * max_dim)) if max_pivots else 0
    samples = [
        row.embedding
        for row in sample_by_hash(nodes, "embedding", sample_size).collect()
    ]
    return {
        dim: _normalize_rows(np.array([vec for vec in samples if len(vec) == dim]))
        for dim in set(map(len, samples))
    }


def _replicate_to_cells(
    batch: pa.RecordBatch, pivots: np.ndarray, margin: float
) -> pa.RecordBatch:
    """Replicate each row to its nearest pivot's cell and every cell whose separating hyperplane is within ``margin``."""
    cosines = _normalize_rows(to_matrix(batch["embedding"])) @ pivots.T
    primary_cells = cosines.argmax(axis=1)
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[primary_cells] @ pivots.T, 0))
    in_margin = (
        cosines.max(axis=1, keepdims=True) - cosines
        <= margin * pivot_distances + _TOLERANCE
    )
    row_idx, cells = np.nonzero(in_margin)
    assigned_cells = RaggedArray(
        cells,
        np.where(cells == primary_cells[row_idx], in_margin.sum(axis=1)[row_idx], 0),
    )
    replicated = batch.take(row_idx).append_column("cell", pa.array(cells))
    return replicated.append_column(
        "origin", pa.array(primary_cells[row_idx])
    ).append_column("visits", assigned_cells.as_lists())


def _find_tile_edges(
    min_cosine: float, homes: pa.Table, others: pa.Table
) -> np.ndarray:
    """Return a tile's adjacency matrix. Vectors replicated to each other's cells match only in the lower-numbered one."""
    is_match = (
        _normalize_rows(to_matrix(homes["embedding"]))
        @ _normalize_rows(to_matrix(others["embedding"])).T
        >= min_cosine
    )
    primary_cells, primary_idx = np.unique(
        others["origin"].to_numpy(), return_inverse=True
    )
    assigned_cells = RaggedArray.of(homes["visits"])
    is_lower = np.isin(assigned_cells.values, primary_cells) & (
        assigned_cells.values < homes["cell"][0].as_py()
    )
    compared_elsewhere = np.zeros((len(homes), len(primary_cells)), bool)
    compared_elsewhere[
        assigned_cells.owners[is_lower],
        np.searchsorted(primary_cells, assigned_cells.values[is_lower]),
    ] = True
    return is_match & ~compared_elsewhere[:, primary_idx]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first dividing by its largest absolute value to avoid overflow when squaring."""
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
