"""Self-joins that count links and find connected components without materializing the matching pairs.

Rows are grouped into cells by a blocking key, either as home rows or as visitors, which are compared only with
home rows. Each cell is split into tiles of bounded size. A tile returns one row per linked node, with its link
count and the smallest node id reachable from it within the tile.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from reelkin.operators.graph import connected_components
from reelkin.scratch import stage, staged

CompareFunction = Callable[[pa.Table, pa.Table], np.ndarray]


def map_tiles(
    rows: DataFrame,
    cell: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func(left, right)`` per tile, covering each pair of rows in a cell once, except visitor-visitor pairs.

    ``rows`` needs a ``node`` id, a ``home`` flag and a ``load``, the fraction of a block that the row occupies. It is
    scanned twice. Home and visitor rows are hash-partitioned into as many blocks as their loads require, so a skewed
    cell becomes many tiles rather than one large one. ``left`` contains only home rows; when a block is paired with
    itself, ``right`` is the same table object.
    """
    is_home = col("home")
    home_blocks, visitor_blocks = (
        ceil(F.sum(when(side, col("load")).otherwise(0))).cast("int")
        for side in (is_home, ~is_home)
    )
    sizes_df = rows.groupBy(*cell).agg(
        home_blocks.alias("homes"),
        visitor_blocks.alias("visitors"),
        count("*").alias("members"),
    )
    sizes_df = stage(sizes_df.filter("homes > 0 AND members > 1").drop("members"))

    node_hash = F.hash("node")
    block_id = when(is_home, pmod(node_hash, "homes")).otherwise(
        col("homes") + pmod(node_hash, "visitors")
    )
    n_partner_blocks = col("homes") + when(is_home, col("visitors")).otherwise(0)
    assigned_df = rows.join(sizes_df, list(cell)).withColumn("block", block_id)
    replicated_df = assigned_df.withColumn(
        "partner", explode(sequence(lit(0), n_partner_blocks - 1))
    )
    tiled_df = replicated_df.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        if tile["low"][0] == tile["high"][0]:
            return func(tile, tile)
        is_left = pc.equal(tile["block"], tile["low"])
        return func(tile.filter(is_left), tile.filter(pc.invert(is_left)))

    tiles = tiled_df.drop("homes", "visitors", "partner", "load").groupBy(
        *cell, "low", "high"
    )
    return tiles.applyInArrow(process_tile, schema)


@staged
def link_cells(
    rows: DataFrame, cell: Sequence[str], compare: CompareFunction
) -> DataFrame:
    """Return ``(node, links, component)`` for each node that ``compare`` links to another node.

    ``rows`` has the columns required by :func:`map_tiles` plus ``copies``, the number of duplicates each node
    represents. ``compare`` returns a tile's boolean adjacency matrix and must report each pair in only one cell.
    ``links`` is the sum of ``copies`` over a node's neighbours.
    """

    def summarise_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        adjacency = (
            compare(left, right) if len(left) and len(right) else np.zeros((0, 0), bool)
        )
        tile = left if right is left else pa.concat_tables([left, right])
        src, dst = np.nonzero(np.triu(adjacency, 1) if right is left else adjacency)
        dst = dst + len(tile) - len(right)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        links = (
            np.bincount(src, copies[dst], len(tile))
            + np.bincount(dst, copies[src], len(tile))
        ).astype(np.int64)
        order = np.argsort(nodes)
        rank = np.argsort(order)
        roots = nodes[order][_component_labels(len(tile), rank[src], rank[dst])][rank]
        return pa.table(
            {
                "node": nodes[links > 0],
                "links": links[links > 0],
                "root": roots[links > 0],
            }
        )

    tile_links_df = stage(
        map_tiles(rows, cell, summarise_tile, "node long, links long, root long")
    )
    components_df = connected_components(
        tile_links_df.filter("node <> root").selectExpr("node AS a", "root AS b")
    )
    return (
        tile_links_df.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components_df, "node")
    )


@staged
def name_classes(nodes: DataFrame, linked: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``class_id`` to ``nodes(node, least_id, copies)``, given the output of :func:`link_cells`.

    Duplicates of a node count as linked to each other, and ``class_id`` is the minimum id in the component.
    Nodes with no links are dropped.
    """
    joined_df = stage(
        nodes.join(linked, "node", "left").filter("links > 0 OR copies > 1")
    )
    components_df = joined_df.withColumn("component", coalesce("component", "node"))
    class_ids_df = stage(
        components_df.groupBy("component").agg(F.min("least_id").alias("class_id"))
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    return components_df.join(class_ids_df, "component").select(
        *nodes.columns, n_links.alias("n_links"), "class_id"
    )


def _component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, given the edges ``(src, dst)``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
