"""Connected components and k-core filtering, computed by iterative joins on shrinking tables."""

from __future__ import annotations

from itertools import cycle, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
    zeroifnull,
)

from reelkin.scratch import release, stage, stage_all, staged


@staged
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edges(a, b)``, using the minimum node ID as the component ID.

    Each iteration contracts every node into its lowest-ordered neighbour and drops the resulting self-loops
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Iterations alternate
    between ordering neighbours by ID, which collapses a star around its minimum node in one step, and by hash,
    which keeps the number of iterations logarithmic even on long chains.
    """
    parent_maps = []
    edges = stage(edges.select("a", "b"))
    while not parent_maps or not edges.isEmpty():
        endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
        key_a, key_b = (
            xxhash64(lit(len(parent_maps)), col) if len(parent_maps) % 2 else F.col(col)
            for col in "ab"
        )
        parent = min_by(
            when(key_a < key_b, F.col("a")).otherwise(F.col("b")), least(key_a, key_b)
        )
        parent_maps.append(stage(endpoints.groupBy("node").agg(parent.alias("leader"))))
        contracted = edges.join(parent_maps[-1].toDF("a", "x"), "a").join(
            parent_maps[-1].toDF("b", "y"), "b"
        )
        remaining_edges = contracted.filter(F.col("x") != F.col("y")).select(
            least("x", "y"), greatest("x", "y")
        )
        previous_edges = edges
        edges = stage(remaining_edges.toDF("a", "b").distinct())
        release(previous_edges)

    roots = parent_maps.pop()
    while parent_maps:
        with_roots = parent_maps.pop().join(
            roots.toDF("leader", "root"), "leader", "left"
        )
        roots = stage(
            with_roots.select("node", coalesce("root", "leader").alias("leader"))
        )
    component_ids = stage(roots.groupBy("leader").agg(F.min("node").alias("component")))
    return roots.join(component_ids, "leader").drop("leader")


def title_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` of each title in ``links(user_id, title_id)``, with its title, user and link counts.

    Connecting each title to the minimum title ID of each user who rated it preserves connectivity, and needs
    only one edge per link instead of one per pair of titles.
    """
    user_stats = stage(
        links.groupBy("user_id").agg(
            F.min("title_id").alias("a"), count("*").alias("n_links")
        )
    )
    edges = (
        links.join(user_stats, "user_id")
        .select("a", F.col("title_id").alias("b"))
        .distinct()
    )
    components = connected_components(edges)
    node_counts = user_stats.groupBy(F.col("a").alias("node")).agg(
        count("*").alias("n_users"), F.sum("n_links").alias("n_links")
    )
    component_sizes = (
        components.join(node_counts, "node", "left")
        .groupBy("component")
        .agg(
            count("*").alias("n_titles"),
            F.sum("n_users").alias("n_users"),
            F.sum("n_links").alias("n_links"),
        )
    )
    return components.join(stage(component_sizes), "component").withColumnRenamed(
        "node", "title_id"
    )


def compute_k_core(cells: DataFrame, user_min: int, title_min: int) -> DataFrame:
    """Return the largest subset of cells in which every user and title meets its minimum degree.

    Titles and users below their thresholds are pruned alternately until none remain. Only the two degree tables
    are rewritten: each iteration subtracts the pruned nodes' cells from the degrees on the other side. The result
    includes each cell's ``user_cells`` and ``title_cells``, counted within the core.
    """
    min_degree = {"title_id": title_min, "user_id": user_min}
    degrees = dict(
        zip(
            min_degree,
            stage_all(
                *(cells.groupBy(key).agg(count("*").alias("n")) for key in min_degree)
            ),
        )
    )
    for iteration, (key, other_key) in enumerate(cycle(permutations(min_degree))):
        pruned = degrees[key].filter(F.col("n") < min_degree[key])
        if pruned.isEmpty() and iteration:
            break
        decrements = (
            cells.join(pruned, key, "left_semi")
            .groupBy(other_key)
            .agg(count("*").alias("lost"))
        )
        # Nodes pruned from the other side in the previous iteration are only now removed from its degree table.
        active = (
            degrees[other_key].filter(F.col("n") >= min_degree[other_key])
            if iteration
            else degrees[other_key]
        )
        updated = active.join(decrements, other_key, "left").select(
            other_key, (F.col("n") - zeroifnull("lost")).alias("n")
        )
        previous_degrees, degrees[other_key] = degrees[other_key], stage(updated)
        release(previous_degrees)
    for key, degree_col in (("title_id", "title_cells"), ("user_id", "user_cells")):
        cells = cells.join(
            degrees[key]
            .filter(F.col("n") >= min_degree[key])
            .withColumnRenamed("n", degree_col),
            key,
        )
    return cells
