"""k-d tree partitioning of vectors by median splits, with bounding-box pruning for nearest-neighbor search."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from reelkin.kernels.arrays import DECIMALS, top_k_per_row, run_starts
from reelkin.kernels.metrics import Metric
from reelkin.kernels.nearest import Hits

# Searches the given query and item indices, and returns hits indexed relative to those two arrays.
ScanFunction = Callable[[np.ndarray, np.ndarray], Hits]

_SAMPLE_PER_LEAF = 64
_VISIT_BATCH_SIZE = 1 << 18
# A query's search radius is tightened after each of these numbers of candidate leaves.
_SEARCH_ROUND_ENDS = (4, 16)


class SplitTree(NamedTuple):
    """A complete binary tree of axis-aligned splits. Node 1 is the root; node ``n`` has children ``2n`` and ``2n + 1``."""

    axes: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def from_sample(cls, sample: np.ndarray, levels: int) -> SplitTree:
        """Build a tree of depth ``levels``, splitting each node at the median of its axis of greatest spread."""
        tree = cls(np.zeros(1 << levels, dtype=np.int64), np.zeros(1 << levels))
        points_by_node = {1: sample}
        for node in range(1, 1 << levels):
            points = points_by_node.pop(node)
            if len(points):
                median = np.median(points, axis=0)
                axis = tree.axes[node] = np.abs(points - median).mean(axis=0).argmax()
                # If the median equals the maximum, split just below it.
                tree.thresholds[node] = min(
                    median[axis], np.nextafter(points[:, axis].max(), -np.inf)
                )
            is_above = points[:, tree.axes[node]] > tree.thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_above],
                points[is_above],
            )
        return tree

    def region_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        while nodes[0] < len(self.axes):
            nodes = 2 * nodes + (
                points[rows, self.axes[nodes]] > self.thresholds[nodes]
            )
        return nodes


class BoundingBoxes(NamedTuple):
    """The bounding box of the items under each node of a :class:`SplitTree`."""

    low: np.ndarray
    high: np.ndarray
    levels: int

    @classmethod
    def from_leaves(
        cls, leaves: np.ndarray, low: np.ndarray, high: np.ndarray, levels: int
    ) -> BoundingBoxes:
        """Propagate the bounding boxes of the non-empty leaves up to their ancestors."""
        shape = (2 << levels, low.shape[1])
        boxes = cls(np.full(shape, np.inf), np.full(shape, -np.inf), levels)
        for height in range(levels + 1):
            np.minimum.at(boxes.low, leaves >> height, low)
            np.maximum.at(boxes.high, leaves >> height, high)
        return boxes

    def most_promising(self, points: np.ndarray, metric: Metric) -> np.ndarray:
        """Return, for each point, the non-empty leaf reached by greedily descending to the closer child."""
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.levels):
            left, right = (
                self.floors(points, 2 * nodes + side, metric) for side in (0, 1)
            )
            nodes = 2 * nodes + (np.isnan(left) | (right < left))
        return nodes

    def within(
        self, points: np.ndarray, radii: np.ndarray, metric: Metric
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices and the leaves that may contain an item within their radius, sorted by point and lower bound."""
        rows, nodes = np.arange(len(points)), np.ones(len(points), dtype=np.int64)
        for _ in range(self.levels):
            rows, nodes = np.repeat(rows, 2), (2 * nodes[:, None] + (0, 1)).ravel()
            lower_bounds = self.floors(points[rows], nodes, metric)
            rows, nodes, lower_bounds = (
                values[lower_bounds <= radii[rows]]
                for values in (rows, nodes, lower_bounds)
            )
        order = np.lexsort((lower_bounds, rows))
        return rows[order], nodes[order]

    def floors(
        self, points: np.ndarray, nodes: np.ndarray, metric: Metric
    ) -> np.ndarray:
        """Return a lower bound on the cost from each point to its node's bounding box, or NaN if the box is empty."""
        non_empty = self.low[nodes, 0] <= self.high[nodes, 0]
        lower_bounds = np.where(non_empty, -np.inf, np.nan)
        if metric.floor:
            nodes = nodes[non_empty]
            lower_bounds[non_empty] = metric.floor(
                points[non_empty], self.low[nodes], self.high[nodes]
            )
        return lower_bounds


def pad_radii(radii: np.ndarray) -> np.ndarray:
    """Add a tolerance to the radii to include costs that fall within them only after rounding."""
    return radii + 10.0**-DECIMALS * (1 + np.abs(radii))


class LeafIndex(NamedTuple):
    """A spatial index over one task's items: the bounding ``boxes`` and the sorted item indices of each leaf."""

    boxes: BoundingBoxes
    members: dict[int, np.ndarray]

    @classmethod
    def of(cls, points: np.ndarray, leaf_size: int) -> LeafIndex:
        """Build an index by partitioning the item coordinates into leaves of at most about ``leaf_size`` rows."""
        levels = max(1, math.ceil(math.log2(len(points) / leaf_size)))
        sample = points[:: max(1, leaf_size // _SAMPLE_PER_LEAF)]
        members = _group_by_leaf(
            np.arange(len(points)),
            SplitTree.from_sample(sample, levels).region_of(points),
        )
        bounds = (
            np.array([agg_fn(points[indices], axis=0) for indices in members.values()])
            for agg_fn in (np.min, np.max)
        )
        return cls(
            BoundingBoxes.from_leaves(np.array(list(members)), *bounds, levels), members
        )

    def nearest(
        self,
        points: np.ndarray,
        k_per_query: np.ndarray,
        radii: np.ndarray,
        metric: Metric,
        scan_fn: ScanFunction,
    ) -> Hits:
        """Find each query's k nearest items within its radius, pruning leaves that cannot contain one."""
        radii, empty_hits = radii.copy(), (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0),
        )

        def scan_leaves(hits: Hits, queries: np.ndarray, leaves: np.ndarray) -> Hits:
            results = [hits]
            for leaf, leaf_queries in _group_by_leaf(queries, leaves).items():
                rows, columns, costs = scan_fn(leaf_queries, self.members[leaf])
                in_radius = costs <= radii[leaf_queries[rows]]
                results.append(
                    (
                        leaf_queries[rows[in_radius]],
                        self.members[leaf][columns[in_radius]],
                        costs[in_radius],
                    )
                )
            rows, columns, costs = map(np.concatenate, zip(*results))
            top_indices = top_k_per_row(rows, k_per_query[rows], costs, columns)
            rows = rows[top_indices]
            columns = columns[top_indices]
            costs = costs[top_indices]
            is_kth = (
                np.arange(len(rows)) - np.searchsorted(rows, rows)
                == k_per_query[rows] - 1
            )
            radii[rows[is_kth]] = costs[is_kth]
            return rows, columns, costs

        best_leaves = self.boxes.most_promising(points, metric)
        results = []
        seed_leaves = np.where(np.isinf(radii), best_leaves, 0)
        for batch in np.array_split(
            np.argsort(best_leaves),
            (len(points) << self.boxes.levels) // _VISIT_BATCH_SIZE + 1,
        ):
            unbounded = batch[seed_leaves[batch] > 0]
            hits = scan_leaves(empty_hits, unbounded, seed_leaves[unbounded])
            rows, leaves = self.boxes.within(
                points[batch], pad_radii(radii[batch]), metric
            )
            round_ids = np.digitize(
                np.arange(len(rows)) - np.searchsorted(rows, rows), _SEARCH_ROUND_ENDS
            )
            rows = batch[rows]
            for round_id in np.unique(round_ids):
                pending = np.flatnonzero(
                    (round_ids == round_id) & (leaves != seed_leaves[rows])
                )
                pending = pending[
                    self.boxes.floors(points[rows[pending]], leaves[pending], metric)
                    <= pad_radii(radii[rows[pending]])
                ]
                hits = scan_leaves(hits, rows[pending], leaves[pending])
            results.append(hits)
        return tuple(map(np.concatenate, zip(*results)))


def _group_by_leaf(rows: np.ndarray, leaves: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(leaves, kind="stable")
    starts = run_starts(leaves[order])
    return dict(zip(leaves[order[starts]].tolist(), np.split(rows[order], starts[1:])))
