"""Spatial partitioning of vectors, and routing of queries to candidate regions."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelkin.kernels.arrays import from_matrix, run_starts, to_matrix
from reelkin.kernels.metrics import Metric
from reelkin.kernels.regions import BoundingBoxes, SplitTree, pad_radii
from reelkin.operators.tiles import (
    get_schema_string,
    map_arrow_tables,
    repartition_evenly,
)
from reelkin.scratch import stage
from reelkin.settings import Limits

_SAMPLES_PER_REGION = 64
_MAX_PROBES_PER_BATCH = 1 << 17
_PROBE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class RegionIndex:
    """A spatial index: ``items`` with their region id in ``block``, and the regions' bounding ``boxes``.

    ``largest`` is the size of the largest region. A task processes up to ``task_rows`` of a region's items.
    Broadcasts hold plain tuples so that executors can deserialize them without this package.
    """

    items: DataFrame
    boxes: Broadcast
    largest: int
    task_rows: int

    @classmethod
    def of(cls, items: DataFrame, metric: Metric, coarse: bool = False) -> RegionIndex:
        """Partition a non-empty table into regions of about half a tile, by position under ``metric``.

        ``coarse`` regions are as large as a table that is searched exhaustively, which reduces query fan-out.
        The sample and the bounding boxes are sized to fit the broadcast limit. Once that limit caps the
        number of regions, each region grows instead and is searched as several tiles.
        """
        sc = items.sparkSession.sparkContext
        limits = Limits.of(items.sparkSession)
        n_items = items.count()
        width = metric.positions(items.limit(1).toArrow()).shape[1]
        max_points = max(limits.broadcast_bytes // (8 * width), 16)
        task_rows = max(
            limits.tile_rows,
            (
                min(2 * limits.broadcast_rows, limits.task_entries // width)
                if coarse
                else 0
            ),
        )
        levels = min(
            math.ceil(math.log2(max(2 * n_items / task_rows, 2))),
            int(math.log2(max_points / 4)),
        )
        fraction = min(_SAMPLES_PER_REGION << levels, max_points, n_items) / n_items
        sample = items.sample(fraction, seed=1).toArrow()
        points = metric.positions(sample) if sample.num_rows else np.zeros((1, width))
        tree_bc = sc.broadcast(tuple(SplitTree.from_sample(points, levels)))

        def assign_regions(batch: pa.Table) -> pa.Table:
            regions = SplitTree(*tree_bc.value).region_of(metric.positions(batch))
            return batch.append_column("block", pa.array(regions))

        assigned = stage(
            map_arrow_tables(
                items,
                assign_regions,
                f"{get_schema_string(items, items.columns)}, block bigint",
            )
        )
        leaves = _compute_bounding_boxes(assigned, metric, width).toArrow()
        corners = to_matrix(leaves["low"]), to_matrix(leaves["high"])
        boxes = BoundingBoxes.from_leaves(leaves["block"].to_numpy(), *corners, levels)
        return cls(
            assigned,
            sc.broadcast(tuple(boxes)),
            max(leaves["size"].to_pylist()),
            task_rows,
        )

    def first_visits(self, probes: DataFrame, metric: Metric) -> DataFrame:
        """Add each probe's best candidate region as ``block``."""
        boxes = self.boxes

        def route(batch: pa.Table) -> pa.Table:
            regions = BoundingBoxes(*boxes.value).most_promising(
                metric.positions(batch), metric
            )
            return batch.append_column("block", pa.array(regions))

        return stage(
            map_arrow_tables(
                probes,
                route,
                f"{get_schema_string(probes, probes.columns)}, block bigint",
            )
        )

    def waves(self) -> Iterator[range]:
        """Yield exponentially growing index ranges that together cover any probe's list of candidate regions."""
        start, stop = 0, _PROBE_GROWTH_FACTOR
        while start < 1 << BoundingBoxes(*self.boxes.value).levels:
            yield range(start, stop)
            start, stop = stop, stop * _PROBE_GROWTH_FACTOR

    def further_visits(
        self, probes: DataFrame, metric: Metric, radius_factor: float, rank_range: range
    ) -> DataFrame:
        """Route each probe to the other regions in ``rank_range`` that may hold an item within its ``radius``.

        A smaller radius only truncates a probe's candidate list, so the radius may change between rounds.
        A ``radius_factor`` below 1 shrinks the radius by that factor, towards the cost of a perfect match.
        """
        boxes = self.boxes

        def route(batch: pa.Table) -> pa.Table:
            points = metric.positions(batch)
            radii = batch["radius"].to_numpy()
            if radius_factor < 1 and metric.floor:
                radii = radius_factor * radii + (1 - radius_factor) * metric.floor(
                    points, points, points
                )
            rows, regions = BoundingBoxes(*boxes.value).within(
                points, pad_radii(radii), metric
            )
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
            mask = (
                (rank_range.start <= ranks)
                & (ranks < rank_range.stop)
                & (regions != batch["block"].to_numpy()[rows])
            )
            return batch.take(rows[mask]).set_column(
                batch.column_names.index("block"), "block", [regions[mask]]
            )

        batch_rows = max(
            16, _MAX_PROBES_PER_BATCH >> BoundingBoxes(*boxes.value).levels
        )
        return stage(
            map_arrow_tables(
                repartition_evenly(probes),
                route,
                get_schema_string(probes, probes.columns),
                batch_rows,
            )
        )


def _compute_bounding_boxes(items: DataFrame, metric: Metric, width: int) -> DataFrame:
    """Return each block's ``size`` and the ``low`` and ``high`` corners of its bounding box."""

    def aggregate_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("block")
        points = metric.positions(batch)
        starts = run_starts(batch["block"].to_numpy())
        low, high = (
            from_matrix(ufunc.reduceat(points, starts))
            for ufunc in (np.minimum, np.maximum)
        )
        sizes = np.diff(starts, append=batch.num_rows)
        return pa.table(
            {
                "block": batch["block"].take(starts),
                "size": sizes,
                "low": low,
                "high": high,
            }
        )

    corners = [
        expr(
            f"array({', '.join(f'{agg_func}({name}[{axis}])' for axis in range(width))}) AS {name}"
        )
        for name, agg_func in (("low", "min"), ("high", "max"))
    ]
    partial_boxes = map_arrow_tables(
        items,
        aggregate_batch,
        "block bigint, size bigint, low array<double>, high array<double>",
    )
    return partial_boxes.groupBy("block").agg(F.sum("size").alias("size"), *corners)
