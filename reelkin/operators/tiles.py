"""Pairwise comparison of two tables without materializing their cross join.

A comparator takes two Arrow tables and returns only the pairs to keep. It runs against a
broadcast copy of one side if that side's measured size is small enough, and otherwise on
bounded-size tiles co-located by a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, IntegralType, StringType

from reelkin.kernels.arrays import release_memory, with_memory_release
from reelkin.operators.tallies import create_report_df
from reelkin.scratch import stage
from reelkin.settings import Limits

TileComparator = Callable[[pa.Table, pa.Table], pa.Table]

_TILES_PER_TASK, _MOST_TASKS_PER_CORE = 4, 32
# After a tile smaller than this many bytes, the worker retains freed memory for reuse by the next tile.
_LARGE_TILE_THRESHOLD = 1 << 20


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    return spark.sparkContext.defaultParallelism


def get_task_count(
    spark: SparkSession, total_work: float, min_per_task: float, max_per_task: float
) -> int:
    """Return a task count: all cores if each gets ``min_per_task``, and enough that none exceeds ``max_per_task``."""
    return int(
        max(
            1,
            min(get_parallelism(spark), total_work // min_per_task),
            -(-total_work // max_per_task),
        )
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Hash-partition small but compute-intensive rows across all cores."""
    return df.repartition(get_parallelism(df.sparkSession), _row_hash(df))


def map_arrow_tables(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    max_rows: int = 10_000,
) -> DataFrame:
    """Apply ``func`` to the DataFrame in non-empty Arrow tables of at most ``max_rows`` rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, max_rows):
                yield from func(
                    pa.Table.from_batches([batch.slice(start, max_rows)])
                ).to_batches()

    return df.mapInArrow(with_memory_release(process_batches), schema)


def get_schema_string(df: DataFrame, columns: list[str]) -> str:
    """Return the DDL schema string for the given columns."""
    return ", ".join(
        f"`{name}` {df.schema[name].dataType.simpleString()}" for name in columns
    )


def broadcast_if_small(
    df: DataFrame, row_bytes: Column, sort_col: str
) -> Broadcast | None:
    """Broadcast the DataFrame as a sorted Arrow table, or return None if it exceeds the broadcast limits."""
    limits = Limits.of(df.sparkSession)
    n_rows, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    if n_rows > limits.broadcast_rows or (total_bytes or 0) > limits.broadcast_bytes:
        return None
    return df.sparkSession.sparkContext.broadcast(
        df.toArrow().sort_by(sort_col).combine_chunks()
    )


def compare_with_broadcast(
    probes: DataFrame, targets: Broadcast, compare: TileComparator, schema: str
) -> DataFrame:
    """Repartition the probes across all cores and compare each batch with the broadcast targets."""
    if not targets.value.num_rows:
        return create_report_df(probes.sparkSession, [], schema)
    return map_arrow_tables(
        repartition_evenly(probes), lambda batch: compare(batch, targets.value), schema
    )


def compare_in_tiles(
    probes: DataFrame,
    targets: DataFrame,
    compare: TileComparator,
    schema: str,
    tile_rows: int,
    target_rows: int = 0,
) -> DataFrame:
    """Compare the probes and targets that share a ``block``.

    A block with more than ``tile_rows`` rows on either side is salted into a grid of tiles, so each pair
    is compared exactly once and task input stays bounded for any block size. Rows must have distinct ids.
    A larger ``target_rows`` raises the limit for the targets only.
    """

    def count_shards(df: DataFrame, salt_col: str, max_rows: int) -> DataFrame:
        return df.groupBy("block").agg(
            ceil(count("*") / max_rows).alias(f"{salt_col}s")
        )

    target_shards = count_shards(targets, "_column", max(tile_rows, target_rows))
    grid = stage(count_shards(probes, "_row", tile_rows).join(target_shards, "block"))
    n_tiles = grid.agg(F.sum(col("_rows") * col("_columns"))).first()[0] or 0
    # A block's tile ids are consecutive, starting from the block's hash.
    tile_id = F.hash("block") + col("_row") * col("_columns") + col("_column")

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(grid, "block")
            .withColumn(salt_col, pmod(_row_hash(df), col(f"{salt_col}s")))
            .withColumn(
                replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
            )
            .select(tile_id.alias("tile"), *df.columns)
        )

    return cogroup_tiles(
        assign_tiles(probes, "_row", "_column"),
        assign_tiles(targets, "_column", "_row"),
        n_tiles,
        compare,
        schema,
    )


def cogroup_tiles(
    left: DataFrame,
    right: DataFrame,
    n_tiles: int,
    compare: TileComparator,
    schema: str,
) -> DataFrame:
    """Cogroup by ``(block, tile)`` and compare each group that has rows on both sides.

    Tiles are assigned to tasks round-robin by id. They are small but compute-intensive, so adaptive
    partition coalescing would underestimate their cost.
    """
    empty_result = to_arrow_schema(DataType.fromDDL(schema)).empty_table()
    spark = left.sparkSession
    n_tasks = min(
        get_task_count(spark, n_tiles, 1, _TILES_PER_TASK),
        _MOST_TASKS_PER_CORE * get_parallelism(spark),
    )

    def compare_tile(probes: pa.Table, targets: pa.Table) -> pa.Table:
        if not (probes.num_rows and targets.num_rows):
            return empty_result
        matches = compare(probes.combine_chunks(), targets.combine_chunks()).cast(
            empty_result.schema
        )
        if probes.nbytes + targets.nbytes >= _LARGE_TILE_THRESHOLD:
            release_memory()
        return matches

    def group_by_tile(df: DataFrame) -> GroupedData:
        # toDF() assigns new attribute ids, avoiding ambiguous columns when both sides share a source.
        with_task_id = df.toDF(*df.columns).withColumn(
            "_task", pmod("tile", lit(n_tasks)).cast("int")
        )
        return with_task_id.repartitionById(n_tasks, "_task").groupBy(
            "_task", "block", "tile"
        )

    return (
        group_by_tile(left)
        .cogroup(group_by_tile(right))
        .applyInArrow(compare_tile, schema)
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash a row's integer and string columns. Floats are excluded because sums may round differently on task retry."""
    return xxhash64(
        *[
            field.name
            for field in df.schema
            if isinstance(field.dataType, (IntegralType, StringType))
        ]
    )
