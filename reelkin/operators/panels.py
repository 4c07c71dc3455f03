"""Repeated multiplication by the rating matrix, for iterative jobs.

With ``M`` the sparse title-by-user matrix, the decomposition, the random walk and the bias model all
repeatedly multiply a few dense per-title columns by ``M M^T``. A :class:`BlockMatrix` holds these columns
as named dense blocks. ``M M^T`` itself, which pairs all titles of each user, is never materialized, and
neither ratings nor per-user data are ever collected to the driver.

The entries are partitioned by user once and cached as sparse blocks. If an iteration's dense blocks fit its
memory limit, each multiplication broadcasts one of them. Otherwise they are partitioned by title: each user
partition receives only the rows for its own titles, and only small inner products are collected.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod
from pyspark.sql.types import DataType

from reelkin.functions.vectors import weighted_sum
from reelkin.kernels.arrays import (
    from_matrix,
    with_memory_release,
    run_starts,
    to_matrix,
)
from reelkin.kernels.sheets import (
    SparseBlock,
    split_sparse_block,
    make_sparse_block,
    multiply_sparse_blocks,
)
from reelkin.operators.tiles import get_parallelism, get_task_count
from reelkin.scratch import resolve_hadoop_path, get_checkpoint_dir, stage
from reelkin.settings import Limits

Blocks = dict[str, np.ndarray]
RowTransform = Callable[[Blocks], Blocks]
BlockAggregator = Callable[[Blocks], np.ndarray]

_MIN_ENTRIES_PER_TASK = 100_000
# Tables up to this size are inlined in the query plans that use them.
_MAX_INLINE_BYTES = 1 << 20
# Maximum blocks an iteration holds at once, including copies, and maximum blocks of partial sums it collects.
_BLOCKS_HELD, _BLOCKS_COLLECTED = 40, 4
# Partitioned blocks are checkpointed after this many multiplications, or at most twice as many if deferred.
_CHECKPOINT_INTERVAL = 8
# Tasks stream sparse blocks one at a time, so a user partition can hold this multiple of the per-task entry limit.
_STACK_HEIGHT = 4
# Number of values per dense block in one chunk of a title partition.
_VALUES_PER_CHUNK = 1 << 15


def sum_weighted_vectors(
    entries: DataFrame, vectors: DataFrame, join_key: str, group_col: str, width: int
) -> DataFrame:
    """Join entries to vectors on ``join_key`` and sum ``value * features`` per ``group_col``."""
    joined = entries.join(vectors.select(join_key, "features"), join_key)
    return joined.groupBy(group_col).agg(
        weighted_sum("features", "value", width).alias("features")
    )


class BlockMatrix(ABC):
    """Named dense blocks with one row per title. Methods never modify the matrix in place."""

    @abstractmethod
    def update(self, transform: RowTransform) -> BlockMatrix:
        """Add or replace blocks using ``transform``, which must process each title's row independently."""

    @abstractmethod
    def fold(self, aggregate: BlockAggregator, combine: np.ufunc) -> np.ndarray:
        """Compute a small aggregate for each chunk of rows and reduce the results with ``combine``."""

    @abstractmethod
    def multiply(self, source: str, target: str, narrow: bool = True) -> BlockMatrix:
        """Set ``target`` to ``M M^T source``. A due checkpoint is deferred until the blocks are ``narrow``."""

    @abstractmethod
    def to_frame(self, name: str) -> DataFrame:
        """Return the titles the matrix was opened with, plus the named block as an array column."""

    def inner(self, left: str, right: str) -> np.ndarray:
        """Return the small matrix product ``left^T right``."""
        return self.fold(lambda blocks: blocks[left].T @ blocks[right], np.add)


@contextmanager
def open_panel(
    entries: DataFrame, titles: DataFrame, block: str, width: int
) -> Iterator[BlockMatrix]:
    """Open a :class:`BlockMatrix` over ``entries(user_id, title_id, value)``.

    ``titles`` has one numeric row per title in ``entries``, with ``title_id``, its entry count
    ``n_cells``, and an array column ``block`` of the given ``width`` that becomes the initial block.
    """
    spark = entries.sparkSession
    limits = Limits.of(spark)
    n_titles, n_entries = titles.agg(count("*"), F.sum("n_cells")).first()
    n_entry_parts = _get_partition_count(spark, n_entries or 0)
    entries = entries.select("user_id", "title_id", "value").repartition(
        n_entry_parts, "user_id"
    )
    if 8 * n_titles * (width + len(titles.columns)) > _get_max_block_bytes(limits):
        n_title_parts = get_task_count(
            spark,
            n_titles * width,
            _MIN_ENTRIES_PER_TASK,
            max(limits.task_entries // 8, 16 * width),
        )
        with _PartitionedBlockMatrix.open(
            entries, titles, block, width, n_title_parts, n_entry_parts
        ) as matrix:
            yield matrix
        return
    table = titles.toArrow().sort_by("title_id")
    blocks = {block: to_matrix(table[block]) if n_titles else np.zeros((0, width))}
    title_ids_bc = spark.sparkContext.broadcast(table["title_id"].to_numpy())

    def build_sparse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[SparseBlock]:
        user_ids, title_ids, indices, values = _build_entry_arrays(batches)
        return split_sparse_block(
            make_sparse_block(
                user_ids,
                np.searchsorted(title_ids_bc.value, title_ids)[indices],
                values,
            )
        )

    sparse_rdd = _map_arrow_partitions(entries, build_sparse_blocks).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield _BroadcastBlockMatrix(
            spark, _coalesce_partitions(sparse_rdd), table.drop_columns(block), blocks
        )
    finally:
        _cleanup_shuffles([sparse_rdd])
        sparse_rdd.unpersist()


def repartition_by_user(entries: DataFrame, titles: DataFrame) -> DataFrame:
    """Partition entries as :func:`open_panel` would for these titles, so per-user steps share its shuffle."""
    n_entries = titles.agg(F.sum("n_cells")).first()[0] or 0
    return entries.repartition(
        _get_partition_count(entries.sparkSession, n_entries), "user_id"
    )


def _get_partition_count(spark: SparkSession, n_entries: int) -> int:
    return get_task_count(
        spark, n_entries, _MIN_ENTRIES_PER_TASK, Limits.of(spark).task_entries
    )


def _get_max_block_bytes(limits: Limits) -> int:
    return min(limits.broadcast_bytes, limits.iteration_bytes // _BLOCKS_HELD)


@dataclass(frozen=True)
class _BroadcastBlockMatrix(BlockMatrix):
    """Dense blocks known to fit on the driver, broadcast for each multiplication.

    ``sheets`` holds the cached sparse blocks. It is an RDD because each pass is plain per-partition
    array arithmetic that gains nothing from query planning.
    """

    spark: SparkSession
    sheets: RDD
    titles: pa.Table
    blocks: Blocks

    def update(self, transform: RowTransform) -> BlockMatrix:
        return replace(self, blocks=self.blocks | transform(self.blocks))

    def fold(self, aggregate: BlockAggregator, combine: np.ufunc) -> np.ndarray:
        return aggregate(self.blocks)

    def multiply(self, source: str, target: str, narrow: bool = True) -> BlockMatrix:
        block = self.blocks[source]
        columns_bc = self.spark.sparkContext.broadcast(np.ascontiguousarray(block.T))
        sums = self.sheets.mapPartitions(
            lambda partition: enumerate(
                multiply_sparse_blocks(partition, columns_bc.value)
            )
        )
        if (
            sums.getNumPartitions() * block.nbytes
            > _BLOCKS_COLLECTED * _get_max_block_bytes(Limits.of(self.spark))
        ):
            sums = sums.reduceByKey(np.add, block.shape[1])
        product = np.zeros(block.shape, order="F")
        for column_index, column in sums.collect():
            product[:, column_index] += column
        columns_bc.destroy()
        return replace(self, blocks=self.blocks | {target: product})

    def to_frame(self, name: str) -> DataFrame:
        table = self.titles.append_column(name, from_matrix(self.blocks[name]))
        df = self.spark.createDataFrame(table)
        return stage(df) if table.nbytes > _MAX_INLINE_BYTES else df


@dataclass(frozen=True)
class _PartitionedBlockMatrix(BlockMatrix):
    """Dense blocks of any size, partitioned by title across the executors. Row transforms are applied lazily.

    ``runs`` holds the title partitions as small chunks of rows, and ``stacks`` holds the user partitions as small
    sparse blocks, so a task loads one at a time. The other RDDs have one element per partition: ``tables`` has a
    title partition's titles, ``homes`` the row indices that each user partition needs from it, and ``spans`` the
    slice that each title partition fills in a user partition. A multiplication therefore shuffles only values,
    not ids. Each task multiplies one user partition by one of ``n_strips`` column slices.

    ``kept`` lists the RDDs cached by the iteration, oldest first, and ``shuffled`` the shuffle output of the
    latest multiplication. ``unsaved`` counts the multiplications since the last checkpoint.
    """

    spark: SparkSession
    stacks: RDD
    spans: RDD
    tables: RDD
    homes: RDD
    runs: RDD
    columns: str
    n_strips: int
    kept: list[RDD]
    shuffled: list[RDD]
    steps: tuple[RowTransform, ...] = ()
    unsaved: int = 0

    @classmethod
    @contextmanager
    def open(
        cls,
        entries: DataFrame,
        titles: DataFrame,
        block: str,
        width: int,
        n_title_parts: int,
        n_entry_parts: int,
    ) -> Iterator[BlockMatrix]:
        spark = entries.sparkSession
        n_user_parts = -(-n_entry_parts // _STACK_HEIGHT)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))

        def build_sparse_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, SparseBlock]]:
            user_ids, title_ids, indices, values = _build_entry_arrays(batches)
            for title_indices, *rest in split_sparse_block(
                make_sparse_block(user_ids, indices, values)
            ):
                encoded = pa.array(title_indices).dictionary_encode()
                yield title_ids[encoded.dictionary.to_numpy()], (
                    encoded.indices.to_numpy(),
                    *rest,
                )

        def group_title_ids(partition: Iterable[tuple]) -> list[dict[int, np.ndarray]]:
            distinct, id_arrays = np.zeros(0, np.int64), map(itemgetter(0), partition)
            while batch := list(islice(id_arrays, 16)):
                distinct = np.sort(np.concatenate([distinct, *batch]))
                distinct = distinct[run_starts(distinct)]
            distinct = distinct[np.argsort(distinct % n_title_parts, kind="stable")]
            return [
                {
                    int(ids[0] % n_title_parts): ids
                    for ids in np.split(distinct, run_starts(distinct % n_title_parts))[
                        1:
                    ]
                }
            ]

        def reindex_titles(partition: Iterator) -> Iterator[SparseBlock]:
            title_ids = np.concatenate(
                [np.zeros(0, np.int64), *next(partition).values()]
            )
            sort_order = np.argsort(title_ids).astype(np.int32)
            sorted_ids = np.sort(title_ids)
            return (
                (sort_order[np.searchsorted(sorted_ids, ids)][indices], *rest)
                for ids, (indices, *rest) in partition
            )

        def compute_spans(ids_by_part: dict[int, np.ndarray]) -> dict[int, slice]:
            offsets = np.cumsum([0, *map(len, ids_by_part.values())]).tolist()
            return {
                title_part: slice(*bounds)
                for title_part, bounds in zip(ids_by_part, pairwise(offsets))
            }

        def build_title_table(batches: Iterator[pa.RecordBatch]) -> list[tuple]:
            if not (batch_list := list(batches)):
                return [(np.zeros(0, np.int64), np.zeros((0, width)), None)]
            table = pa.Table.from_batches(batch_list).sort_by("title_id")
            return [
                (
                    table["title_id"].to_numpy(),
                    to_matrix(table[block]),
                    pickle.dumps(table.drop_columns(block)),
                )
            ]

        def build_routes(partition: Iterator) -> list[dict[int, np.ndarray]]:
            title_ids = next(partition)[0]
            return [
                {
                    user_part: np.searchsorted(title_ids, ids).astype(np.int32)
                    for user_part, ids in partition
                }
            ]

        def split_into_chunks(table: tuple) -> list[Blocks]:
            return [
                {block: rows}
                for rows in np.array_split(
                    table[1], table[1].size // _VALUES_PER_CHUNK + 1
                )
            ]

        def key_by_title_part(
            user_part: int, partition: Iterable[dict]
        ) -> Iterator[tuple]:
            return (
                (title_part, (user_part, ids))
                for ids_by_part in partition
                for title_part, ids in ids_by_part.items()
            )

        sparse_rdd = _persist(_map_arrow_partitions(entries, build_sparse_blocks))
        grouped = _shuffle_to_partitions(
            n_user_parts,
            sparse_rdd.mapPartitionsWithIndex(lambda i, it: enumerate(it, i)),
        )
        required_ids = _persist(grouped.mapPartitions(group_title_ids, True))
        reindexed = _persist(
            _combine_copartitioned(reindex_titles, required_ids, grouped)
        )
        spans = _persist(required_ids.map(compute_spans, True))
        partitioned_titles = titles.repartitionById(
            n_title_parts, pmod("title_id", lit(n_title_parts)).cast("int")
        )
        keyed_tables = _map_arrow_partitions(
            partitioned_titles, build_title_table
        ).mapPartitionsWithIndex(lambda i, it: enumerate(it, i))
        tables = _persist(_shuffle_to_partitions(n_title_parts, keyed_tables))
        routes = _persist(
            _combine_copartitioned(
                build_routes,
                tables,
                _shuffle_to_partitions(
                    n_title_parts,
                    required_ids.mapPartitionsWithIndex(key_by_title_part),
                ),
            )
        )
        chunks = tables.flatMap(split_into_chunks, True)
        title_schema = titles.drop(block).schema.toDDL()
        cached = []
        shuffled = []
        try:
            sparse_rdd.count()
            _cleanup_shuffles([sparse_rdd])
            title_counts = required_ids.map(
                lambda ids_by_part: sum(map(len, ids_by_part.values()))
            )
            max_titles = (
                title_counts.union(reindexed.map(lambda _: 0))
                .union(routes.map(lambda _: 0))
                .max()
            )
            _cleanup_shuffles([reindexed, tables, routes])
            sparse_rdd.unpersist()
            min_slices = -(
                -max_titles * width // (_STACK_HEIGHT * Limits.of(spark).task_entries)
            )
            n_slices = min(
                width,
                max(
                    min_slices,
                    -(-min(n_entry_parts, get_parallelism(spark)) // n_user_parts),
                ),
            )
            yield cls(
                spark,
                reindexed,
                spans,
                tables,
                routes,
                chunks,
                title_schema,
                n_slices,
                cached,
                shuffled,
            )
        finally:
            _cleanup_shuffles(shuffled)
            for rdd in (
                *cached,
                routes,
                tables,
                spans,
                reindexed,
                required_ids,
                sparse_rdd,
            ):
                _release_rdd(spark, rdd)

    def update(self, transform: RowTransform) -> BlockMatrix:
        return replace(self, steps=(*self.steps, transform))

    def fold(self, aggregate: BlockAggregator, combine: np.ufunc) -> np.ndarray:
        partial_results = self.runs.map(self._settle()).map(aggregate)
        return partial_results.treeReduce(
            combine, depth=1 + (self.runs.getNumPartitions() > 256)
        )

    def multiply(self, source: str, target: str, narrow: bool = True) -> BlockMatrix:
        apply_transforms = self._settle()
        n_slices = self.n_strips
        n_user_parts = self.stacks.getNumPartitions()

        def scatter_rows(
            slice_index: int, title_part: int, partition: Iterator
        ) -> Iterator[tuple]:
            routes, rows = partition
            columns = np.ascontiguousarray(
                np.array_split(rows.T, n_slices)[slice_index]
            )
            return (
                (user_part, (title_part, columns.take(indices, axis=1)))
                for user_part, indices in routes.items()
            )

        def multiply_partition(
            slice_index: int, user_part: int, partition: Iterator
        ) -> Iterator[tuple]:
            spans = next(partition)
            inputs = dict(islice(partition, len(spans)))
            sums = multiply_sparse_blocks(
                partition,
                np.hstack(
                    [inputs.pop(title_part) for title_part in spans]
                    or [np.zeros((0, 0))]
                ),
            )
            return (
                (title_part, ((user_part, slice_index), sums[:, span]))
                for title_part, span in spans.items()
            )

        def merge_partial_sums(partition: Iterator) -> Iterator[Blocks]:
            routes = next(partition)
            product = np.zeros_like(next(partition))
            sums = dict(islice(partition, len(routes) * n_slices))
            for user_part in sorted(routes):
                product[routes[user_part]] += np.vstack(
                    [sums.pop((user_part, i)) for i in range(n_slices)]
                ).T
            for blocks in map(apply_transforms, partition):
                rows, product = np.split(product, [len(blocks[source])])
                yield blocks | {target: rows}

        def multiply_slice(slice_index: int) -> RDD:
            scattered = _shuffle_to_partitions(
                n_user_parts,
                self.homes.union(source_rdd).mapPartitionsWithIndex(
                    partial(scatter_rows, slice_index)
                ),
            )
            return (
                self.spans.union(scattered)
                .union(self.stacks)
                .mapPartitionsWithIndex(partial(multiply_partition, slice_index))
            )

        source_rdd = _persist(self._whole_runs(source))
        partial_sums = _shuffle_to_partitions(
            self.runs.getNumPartitions(), *map(multiply_slice, range(n_slices))
        )
        chunks = _persist(
            _combine_copartitioned(
                merge_partial_sums, self.homes, source_rdd, partial_sums, self.runs
            )
        )
        self._retire()
        self.kept.extend([source_rdd, chunks])
        self.shuffled.append(partial_sums)
        if checkpoint_due := self.unsaved + 1 >= _CHECKPOINT_INTERVAL * (
            1 if narrow else 2
        ):
            chunks.checkpoint()
        return replace(
            self,
            runs=chunks,
            steps=(),
            unsaved=0 if checkpoint_due else self.unsaved + 1,
        )

    def to_frame(self, name: str) -> DataFrame:
        def serialize(partition: Iterator) -> list[tuple[bytes, bytes]]:
            (_, _, table), rows = partition
            return [(table, pickle.dumps(rows))] if table else []

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for record in (record for batch in batches for record in batch.to_pylist()):
                table, rows = map(pickle.loads, record.values())
                yield from table.append_column(name, from_matrix(rows)).to_batches()

        serialized_rdd = _combine_copartitioned(
            serialize, self.tables, self._whole_runs(name)
        )
        serialized_df = self.spark.createDataFrame(
            serialized_rdd, "titles binary, block binary"
        )
        return stage(
            serialized_df.mapInArrow(
                deserialize, f"{self.columns}, {name} array<double>"
            )
        )

    def _settle(self) -> RowTransform:
        return partial(
            reduce, lambda blocks, transform: blocks | transform(blocks), self.steps
        )

    def _whole_runs(self, name: str) -> RDD:
        """Return the named block as one matrix per title partition."""
        apply_transforms = self._settle()
        return self.runs.mapPartitions(
            lambda chunks: [
                np.vstack([apply_transforms(chunk)[name] for chunk in chunks])
            ],
            True,
        )

    def _retire(self) -> None:
        """Release the inputs of the latest state. If that state is lost, Spark recomputes it from the last checkpoint."""
        if not self.kept:
            return
        *earlier, latest = self.kept
        _cleanup_shuffles(self.shuffled)
        if latest.isCheckpointed():
            for stale_rdd in earlier:
                _release_rdd(self.spark, stale_rdd)
            del self.kept[:-1]
        for stale_rdd in earlier[-2:]:
            stale_rdd.unpersist()


def _shuffle_to_partitions(n_partitions: int, *rdds: RDD) -> RDD:
    """Shuffle each ``(key, value)`` pair to partition ``key % n_partitions`` and return the values.

    Each RDD is shuffled separately, because shuffling their union would need one more Python worker per core.
    """
    partitioned = (rdd.partitionBy(n_partitions, int) for rdd in rdds)
    return _combine_copartitioned(partial(map, itemgetter(1)), *partitioned)


def _combine_copartitioned(combine: Callable[[Iterator], Iterable], *rdds: RDD) -> RDD:
    """Combine co-partitioned RDDs. Their union preserves partitioning, so ``combine`` sees each RDD's elements in order."""
    return reduce(RDD.union, rdds).mapPartitions(with_memory_release(combine), True)


def _persist(rdd: RDD) -> RDD:
    return rdd.persist(StorageLevel.MEMORY_AND_DISK)


def _cleanup_shuffles(rdds: list[RDD]) -> None:
    """Remove the shuffle files between each RDD and its cached ancestors, and empty the list."""
    while rdds:
        rdds.pop().cleanShuffleDependencies(blocking=True)


def _release_rdd(spark: SparkSession, rdd: RDD) -> None:
    """Unpersist an RDD created by this module and delete its checkpoint, if any."""
    rdd.unpersist()
    if checkpoint_dir := rdd.getCheckpointFile():
        fs, path = resolve_hadoop_path(spark, checkpoint_dir)
        fs.delete(path, True)


def _build_entry_arrays(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """Return a partition's user ids, sorted distinct title ids, each entry's index into those titles, and values.

    A single user cannot overload the partition, since each has at most one entry per title.
    """
    schema = pa.schema(
        {"user_id": pa.int64(), "title_id": pa.int64(), "value": pa.float64()}
    )
    user_ids, title_ids, values = pa.Table.from_batches(
        (batch.cast(schema) for batch in batches), schema
    )
    title_ids = title_ids.combine_chunks().dictionary_encode()
    distinct_ids, inverse = np.unique(
        title_ids.dictionary.to_numpy(), return_inverse=True
    )
    return (
        user_ids.to_numpy(),
        distinct_ids,
        inverse.astype(np.int32)[title_ids.indices.to_numpy()],
        values.to_numpy(),
    )


def _map_arrow_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable]
) -> RDD:
    """Apply ``func`` to each partition's Arrow batches and return the resulting Python objects as an RDD."""

    def pickle_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"pickled": [pickle.dumps(result)]})
            for result in func(batches)
        )

    return df.mapInArrow(with_memory_release(pickle_results), "pickled binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )


def _coalesce_partitions(rdd: RDD) -> RDD:
    """Coalesce to at most two partitions per core, since each task emits a full block of partial sums."""
    max_partitions = 2 * rdd.context.defaultParallelism
    return (
        rdd.coalesce(max_partitions) if rdd.getNumPartitions() > max_partitions else rdd
    )
