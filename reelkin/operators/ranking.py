"""Skew-resistant top-N and row numbering that avoid processing an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from reelkin.scratch import stage

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33
# Up to this rank, Spark applies a window's group limit before the shuffle.
MAX_MAP_SIDE_RANK = 1000


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int | Column
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based ``rank``.

    With a constant limit, Spark trims each group on the map side, so a hot key shuffles only
    ``limit`` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def top_n_per_group_unbounded(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int | Column
) -> DataFrame:
    """Like :func:`top_n_per_group`, for limits that may be very large or vary by group. The order must have no ties.

    Groups with small limits are trimmed on the map side. The rest are ranked with a distributed sort.
    """
    if isinstance(limit, int) and limit <= MAX_MAP_SIDE_RANK:
        return top_n_per_group(df, group_cols, order_by, limit)
    df = stage(df)
    is_large_limit = lit(limit) > MAX_MAP_SIDE_RANK
    ranked = top_n_per_group(
        df.filter(~is_large_limit), group_cols, order_by, MAX_MAP_SIDE_RANK
    )
    large_limit_df = df.filter(is_large_limit)
    if not large_limit_df.isEmpty():
        numbered = add_group_row_numbers(
            large_limit_df.withColumn("_group", struct(*group_cols)),
            "_group",
            order_by,
            "rank",
        )
        ranked = ranked.unionByName(
            numbered.withColumn("rank", (col("rank") + 1).cast("int")).drop("_group")
        )
    return ranked.filter(col("rank") <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def add_ordered_ids(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add stable, monotonically increasing ids, which may have gaps. The order must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return stage(sorted_df.withColumn(output_col, monotonically_increasing_id()))


def add_row_numbers(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add consecutive 0-based row numbers. The order must have no ties.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are collected.
    """
    with_ids = add_ordered_ids(df, order_by, output_col)
    (offset,) = _compute_partition_offsets(
        with_ids, shiftright(output_col, _ROW_OFFSET_BITS).cast("int"), [count("*")]
    )
    return with_ids.withColumn(
        output_col, offset + col(output_col).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    )


def add_group_row_numbers(
    df: DataFrame, group_col: str, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add 0-based row numbers within each group. Large groups can span multiple tasks."""
    numbered = add_row_numbers(df, [group_col, *order_by], output_col)
    group_offsets = stage(
        numbered.groupBy(group_col).agg(F.min(output_col).alias("_first"))
    )
    return (
        numbered.join(group_offsets, group_col)
        .withColumn(output_col, col(output_col) - col("_first"))
        .drop("_first")
    )


def add_running_totals(df: DataFrame, order_by: SortOrder, **columns: str) -> DataFrame:
    """Add running totals of integer columns, e.g. ``running_total="amount"``, using one window per range partition."""
    partitioned = stage(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    sums = [F.sum(column) for column in columns.values()]
    window = Window.partitionBy("_range").orderBy(*order_by)
    offsets = _compute_partition_offsets(partitioned, col("_range"), sums)
    totals = {
        name: offset + total.over(window)
        for name, offset, total in zip(columns, offsets, sums)
    }
    return partitioned.withColumns(totals).drop("_range")


def _compute_partition_offsets(
    df: DataFrame, partition_id: Column, aggregates: Sequence[Column]
) -> list[Column]:
    """For each aggregate, return a column with its sum over all partitions preceding the row's partition."""
    totals = {
        index: values
        for index, *values in df.groupBy(partition_id).agg(*aggregates).collect()
    }
    preceding = [
        totals.get(index, [0] * len(aggregates))
        for index in range(max(totals, default=0))
    ]
    offsets = (
        accumulate((values[i] for values in preceding), initial=0)
        for i in range(len(aggregates))
    )
    return [
        expr(f"array({', '.join(f'{value}L' for value in values)})")[partition_id]
        for values in offsets
    ]
