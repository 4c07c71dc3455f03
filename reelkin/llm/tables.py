"""Corpus table loading and small DataFrame helpers for joins, broadcasts and sampling."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from reelkin.scratch import resolve_hadoop_path
from reelkin.settings import Limits

# A Parquet file smaller than the default row group size is read by a single task.
_ROW_GROUP_BYTES = 128 << 20
# Upper bound on the size of a row with a few ids and a digest in a broadcast hash table.
_KEY_ROW_BYTES = 256
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    Default-sized batches use off-heap buffers in both the JVM and Python, which executors retain once grown.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "4m")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning across all cores if it is a single small file."""
    location = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(location)
    fs, path = resolve_hadoop_path(spark, location)
    status = fs.getFileStatus(path)
    if status.isFile() and status.getLen() < _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def text_digest() -> Column:
    """Return a 16-byte hash of the ``text`` column for use as a join or grouping key."""
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged table of short keys if its size, estimated by row count, fits the session limit."""
    can_broadcast = (
        keys.count() * _KEY_ROW_BYTES <= Limits.of(keys.sparkSession).broadcast_bytes
    )
    return broadcast(keys) if can_broadcast else keys


def sample_by_hash(df: DataFrame, column: str, size: int) -> DataFrame:
    """Sample at most ``size`` distinct values of a column deterministically by hash.

    A pre-filter keeps about ``2 * size`` rows, so the input to the final task does not grow with the table.
    """
    value_hash = xxhash64(column)
    modulus = max(1, df.count() // (2 * size + 1))
    return (
        df.select(column)
        .filter(value_hash % modulus == 0)
        .dropna()
        .distinct()
        .orderBy(value_hash)
        .limit(size)
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, so that reading it starts no Python worker."""
    records = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(records))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with intermediate columns."""
    return struct(df["*"]).alias("row")
