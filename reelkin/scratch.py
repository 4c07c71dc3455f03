"""Staging of intermediate results in the cluster's shared checkpoint directory.

DataFrames that are read more than once are materialized there as Parquet. This truncates lineage
in a way that survives executor loss. It also gives the planner accurate sizes for broadcast
decisions, and plain scans as join inputs, which adaptive query execution needs to split a skewed key.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, ParamSpec, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")
P = ParamSpec("P")

_MAX_CONCURRENT_JOBS = 4
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Track stage() output: each DataFrame's directory, and the DataFrames of the innermost temporary_stages() block.
_STAGING_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TEMP_TABLES: ContextVar[list[DataFrame] | None] = ContextVar("temporary", default=None)
_RUNNING_CONCURRENTLY = ContextVar("side_by_side", default=False)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelkin-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/reelkin/{name}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back, in its own session or in ``spark`` if given.

    The data is written to a new directory, which is kept until it is released or the application exits.
    """
    spark = spark or rows.sparkSession
    staging_dir = new_folder(spark, "staged")
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(staging_dir)
    fs, path = resolve_hadoop_path(spark, staging_dir)
    fs.deleteOnExit(path)
    staged_df = spark.read.schema(rows.schema).parquet(staging_dir)
    _STAGING_DIRS[staged_df] = staging_dir
    _track_temp_table(staged_df)
    return staged_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of staged DataFrames that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if staging_dir := _STAGING_DIRS.pop(df, None):
            fs, path = resolve_hadoop_path(df.sparkSession, staging_dir)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


@contextmanager
def temporary_stages() -> Iterator[list[DataFrame]]:
    """Release the DataFrames staged inside the block on exit."""
    temp_dfs: list[DataFrame] = []
    token = _TEMP_TABLES.set(temp_dfs)
    try:
        yield temp_dfs
    finally:
        _TEMP_TABLES.reset(token)
        release(*temp_dfs)


@contextmanager
def lasting_stages() -> Iterator[None]:
    """Exempt DataFrames staged inside the block, such as a cached index, from cleanup by any enclosing block."""
    token = _TEMP_TABLES.set(None)
    try:
        yield
    finally:
        _TEMP_TABLES.reset(token)


def staged(build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to stage its result and release any intermediate DataFrames it staged."""

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with temporary_stages() as temp_dfs:
            result_df = build(*args, **kwargs)
            if result_df not in temp_dfs:
                result_df = stage(result_df)
            temp_dfs.remove(result_df)
        _track_temp_table(result_df)
        return result_df

    return wrapper


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files on completion, unless the session already configures this.

    The setting is session-wide and would force plans that run twice to recompute their shuffles, so it is
    unset on exit and is not applied while other threads are building plans.
    """
    should_enable = (
        not _RUNNING_CONCURRENTLY.get()
        and spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
    )
    if should_enable:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if should_enable:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _track_temp_table(df: DataFrame) -> None:
    if (temp_dfs := _TEMP_TABLES.get()) is not None:
        temp_dfs.append(df)


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, stage, dfs)


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""

    def run_action(value: T) -> R:
        _RUNNING_CONCURRENTLY.set(True)
        return action(value)

    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_action), value
            )
            for value in inputs
        ]
        return [future.result() for future in futures]
