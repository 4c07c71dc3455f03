"""Helpers for measuring the shuffle disk usage of a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path
from threading import Event

from pyspark.sql import SparkSession


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file. Spark may delete files at any time, so missing ones are skipped."""
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


@contextmanager
def watched_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that collects periodic samples of the total size of shuffle files created within the context."""
    existing_files = get_shuffle_file_sizes(spark)
    samples = []
    stop_event = Event()

    def poll_sizes() -> None:
        stopped = False
        while not stopped:
            stopped = stop_event.wait(0.02)
            samples.append(
                sum(
                    size
                    for file, size in get_shuffle_file_sizes(spark).items()
                    if file not in existing_files
                )
            )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(poll_sizes)
        try:
            yield samples
        finally:
            stop_event.set()
            future.result()
