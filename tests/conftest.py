"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from reelkin.session import build_session
from tests.made_up import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session with a non-UTC time zone, to verify that no job depends on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark configs, and restore the original values after the test."""
    original_conf = {}

    def set_conf(options: dict) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tight_limits(configure: Callable[[dict], None]) -> None:
    """Lower the size limits so that small tables exercise the partitioned code paths used for large ones."""
    limits = {
        "broadcast_rows": 0,
        "tile_rows": 16,
        "tile_products": 2_000,
        "task_entries": 60,
    }
    configure({f"spark.reelkin.{name}": value for name, value in limits.items()})


@pytest.fixture
def fail_next_write(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Return a function that makes the next write under a path fail, leaving data files but no _SUCCESS marker."""
    original_parquet = DataFrameWriter.parquet
    failing_prefixes = []

    def patched_parquet(writer: DataFrameWriter, path: str) -> None:
        if failing_prefixes and path.startswith(failing_prefixes[0]):
            failing_prefixes.clear()
            original_parquet(
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
                ),
                path,
            )
            raise OSError("stopped for the test")
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", patched_parquet)
    return failing_prefixes.append


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small synthetic tables covering the edge cases and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest provided dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def taste_dir() -> str:
    """Return the directory of a provided dataset large enough to learn user preferences from."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
