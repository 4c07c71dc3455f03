"""SparkSession factory with defaults tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Split skewed join keys even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Jobs run many short queries; the remaining settings reduce per-query overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_SPARK_CONF` and ``extra_conf`` applied over the cluster config."""
    return (
        SparkSession.builder.appName("reelkin")
        .config(map=DEFAULT_SPARK_CONF | (extra_conf or {}))
        .getOrCreate()
    )
