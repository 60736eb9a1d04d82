"""Spark session builder with the recommended settings for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results are the same on any session. These settings only affect performance and resilience.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write a table and its quarantine concurrently instead of sorting the rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Reuse generated code across the repeated stages of iterations and micro-batches.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state retains every event id, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reduce the overhead of building and describing query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("vaultloom").config(map=merged).getOrCreate()
