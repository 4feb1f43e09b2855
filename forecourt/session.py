"""Recommended Spark configuration for the jobs. These settings affect speed and memory use, but never results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Runtime settings that can be applied to an existing session.
TUNING_CONFIG = {
    # Lookup tables too large to broadcast fall back to a shuffle join, where popular vehicle models cause skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods. Cleaning a wide table would generate one and run three times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Streaming deduplication keeps state for every vehicle and request seen, which is too much to hold on the heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Defaults for sessions from `build_session`, unless overridden by spark-submit or the caller.
DEFAULT_CONFIG = {
    **TUNING_CONFIG,
    **ROCKSDB_STATE_CONFIG,
    "spark.sql.session.timeZone": "UTC",
}

# Static settings that Spark reads only at startup.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # In local mode the driver heap also holds the rows cached for tree models. Has no effect under spark-submit.
    "spark.driver.memory": "8g",
    # Gradient boosting checkpoints its residuals repeatedly, and only the latest checkpoint is needed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is left to spark-submit."""
    builder = SparkSession.builder.appName("forecourt").config(
        map={**STARTUP_CONFIG, **(options or {})}
    )
    return apply_session_defaults(
        (builder.master(master) if master else builder).getOrCreate(), DEFAULT_CONFIG
    )


def apply_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = TUNING_CONFIG
) -> SparkSession:
    """Apply config defaults to a running session without overriding values that are already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
