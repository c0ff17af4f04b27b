"""SparkSession setup for the CLI and the tests. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Configuration that must be set before the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Analyses in a report share much of their generated code, as do streaming micro-batches. With a single class
    # loader and a large enough codegen cache, each class is compiled only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression takes longer than planning most analyses.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
LOCAL_STARTUP_CONFIG = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Batch jobs benefit more from throughput than from short GC pauses.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
}

# Defaults that spark-submit or the caller can override.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join keys, such as a frequent team or venue, across tasks even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A delivery takes about five bytes in Parquet, so even a small file holds enough rows for several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "64m",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen for stages that exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The JVM's case mappings are faster than ICU's, which also take seconds to load.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# AQE coalesces small shuffle partitions but does not split large ones, so start with a high count on a cluster.
CLUSTER_SHUFFLE_PARTITIONS = 16_000


def build_session(
    local_cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session in local mode with `local_cores` threads if given, otherwise on the spark-submit master."""
    options = dict(STARTUP_CONFIG)
    if local_cores:
        options |= LOCAL_STARTUP_CONFIG
        options |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    spark = (
        SparkSession.builder.appName("creaseline")
        .config(map={**options, **(overrides or {})})
        .getOrCreate()
    )

    spark_conf = spark.sparkContext.getConf()
    defaults = dict(DEFAULT_CONFIG)
    if not is_local(spark) and not spark_conf.contains("spark.sql.shuffle.partitions"):
        defaults["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            CLUSTER_SHUFFLE_PARTITIONS
        )
    for key, value in defaults.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"
