"""Local Spark session setup. On a cluster, use your own session; no special config is required."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Favor throughput over short GC pauses for batch jobs. Transparent huge pages are Linux-only.
_THROUGHPUT_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
)


def local_session(
    cores: int | None = None, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local session sized for extracts of up to a few gigabytes."""
    cores = cores or os.cpu_count() or 1
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("afterclinic")
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", " ".join(_THROUGHPUT_OPTIONS))
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.sql.shuffle.partitions", cores)
        # The extracts compress about 10:1, so even small files and shuffles are worth splitting.
        .config("spark.sql.files.openCostInBytes", "256k")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        # Per-session class loaders and call-site tracking slow down the planning of short jobs.
        .config("spark.sql.artifact.isolation.enabled", False)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config(map=settings or {})
        .getOrCreate()
    )
