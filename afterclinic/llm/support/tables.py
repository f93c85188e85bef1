"""Intermediate tables materialized in shared storage so that they survive executor loss."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from afterclinic.sources.workspace import new_scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FAST_ZSTD_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at Spark's bucket limit."""
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(shuffle_partitions(spark), max_buckets)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet directory, in shared storage by default, and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with _eager_shuffle_cleanup(spark):
        df.write.options(**_FAST_ZSTD_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_bucketed(
    df: DataFrame, key: str, num_buckets: int, path: str | None = None
) -> DataFrame:
    """Like `store`, but bucketed so that joins and aggregations on `key` avoid a shuffle."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with _temporary_external_table(spark) as table_name, _eager_shuffle_cleanup(spark):
        writer = df.write.bucketBy(num_buckets, key)
        writer.saveAsTable(
            table_name, format="parquet", path=path, **_FAST_ZSTD_OPTIONS
        )
    return open_bucketed(spark, path, df.schema, key, num_buckets)


def open_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a directory written by `store_bucketed` in this or another application."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def write_json(spark: SparkSession, path: str, values: dict[str, Any]) -> None:
    """Write a small dict of model values as JSON to a new directory on any Spark-writable storage."""
    spark.range(1, numPartitions=1).select(lit(json.dumps(values))).write.text(path)


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a dict written by `write_json`."""
    return json.loads(spark.read.text(path).first().value)


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit, keeping its files.

    A table is needed because Spark stores bucketing metadata only in the catalog.
    """
    table_name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write ends, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
