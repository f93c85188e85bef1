"""Helpers for writing partitioned Parquet datasets."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Output is never read before the write completes, so tasks can safely commit their files directly.
# By default, the driver would move them sequentially at job commit.
COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
# Each open file uses memory, so a task that hits this limit falls back to sorting its remaining rows.
MAX_OPEN_FILES = 24

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_active_writes: Counter[SparkSession] = Counter()
_lock = Lock()


def write_partitioned(
    df: DataFrame, partition_columns: Sequence[str], path: str
) -> None:
    """Write a new Parquet dataset, partitioned by `partition_columns` if any are given.

    Each task keeps one open file per output partition. By default it would sort its rows by
    partition, even if they all belong to the same one, and spill several times its output size.
    """
    with _concurrent_writers(df.sparkSession):
        df.write.partitionBy(*partition_columns).options(
            **COMMITTER_V2_OPTIONS
        ).parquet(path)


@contextmanager
def _concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers, unless the session already sets its own value.

    The setting is session-wide, so it is reference-counted and unset when the last write ends.
    """
    with _lock:
        owns_setting = (
            spark in _active_writes or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)
