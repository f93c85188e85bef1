"""Repartitioning before high-cardinality aggregations.

Spark partially aggregates each file split before the shuffle. A split of the extracts holds
millions of rows, so if few share a grouping key, the task spills them all and still shuffles them
all. Repartitioning first writes the rows to disk once and keeps the aggregation tasks small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright, xxhash64

from afterclinic.operators.joins import estimate_input_bytes

ROWS_PER_TASK = 500_000
# Inputs up to this size are not worth a sampling pass to plan their shuffle.
SMALL_INPUT_BYTES = 8 << 20

# Above this partition count, Spark by default buffers and spills rows during the shuffle write.
_STREAMED_PARTITIONS = 200
# A hot key has over `_HOT_TASKS` tasks' worth of rows, based on a 1-in-`_PROBE_EVERY` sample.
_HOT_TASKS, _PROBE_EVERY = 4, 1_000


def repartition_for_aggregation(
    df: DataFrame, key: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Repartition `df` for an aggregation whose grouping columns include `key`.

    The partition count scales with the row count, capped at the larger of 200 and
    `spark.sql.shuffle.partitions`. Small or skewed inputs are returned unchanged, because partial
    aggregation before the shuffle is the better plan for them.

    Args:
        like: Key columns to sample instead of `df` when it is expensive to recompute. Should have
            about one row per row of `df`.
    """
    keys = df.select(*key) if like is None else like
    spark = df.sparkSession
    if estimate_input_bytes(keys) <= SMALL_INPUT_BYTES:
        return df
    key_counts = (
        keys.sample(1 / _PROBE_EVERY, seed=0).groupBy(xxhash64(*keys.columns)).count()
    )
    sampled_rows, max_key_rows = key_counts.agg(F.sum("count"), F.max("count")).first()
    needed_tasks = math.ceil((sampled_rows or 0) * _PROBE_EVERY / ROWS_PER_TASK)
    max_tasks = max(
        _STREAMED_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    num_tasks = min(max(needed_tasks, spark.sparkContext.defaultParallelism), max_tasks)
    if needed_tasks <= 1 or max_key_rows * num_tasks > _HOT_TASKS * sampled_rows:
        return df
    return df.repartition(num_tasks, *key)


def id_block(column: str) -> Column:
    """Return a partition key that colocates consecutive ids, since ordered rows compress better."""
    return shiftright(column, 10)
