"""Skew-resistant joins between fact and lookup tables.

Lookups such as providers and accounts grow with the organisation, so none is assumed to be small.
Each join checks the lookup's size, broadcasts it if it fits, and otherwise uses a strategy that
avoids sending all rows of a hot key to one task. A lookup must have at most one row per join key.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from afterclinic.sources.workspace import materialize

# Salt buckets for hot keys target 1/SPLITS_PER_TASK of a task's rows, or HOT_KEY_ROWS if larger.
SPLITS_PER_TASK = 16
HOT_KEY_ROWS = 2_000

_MAX_HOT_KEYS = 100_000
# Skip the row count job when the files are this many times smaller than the broadcast threshold.
_BROADCAST_SAFETY_FACTOR = 256


def fits_in_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within `spark.sql.autoBroadcastJoinThreshold`, on disk and as rows.

    Spark estimates by the size of the files, in which a row may take less than a byte. In memory it
    takes at least eight, and eight more for each column.
    """
    size = _estimate_bytes(df)
    limit = _broadcast_threshold(df)
    if size > limit:
        return False
    return (
        size * _BROADCAST_SAFETY_FACTOR <= limit
        or df.count() * 8 * (1 + len(df.columns)) <= limit
    )


def with_shuffle_hint(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an oversized lookup if Spark would otherwise broadcast it."""
    return lookup.hint("merge") if _estimate_fits_broadcast(lookup) else lookup


def estimate_input_bytes(df: DataFrame) -> int:
    """Return Spark's estimate of the total size of the tables that `df` reads."""
    leaves = _optimized_plan(df).collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def with_size_stats(lookup: DataFrame) -> DataFrame:
    """Return the lookup with size statistics accurate enough to decide whether to broadcast it.

    Spark estimates a join's size as the product of its inputs. A join of small tables is therefore
    materialized, so that its size comes from the written files.
    """
    if _estimate_fits_broadcast(lookup):
        return lookup
    return (
        materialize(lookup)
        if estimate_input_bytes(lookup) <= _broadcast_threshold(lookup)
        else lookup
    )


def join_additive(
    facts: DataFrame, lookup: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Inner join a lookup to facts whose additive `measures` the caller will sum.

    If the lookup is too large to broadcast, the facts are pre-aggregated by all other columns. For
    hourly facts, this bounds the rows per join key by the number of hours in the date range.
    If pre-aggregation would barely reduce the row count, prefer `join_lookup`, which shuffles once.
    """
    if fits_in_broadcast(lookup):
        return facts.join(broadcast(lookup), key)
    grain = [column for column in facts.columns if column not in measures]
    return (
        facts.groupBy(grain)
        .agg(*[F.sum(c).alias(c) for c in measures])
        .join(with_shuffle_hint(lookup), key)
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join facts to a lookup (inner, left, semi or anti) without pre-aggregating them.

    If the lookup is too large to broadcast, a scan of just the join key finds the hot keys. Their
    fact rows are salted by source partition and the `spread_by` columns, and their lookup rows are
    replicated for each salt value. `facts` should be cheap to re-read, such as a table scan or a
    checkpoint.
    """
    lookup = with_size_stats(lookup)
    if fits_in_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)
    lookup = with_shuffle_hint(lookup)
    num_salts = _pieces(facts, xxhash64(key), hot_rows)
    if num_salts is None:
        return facts.join(lookup, key, how)
    salt_hash = xxhash64(spark_partition_id(), *spread_by)
    salted = facts.withColumn("salt", pmod(salt_hash, num_salts))
    replicated = lookup.withColumn(
        "salt", explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality."""
    aliases = {key: f"right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _pieces(facts: DataFrame, key_hash: Column, hot_rows: int) -> Column | None:
    """Return the number of salt buckets per key, a power of two, or None if no key is hot."""
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_keys = min(SPLITS_PER_TASK * num_partitions, _MAX_HOT_KEYS)
    sketch = call_function("approx_top_k", key_hash, lit(max_keys), lit(10 * max_keys))
    top_keys, total_rows = facts.agg(sketch, F.count("*")).first()
    bucket_size = max(hot_rows, total_rows / max_keys)
    keys_by_salt_count = defaultdict(list)
    for key, count in top_keys or ():
        if count > bucket_size:
            keys_by_salt_count[2 ** math.ceil(math.log2(count / bucket_size))].append(
                key
            )
    cases = [when(key_hash.isin(keys), n) for n, keys in keys_by_salt_count.items()]
    return coalesce(*cases, lit(1)) if cases else None


def _estimate_fits_broadcast(df: DataFrame) -> bool:
    return _estimate_bytes(df) <= _broadcast_threshold(df)


def _estimate_bytes(df: DataFrame) -> int:
    return _optimized_plan(df).stats().sizeInBytes()


def _optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
