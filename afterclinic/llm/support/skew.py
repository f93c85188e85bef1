"""Salted joins, ranking and sampling for heavily skewed keys.

A group has at most as many salt values as there are shuffle partitions. Its lookup values are
replicated only for the salts that occur, so salting adds no cost for small groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from afterclinic.llm.support.tables import shuffle_partitions, store

# Buckets with at most this many rows are never worth splitting.
_SMALL_BUCKET_ROWS = 1000


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting the keys with a hash of `salt_by`. Scans `df` twice."""
    salted = _add_salt(df, salt_by)
    salts = salted.groupBy(*keys).agg(collect_set("salt").alias("salt"))
    return _join_on_salt(salted, lookup.join(salts, list(keys)), keys, how)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregates: Sequence[Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, keeping groups that satisfy `having`. Scans `df` twice."""
    salted = _add_salt(df, salt_by)
    groups = salted.groupBy(*keys).agg(collect_set("salt").alias("salt"), *aggregates)
    return _join_on_salt(
        salted, groups if having is None else groups.filter(having), keys, "inner"
    )


def with_random_buckets(df: DataFrame, seed: int, *id_cols: str) -> DataFrame:
    """Add a seeded hash of `id_cols` (`draw`) and its range bucket (`stripe`).

    Buckets preserve the hash order, so rankings do not depend on the number of buckets.
    """
    bucket_width = 2**62 // _range_bucket_count(df)
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *id_cols), 2)
    return df.withColumn("draw", row_hash).withColumn(
        "stripe", expr(f"draw div {bucket_width}")
    )


def with_offsets(bucket_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each bucket's `offset`: the total `count` of the preceding buckets in its group."""
    window = Window.partitionBy(*group_cols).orderBy("stripe")
    return bucket_counts.withColumn(
        "offset", F.sum("count").over(window) - col("count")
    )


def with_row_numbers(
    df: DataFrame, offsets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add `turn`, the zero-based row number within each group ordered by `draw`, in one shuffle.

    Duplicate rows have the same hash and can skew a bucket. Buckets with more than twice an even
    share of all rows are therefore split further, which does not affect the row numbers.
    """
    keys, offsets = [*group_cols, "stripe"], store(offsets)
    total, largest = (
        value or 0 for value in offsets.agg(F.sum("count"), F.max("count")).first()
    )
    limit = max(2 * total / _range_bucket_count(df), _SMALL_BUCKET_ROWS)
    unskewed = _number_rows(df, offsets.filter(col("count") <= limit), keys)
    if largest <= limit:
        return unskewed
    return unskewed.unionByName(
        _number_skewed_rows(df, offsets.filter(col("count") > limit), keys)
    )


def seeded_sample(df: DataFrame, size: int, seed: int, id_col: str) -> DataFrame:
    """Return the `size` rows with the smallest seeded hashes, or all rows if there are fewer.

    Hashes far above the expected cutoff are filtered out first. Otherwise, every task would emit
    its own top `size` rows.
    """
    row_hash = xxhash64(lit(seed), id_col)
    is_candidate = row_hash / 2.0**64 + 0.5 <= (2 * size + 100) / max(df.count(), 1)
    return df.filter(is_candidate).orderBy(row_hash, *df.columns).limit(size)


def _range_bucket_count(df: DataFrame) -> int:
    return 4 * shuffle_partitions(df.sparkSession)


def _number_rows(df: DataFrame, offsets: DataFrame, keys: list[str]) -> DataFrame:
    local_index = row_number().over(Window.partitionBy(keys).orderBy("draw")) - 1
    return df.join(offsets, keys).withColumn("turn", col("offset") + local_index)


def _number_skewed_rows(df: DataFrame, skewed: DataFrame, keys: list[str]) -> DataFrame:
    """Number the rows in the `skewed` buckets. There are under two such buckets per shuffle task."""
    rows = df.join(broadcast(skewed.select(keys)), keys, "left_semi")
    # Duplicates differ only by position, so materialize it before anything depends on it.
    rows = store(
        rows.withColumn("part", monotonically_increasing_id() % _range_bucket_count(df))
    )
    split_keys = [*keys, "draw", "part"]
    splits = (
        rows.groupBy(split_keys)
        .agg(count("*").alias("repeats"))
        .join(broadcast(skewed), keys)
    )
    running_total = F.sum("repeats").over(
        Window.partitionBy(keys).orderBy("draw", "part")
    )
    splits = splits.withColumn("offset", col("offset") + running_total - col("repeats"))
    return _number_rows(rows, splits, split_keys).drop("part", "repeats")


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    num_salts = shuffle_partitions(df.sparkSession)
    return df.withColumn("salt", pmod(xxhash64(salt_by), lit(num_salts)).cast("int"))


def _join_on_salt(
    salted: DataFrame, groups: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    replicated = groups.withColumn("salt", explode("salt"))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")
