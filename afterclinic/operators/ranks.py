"""Exact ranks and percentiles in groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from afterclinic.functions.numeric import zero_if_null
from afterclinic.operators.joins import join_null_safe
from afterclinic.operators.runs import preceding_window, cumulative_window
from afterclinic.sources.workspace import checkpoint


def with_ranks(
    df: DataFrame,
    group_keys: Sequence[str],
    value: str,
    tiebreak: Sequence[str],
    num_partitions: int | None = None,
    *,
    repeatable: bool = False,
) -> DataFrame:
    """Rank each group's rows by a non-null `value`, without requiring a group to fit in one task.

    Rows are range-partitioned into blocks of about equal size, splitting both large groups and long
    runs of ties. Each block is ranked locally, then offset using a summary of the group's other
    blocks.

    Args:
        tiebreak: Columns that uniquely identify a row within its group.
        num_partitions: Number of range partitions. By default Spark chooses it from the data size.
        repeatable: Whether `df` is deterministic and cheap to re-read, as a checkpoint is.

    Returns:
        The input with `group_rows`; a 0-based `position` ordered by value and tiebreak; and the
        number of rows in the group with a lower value (`below`) or a lower or equal one (`up_to`).
    """
    # A floating-point sum recomputed after executor loss could differ slightly and change blocks.
    df = df if repeatable else checkpoint(df)
    order = [*group_keys, value, *tiebreak]
    partitioned = (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )
    # Range bounds are resampled on each evaluation, so checkpoint the block ids before using them.
    partitioned = checkpoint(partitioned.withColumn("block", spark_partition_id()))

    block_keys = [*group_keys, "block"]
    window = Window.partitionBy(block_keys)
    offset, current = col("offset"), col(value)
    tied_before = zero_if_null(when(current == col("lowest"), col("tied_before")))
    tied_after = zero_if_null(when(current == col("highest"), col("tied_after")))
    return join_null_safe(
        partitioned, _block_summaries(partitioned, group_keys, value), block_keys
    ).select(
        *df.columns,
        "group_rows",
        (offset + row_number().over(window.orderBy(value, *tiebreak)) - 1).alias(
            "position"
        ),
        (offset + rank().over(window.orderBy(value)) - 1 - tied_before).alias("below"),
        (offset + count("*").over(window.orderBy(value)) + tied_after).alias("up_to"),
    )


def mean_rank() -> Column:
    """Return the 1-based rank of a `with_ranks` row, giving ties their average rank."""
    return (col("below") + col("up_to") + 1) / 2


def exact_percentile(value: str, fraction: float) -> Column:
    """Aggregate a `with_ranks` group into an exact percentile, using linear interpolation."""
    index = fraction * (col("group_rows") - 1)
    lower = F.max(when(col("position") == floor(index), col(value)))
    upper = F.max(when(col("position") == ceil(index), col(value)))
    return lower + (upper - lower) * F.max(index - floor(index))


def _block_summaries(
    partitioned: DataFrame, group_keys: Sequence[str], value: str
) -> DataFrame:
    """Return, per group and block, the row offset and the tie counts beyond each boundary."""
    summaries = (
        partitioned.groupBy(*group_keys, "block", value)
        .count()
        .groupBy(*group_keys, "block")
        .agg(
            F.sum("count").alias("size"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            min_by("count", value).alias("at_lowest"),
            max_by("count", value).alias("at_highest"),
        )
    )
    group_window = Window.partitionBy(*group_keys)
    block_order = group_window.orderBy("block")
    same_max = cumulative_window(
        Window.partitionBy(*group_keys, "highest").orderBy("block")
    )
    same_min = cumulative_window(
        Window.partitionBy(*group_keys, "lowest").orderBy(desc("block"))
    )
    tied_with_previous = lag("highest").over(block_order) == col("lowest")
    tied_with_next = lead("lowest").over(block_order) == col("highest")
    return (
        summaries.repartition(*group_keys)
        .withColumn("at_highest", F.sum("at_highest").over(same_max))
        .withColumn("at_lowest", F.sum("at_lowest").over(same_min))
        .select(
            *group_keys,
            "block",
            "lowest",
            "highest",
            F.sum("size").over(group_window).alias("group_rows"),
            zero_if_null(F.sum("size").over(preceding_window(block_order))).alias(
                "offset"
            ),
            when(tied_with_previous, lag("at_highest").over(block_order)).alias(
                "tied_before"
            ),
            when(tied_with_next, lead("at_lowest").over(block_order)).alias(
                "tied_after"
            ),
        )
    )
