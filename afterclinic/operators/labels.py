"""Keep expected groups in a summary even when they have no data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit


def pad_labels(df: DataFrame, column: str, labels: Iterable[str | int]) -> DataFrame:
    """Add a placeholder row per label. Its other columns are null, so their aggregates skip it."""
    if not (labels := list(labels)):
        return df
    one_row = df.sparkSession.range(1, numPartitions=1)
    placeholders = one_row.select(explode(lit(labels)).alias(column))
    return df.unionByName(placeholders, allowMissingColumns=True)
