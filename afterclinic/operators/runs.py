"""Window helpers for finding consecutive runs in ordered rows (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a window over all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Return a window over all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def number_runs(df: DataFrame, window: WindowSpec, continues: Column) -> DataFrame:
    """Add a `run` id that increments at each row where `continues` is false or null.

    Each window partition is processed by one task, so first aggregate it to one row per time step.
    """
    run_starts = df.withColumn("run", when(continues, 0).otherwise(1))
    return run_starts.withColumn("run", F.sum("run").over(cumulative_window(window)))
