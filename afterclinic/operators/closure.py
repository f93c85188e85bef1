"""Encounter closure times, which the source stores as weekly totals in metric series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, rtrim, try_divide, when

from afterclinic.functions.calendar import SECONDS_PER_DAY
from afterclinic.functions.text import parse_id
from afterclinic.operators.joins import fits_in_broadcast, join_lookup
from afterclinic.sources.extracts import Extracts
from afterclinic.study import Study

# Closure time targets, in days.
SAME_DAY, THREE_DAY = 1, 3


def closure_series(tables: Extracts, study: Study) -> DataFrame:
    """Return the closure time metric series with their `department_id` and `user_id`.

    Either id may be null or missing from its lookup table. Non-numeric department ids become null.
    """
    return (
        tables["metric_summaries"]
        .filter(col("definition_id") == study.closure_definition)
        .filter(rtrim("summary_level") == study.closure_level)
        .select(
            "summary_id",
            "definition_id",
            parse_id("tier1_target").alias("department_id"),
            col("tier2_target").alias("user_id"),
        )
    )


def named_closure_series(tables: Extracts, study: Study) -> DataFrame:
    """Return `closure_series` with department and user names. Unmatched ids become null."""
    lookups = {
        "definition_id": tables["metric_definitions"],
        "department_id": tables["departments"],
        "user_id": tables["employees"].select(
            "user_id", col("name").alias("user_name")
        ),
    }
    series = closure_series(tables, study)
    for key, lookup in lookups.items():
        series = join_lookup(series, lookup.withColumn("known", lit(True)), key, "left")
        series = series.withColumn(key, when(col("known"), col(key))).drop("known")
    return series.select(
        "summary_id",
        "department_id",
        "department_name",
        "user_id",
        "user_name",
        "definition_id",
    )


def is_usable() -> Column:
    """Return whether a weekly metric has a non-null total and a positive sample size."""
    return col("sum_seconds").isNotNull() & (col("sample_size") > 0)


def usable_weeks(weekly_metrics: DataFrame) -> DataFrame:
    """Filter to usable metrics, deduplicate by series and week, and add `mean_days`.

    Each series has at most one row per date afterwards, so joins and windows by series cannot skew.
    """
    return (
        weekly_metrics.filter(is_usable())
        .dropDuplicates(["summary_id", "week_dt"])
        .withColumn("mean_days", mean_seconds() / SECONDS_PER_DAY)
    )


def closure_weeks(
    tables: Extracts, study: Study, series: DataFrame | None = None
) -> DataFrame:
    """Join `usable_weeks` to `closure_series`, or to a `series` DataFrame derived from it.

    If the series can be broadcast, rows for other metrics are filtered out before any shuffle.
    """
    weeks = tables["weekly_metrics"]
    all_series = closure_series(tables, study)
    if fits_in_broadcast(all_series):
        weeks = weeks.join(broadcast(all_series), "summary_id", "left_semi")
    return usable_weeks(weeks).join(
        all_series if series is None else series, "summary_id"
    )


def mean_seconds() -> Column:
    """Return a week's mean closure time in seconds, or null if it has no total or no samples."""
    return try_divide("sum_seconds", "sample_size")


def pooled_mean_days() -> Column:
    """Aggregate weekly totals into the mean days to close, weighted by sample size."""
    return try_divide(F.sum("sum_seconds"), F.sum("sample_size")) / SECONDS_PER_DAY


def target_flags(days: Column) -> list[Column]:
    """Return `close_same_day` and `close_three_day`: 1 if the target is met, 0 if not or null."""
    return [
        when(days <= SAME_DAY, 1).otherwise(0).alias("close_same_day"),
        when(days <= THREE_DAY, 1).otherwise(0).alias("close_three_day"),
    ]
