"""The weekly chart closure report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from afterclinic.functions.calendar import SECONDS_PER_DAY
from afterclinic.operators.closure import (
    closure_series,
    mean_seconds,
    named_closure_series,
    target_flags,
)
from afterclinic.operators.joins import join_lookup
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.study import PILOT, Study

# Display name of the metric in the report.
METRIC_LABEL = "Avg Time (sec) to Closed Enc"


def chart_closure_weekly(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    integer_division: bool = False,
) -> DataFrame:
    """Compute the weekly mean encounter closure time per department and user, with target flags.

    Returns one row per weekly metric record dated after the first day of the report month,
    including duplicates. Rows with an unmatched department, user or definition are kept with nulls.
    `integer_division` truncates fractional seconds and days to match a source system with integer
    totals.
    """
    tables = Extracts(spark, source)
    series = named_closure_series(tables, study)
    label = lit(METRIC_LABEL).alias("metric_def")
    return (
        _recent_weeks(tables, study, series)
        .select("week_dt", *series.columns, label, *_measures(integer_division))
        .drop("summary_id")
    )


def metric_series(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Return the weekly totals and sample sizes used by the closure report."""
    tables = Extracts(spark, source)
    return _recent_weeks(
        tables, study, closure_series(tables, study).select("summary_id")
    )


def resolve_metric_targets(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Look up the department, user and definition of each closure series, null where unmatched."""
    return named_closure_series(Extracts(spark, source), study)


def closure_measures(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    integer_division: bool = False,
) -> DataFrame:
    """Return the closure report's means and flags by `summary_id`, to distinguish a user's series."""
    weeks = metric_series(spark, source, study=study)
    return weeks.select("summary_id", "week_dt", *_measures(integer_division))


def _recent_weeks(tables: Extracts, study: Study, series: DataFrame) -> DataFrame:
    weeks = tables["weekly_metrics"].filter(col("week_dt") > study.report_month.first)
    return join_lookup(weeks, series, "summary_id")


def _measures(integer_division: bool) -> list[Column]:
    def maybe_truncate(value: Column) -> Column:
        return value - value % 1 if integer_division else value

    seconds = maybe_truncate(mean_seconds())
    days = maybe_truncate(seconds / SECONDS_PER_DAY)
    return [
        seconds.alias("avg_close_time_sec"),
        days.alias("avg_close_time_day"),
        *target_flags(days),
    ]
