"""Maintain the chart closure history by upserting monthly runs with overlapping periods."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from afterclinic.functions.calendar import SECONDS_PER_DAY
from afterclinic.operators.closure import mean_seconds, target_flags
from afterclinic.plans.reports.closure import metric_series
from afterclinic.sources.extracts import Source
from afterclinic.sources.increments import upsert
from afterclinic.sources.stored import StoredTable, by_month
from afterclinic.sources.workspace import get_job_dir
from afterclinic.study import PILOT, Period, Study


def chart_closure_upsert(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    output: str | None = None,
) -> DataFrame:
    """Upsert monthly runs through the as-of date and return one row per closure series and week.

    Runs use the as-of date's day of the month, starting after the first full observed month.
    `first_run` and `last_run` are the dates of the earliest and latest runs that included the week.
    """
    output = output or get_job_dir(spark, "closure_history", source)
    for as_of in _run_dates(study):
        upsert_closure_run(spark, source, output, replace(study, as_of=as_of))
    return closure_history_table(spark, output).read()


def closure_history_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the history table, partitioned by month so a run rewrites only two partitions."""
    return StoredTable(spark, output, by_month("week_dt"))


def upsert_closure_run(
    spark: SparkSession, source: Source, output: str, study: Study
) -> None:
    """Upsert weekly closure metrics through the as-of date, keeping the latest run's values."""
    run_date = lit(study.as_of)
    avg_seconds = col("avg_close_time_sec")
    flags = target_flags(avg_seconds / SECONDS_PER_DAY)
    updates = (
        metric_series(spark, source, study=study)
        .filter(col("week_dt") <= run_date)
        .select("summary_id", "week_dt", mean_seconds().alias("avg_close_time_sec"))
        .select("*", *flags, run_date.alias("first_run"), run_date.alias("last_run"))
    )
    upsert(
        closure_history_table(spark, output),
        updates,
        ["summary_id", "week_dt"],
        _merge_weekly_rows,
    )


def _merge_weekly_rows(rows: DataFrame) -> DataFrame:
    metric_cols = ["avg_close_time_sec", "close_same_day", "close_three_day"]
    return rows.groupBy("summary_id", "week_dt").agg(
        *[max_by(metric, "last_run").alias(metric) for metric in metric_cols],
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    )


def _run_dates(study: Study) -> list[date]:
    months = Period(study.observed.whole_months.first, study.as_of).months[1:]
    month_ends = [Period.of_months(month).last for month in months]
    return [end.replace(day=min(study.as_of.day, end.day)) for end in month_ends]
