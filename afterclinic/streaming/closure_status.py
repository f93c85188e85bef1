"""Maintain the latest time to close for each series from a stream of weekly metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_set,
    get,
    lit,
    sort_array,
    stack,
    struct,
)

from afterclinic.operators.closure import closure_series, target_flags, usable_weeks
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.increments import upsert
from afterclinic.sources.stored import StoredTable, by_hash
from afterclinic.sources.workspace import get_job_dir
from afterclinic.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream
from afterclinic.study import PILOT, Study


def stream_closure_status(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    buckets: int = 64,
) -> DataFrame:
    """Upsert each closure series' latest two usable weeks into the status table and return it.

    Weeks are ordered by date, not by arrival time. The table is hash-partitioned into `buckets`
    partitions, and each micro-batch rewrites only the partitions that contain its series.
    """
    output = output or get_job_dir(spark, "closure_status", source)
    status_table = StoredTable(spark, output, by_hash("summary_id", buckets))

    def upsert_batch(metrics_df: DataFrame, batch_id: int) -> None:
        if status_table.has_batch(batch_id):
            return
        series_df = closure_series(Extracts(spark, source), study)
        weeks_df = usable_weeks(metrics_df).join(series_df, "summary_id", "left_semi")
        updates_df = _to_status_rows(
            weeks_df.withColumn("weeks", array(struct("week_dt", "mean_days")))
        )
        upsert(
            status_table,
            updates_df,
            ["summary_id"],
            _keep_latest_two_weeks,
            batch=batch_id,
        )

    metrics_stream = Extracts(spark, source).stream(
        "weekly_metrics", pace.files_per_batch
    )
    run_stream(metrics_stream, upsert_batch, output, pace)
    return status_table.read()


def _keep_latest_two_weeks(rows: DataFrame) -> DataFrame:
    unpivot_columns = [
        "latest_week",
        "mean_days",
        "previous_week",
        "previous_mean_days",
    ]
    weeks_desc = sort_array(collect_set(struct("week_dt", "mean_days")), asc=False)
    return _to_status_rows(
        rows.select(
            "summary_id", stack(lit(2), *unpivot_columns).alias("week_dt", "mean_days")
        )
        .dropna()
        .groupBy("summary_id")
        .agg(weeks_desc.alias("weeks"))
    )


def _to_status_rows(series_df: DataFrame) -> DataFrame:
    """Project each series to the status table schema. `weeks` must be sorted newest first."""
    latest = get("weeks", 0)
    previous = get("weeks", 1)
    return series_df.select(
        "summary_id",
        latest["week_dt"].alias("latest_week"),
        latest["mean_days"].alias("mean_days"),
        *target_flags(latest["mean_days"]),
        previous["week_dt"].alias("previous_week"),
        previous["mean_days"].alias("previous_mean_days"),
    )
