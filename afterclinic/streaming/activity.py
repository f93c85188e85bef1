"""Provider workload from the streaming activity log. Each batch re-reads the other extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from afterclinic.functions.calendar import hour_start
from afterclinic.functions.numeric import truncated_minutes
from afterclinic.functions.text import activity_type
from afterclinic.operators.activity import align_with_schedule, attribute_log
from afterclinic.operators.roster import roster_accounts
from afterclinic.operators.slots import is_clinic_hour, scheduled_segments
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.increments import RunningTotals, overwrite_by_key, upsert
from afterclinic.sources.stored import StoredTable, by_day, by_month
from afterclinic.sources.workspace import get_job_dir
from afterclinic.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream
from afterclinic.study import Period

LOG_FACT_COLUMNS = ["user_id", "activity_ts", "active_seconds"]


def stream_active_minutes(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each roster provider's active minutes by clock hour and activity type.

    The table has one row per provider, hour and type. Each batch upserts the hours it changes and
    rewrites only the affected day partitions. `active_seconds` is stored too, so late data is added
    to exact seconds rather than truncated minutes.
    """
    output = output or get_job_dir(spark, "active_minutes", source)
    key_columns = ["prov_id", "hour_start", "activity_type"]
    hourly_table = StoredTable(spark, output, by_day("hour_start"))

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(key_columns).agg(
            F.sum("active_seconds").alias("active_seconds")
        )
        return totals_df.withColumn(
            "active_minutes", truncated_minutes(col("active_seconds"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not hourly_table.has_batch(batch_id):
            attributed_df = attribute_log(
                batch_df, roster_accounts(Extracts(spark, source)), "activity_type"
            )
            hourly_df = attributed_df.withColumn(
                "hour_start", hour_start("day", "hour")
            )
            upsert(
                hourly_table, hourly_df, key_columns, aggregate_hourly, batch=batch_id
            )

    log_stream = Extracts(spark, source).stream("activity_log", pace.files_per_batch)
    classified_stream = log_stream.select(
        *LOG_FACT_COLUMNS, activity_type("workspace").alias("activity_type")
    )
    run_stream(classified_stream, process_batch, output, pace)
    return hourly_table.read().select(*key_columns, "active_minutes")


def stream_outside_hours_alerts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    min_seconds: int = 3600,
) -> DataFrame:
    """Maintain alerts for days when a provider worked at least `min_seconds` outside their schedule.

    `<output>/days` holds each batch's totals, and `<output>/alerts` holds the days that reach the
    threshold. An alert is retracted if a correction brings its day back below the threshold.
    `last_hour` is the day's latest hour outside the schedule that has a log row.
    """
    output = output or get_job_dir(spark, "outside_hours_alerts", source)
    key_columns = ["prov_id", "activity_date"]

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy(key_columns).agg(
            F.sum("outside_seconds").alias("outside_seconds"),
            F.max("last_hour").alias("last_hour"),
        )

    daily_totals = RunningTotals(
        StoredTable(spark, f"{output}/days", by_month(key_columns[1])),
        key_columns,
        aggregate_daily,
    )
    alerts_table = StoredTable(spark, f"{output}/alerts", by_day(key_columns[1]))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not daily_totals.table.has_batch(batch_id):
            daily_totals.add(
                _outside_hours(Extracts(spark, source), batch_df), batch=batch_id
            )
        if not alerts_table.has_batch(batch_id):
            changed_df = daily_totals.last_changed()
            alerts_df = changed_df.filter(col("outside_seconds") >= min_seconds)
            overwrite_by_key(
                alerts_table, changed_df, alerts_df, key_columns, batch=batch_id
            )

    log_stream = Extracts(spark, source).stream("activity_log", pace.files_per_batch)
    run_stream(log_stream.select(LOG_FACT_COLUMNS), process_batch, output, pace)
    return alerts_table.read()


def _outside_hours(extracts: Extracts, batch_df: DataFrame) -> DataFrame:
    """Return a batch's activity outside scheduled hours, expanding only slots in its date range."""
    min_date, max_date = batch_df.agg(
        *[agg_fn("activity_ts").cast("date") for agg_fn in (F.min, F.max)]
    ).first()
    schedule_df = scheduled_segments(
        extracts, Period(min_date, max_date) if min_date else None
    )
    return (
        align_with_schedule(
            attribute_log(batch_df, roster_accounts(extracts)), schedule_df
        )
        .filter(col("logged") & ~is_clinic_hour())
        .select("prov_id", "day", "outside_seconds", "hour")
        .toDF("prov_id", "activity_date", "outside_seconds", "last_hour")
    )
