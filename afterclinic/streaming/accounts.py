"""Per-account streaming jobs over the raw activity log, including unknown accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hour

from afterclinic.functions.calendar import day_of
from afterclinic.functions.numeric import sum_or_zero
from afterclinic.operators.joins import join_null_safe
from afterclinic.operators.runs import preceding_window, number_runs
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.increments import replace_rows, read_matching_rows
from afterclinic.sources.stored import StoredTable, by_day
from afterclinic.sources.workspace import get_job_dir, materialize
from afterclinic.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream

DEDUP_KEY = ["user_id", "activity_ts", "activity_id", "active_seconds", "workspace"]
# Maximum inactivity gap within a work session.
SESSION_GAP = "INTERVAL 60 MINUTES"


def stream_log_dedup(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Store the deduplicated activity log and return its totals by account and day.

    Rows are duplicates if they match on every column except load date, regardless of when they
    arrive. Rows with a null timestamp are dropped.
    """
    output = output or get_job_dir(spark, "distinct_log", source)
    deduped_table = StoredTable(spark, output, by_day("activity_ts"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if deduped_table.has_batch(batch_id):
            return
        deduped_df = batch_df.distinct()
        if deduped_table.exists:
            deduped_df = _filter_new_rows(materialize(deduped_df), deduped_table)
        deduped_table.append(deduped_df, batch=batch_id)

    log_stream = Extracts(spark, source).stream("activity_log", pace.files_per_batch)
    run_stream(
        log_stream.filter(col("activity_ts").isNotNull()).select(DEDUP_KEY),
        process_batch,
        output,
        pace,
    )
    return (
        deduped_table.read()
        .groupBy("user_id", day_of("activity_ts").alias("activity_date"))
        .agg(
            count("*").alias("kept_rows"),
            sum_or_zero("active_seconds").alias("active_seconds"),
        )
    )


def stream_work_sessions(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Incrementally sessionize each account's activity.

    Consecutive rows with positive active seconds share a session if they are at most 60 minutes
    apart. A late-arriving row may extend an existing session or merge two.
    """
    output = output or get_job_dir(spark, "work_sessions", source)
    sessions_table = StoredTable(spark, output, by_day("last_ts"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if sessions_table.has_batch(batch_id):
            return
        incoming_df = _merge_intervals(_hourly_intervals(batch_df))
        if not sessions_table.exists:
            sessions_table.append(incoming_df, batch=batch_id)
            return
        incoming_df = materialize(incoming_df)
        affected_df = materialize(_find_mergeable_sessions(sessions_table, incoming_df))
        merged_df = _merge_intervals(affected_df.unionByName(incoming_df))
        replace_rows(
            sessions_table,
            affected_df,
            merged_df,
            ["user_id", "first_ts"],
            batch=batch_id,
        )

    log_stream = (
        Extracts(spark, source)
        .stream("activity_log", pace.files_per_batch)
        .filter(col("active_seconds") > 0)
        .select("user_id", "activity_ts", "active_seconds")
    )
    run_stream(log_stream.dropna(), process_batch, output, pace)
    return sessions_table.read()


def _filter_new_rows(batch_df: DataFrame, table: StoredTable) -> DataFrame:
    """Return the batch rows that are not already in the table.

    Matches are looked up first so that a small batch does not shuffle the stored rows.
    """
    duplicates_df = read_matching_rows(table, batch_df, DEDUP_KEY)
    return join_null_safe(batch_df, duplicates_df, DEDUP_KEY, "left_anti")


def _hourly_intervals(log_df: DataFrame) -> DataFrame:
    """Pre-aggregate by account and clock hour, as rows in the same hour always share a session."""
    return (
        log_df.withColumns({"day": day_of("activity_ts"), "hour": hour("activity_ts")})
        .groupBy("user_id", "day", "hour")
        .agg(
            F.min("activity_ts").alias("first_ts"),
            F.max("activity_ts").alias("last_ts"),
            count("*").alias("row_count"),
            F.sum("active_seconds").alias("active_seconds"),
        )
        .drop("day", "hour")
    )


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    session_cutoff = F.max("last_ts").over(preceding_window(user_window)) + expr(
        SESSION_GAP
    )
    return (
        number_runs(
            intervals_df, user_window, continues=col("first_ts") <= session_cutoff
        )
        .groupBy("user_id", "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("row_count").alias("row_count"),
            F.sum("active_seconds").alias("active_seconds"),
        )
        .drop("run")
    )


def _find_mergeable_sessions(
    sessions_table: StoredTable, incoming_df: DataFrame
) -> DataFrame:
    """Return stored sessions that overlap or are within `SESSION_GAP` of an incoming session."""
    gap = expr(SESSION_GAP)
    bounds_df = incoming_df.select(
        "user_id", col("first_ts") - gap, col("last_ts") + gap
    )
    bounds_df = bounds_df.toDF("account", "earliest", "latest")
    (min_date,) = bounds_df.agg(F.min("earliest").cast("date").cast("string")).first()
    stored_df = sessions_table.read(
        [day for day in sessions_table.parts if min_date and day >= min_date]
    )
    overlaps = (col("last_ts") >= col("earliest")) & (col("first_ts") <= col("latest"))
    return stored_df.join(
        bounds_df, (col("user_id") == col("account")) & overlaps, "left_semi"
    )
