"""Publish monthly reports to the hourly activity history table and merge late-arriving log rows."""

from __future__ import annotations

from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from afterclinic.functions.calendar import in_period, month_start
from afterclinic.functions.numeric import sum_or_zero
from afterclinic.operators.slots import PROVIDER_HOUR
from afterclinic.plans.reports.hourly import (
    REPORT_HOUR,
    REPORT_KEY,
    SCHEDULED_ID,
    format_report,
    hourly_report,
    aggregate_measures,
    typed_activity,
)
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.increments import replace_rows
from afterclinic.sources.stored import StoredTable, by_month
from afterclinic.sources.workspace import get_job_dir, materialize
from afterclinic.study import PILOT, Period, Study, first_of_month

UNDATED_LOAD = "undated"
MONTHS_PER_PASS = 3

# Maps load date to [row count, active seconds] for one month of the activity log.
LoadTotals = dict[str, list[int]]


def hourly_activity_publish(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    output: str | None = None,
) -> DataFrame:
    """Backfill the history table for every full month in the observed period and return it.

    Already published months are skipped, so an interrupted run is safe to retry.
    """
    output = output or get_job_dir(spark, "hourly_history", source)
    publish_months(spark, source, output, study.observed.whole_months)
    return hourly_history_table(spark, output).read()


def hourly_activity_late_merge(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    output: str | None = None,
) -> DataFrame:
    """Merge late-arriving log rows into the hourly report and return the changes.

    If the report month is not stored yet, it is published as of the first day of the next month.
    All later loads are then merged in. Returns the result of `merge_late_loads`.
    """
    output = output or get_job_dir(spark, "hourly_history", source)
    month = study.report_month
    publish_months(
        spark, source, output, month, loaded_through=first_of_month(month.first, 1)
    )
    return merge_late_loads(spark, source, output, month.first)


def hourly_activity_refresh(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    output: str | None = None,
) -> DataFrame:
    """Incrementally refresh the history table and return a summary for each month.

    A single scan of three log columns detects which full months of the observed period have changed
    since their last write. Only those partitions are overwritten. An interrupted run is safe to
    retry.

    Returns:
        One row per `report_month` with its `outcome`, the `new_log_rows` and `new_seconds` since
        its last write, and its current `report_rows` count. The outcome is 'published' for a new
        month, 'restated' or 'unchanged'. If the log has lost rows (e.g. old loads have expired),
        the outcome is 'log_incomplete' and the month is not rewritten.
    """
    output = output or get_job_dir(spark, "hourly_history", source)
    table = hourly_history_table(spark, output)
    tables = Extracts(spark, source)
    recorded_loads = table.progress
    loads = compute_load_totals(tables, study.observed.whole_months)
    outcomes = {
        month: get_refresh_outcome(recorded_loads.get(str(month)), totals)
        for month, totals in loads.items()
    }
    stale_months = [
        month
        for month, outcome in outcomes.items()
        if outcome in ("published", "restated")
    ]
    for batch in batched(stale_months, MONTHS_PER_PASS):
        _write_months(table, tables, {month: loads[month] for month in batch})

    def build_summary_row(month: date) -> Column:
        current = loads[month].values()
        previous = recorded_loads.get(str(month), {}).values()
        row_delta, seconds_delta = (
            sum(x[i] for x in current) - sum(x[i] for x in previous) for i in range(2)
        )
        return struct(
            lit(month).alias("report_month"),
            lit(outcomes[month]).alias("outcome"),
            lit(row_delta).cast("bigint").alias("new_log_rows"),
            lit(seconds_delta).cast("bigint").alias("new_seconds"),
        )

    summary = spark.range(1, numPartitions=1).select(
        inline(array(*map(build_summary_row, loads)))
    )
    row_counts = (
        table.read(loads).groupBy("report_month").agg(count("*").alias("report_rows"))
    )
    return summary.join(row_counts, "report_month", "left").fillna(0, ["report_rows"])


def hourly_history_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the history table, whose progress metadata holds the `LoadTotals` of each month.

    It is partitioned by report month rather than row date, because a report's leading PAD rows are
    dated in the previous month.
    """
    return StoredTable(spark, output, by_month("report_month"))


def publish_months(
    spark: SparkSession,
    source: Source,
    output: str,
    months: Period,
    *,
    restate: bool = False,
    loaded_through: date | None = None,
    months_per_pass: int = MONTHS_PER_PASS,
) -> list[date]:
    """Publish the reports for a range of months and return the months written.

    Args:
        restate: Overwrite already published months instead of skipping them.
        loaded_through: Include only log rows loaded on or before this date.
        months_per_pass: Number of months computed in one pass and committed together.
    """
    table = hourly_history_table(spark, output)
    tables = Extracts(spark, source)
    pending = [
        month for month in months.months if restate or str(month) not in table.progress
    ]
    tables = filter_loaded_through(tables, loaded_through)
    for batch in batched(pending, months_per_pass):
        loads = compute_load_totals(tables, Period.of_months(batch[0], batch[-1]))
        _write_months(table, tables, {month: loads[month] for month in batch})
    return pending


def merge_late_loads(
    spark: SparkSession, source: Source, output: str, month: date
) -> DataFrame:
    """Merge late-arriving loads into a published month and return the changes (see `diff_reports`).

    A load is the set of log rows sharing a `loaded_on` value, including null. If a load's row count
    or seconds for the month differ from the recorded totals, its provider-hours are recomputed from
    the full log. This supports partial loads and makes the merge idempotent. Raises `ValueError` if
    the log has lost rows.
    """
    table = hourly_history_table(spark, output)
    tables = Extracts(spark, source)
    period = Period.of_months(month)
    recorded_loads = table.progress.get(str(period.first))
    if recorded_loads is None:
        raise ValueError(f"{month:%B %Y} has not been published to {output}")
    loads = compute_load_totals(tables, period)[period.first]
    if _has_lost_rows(recorded_loads, loads):
        raise ValueError(
            f"the log has lost rows of {month:%B %Y}; restate the month instead"
        )

    changed_loads = [
        name for name, totals in loads.items() if totals != recorded_loads.get(name)
    ]
    stored = table.read([period.first])
    recomputed = materialize(
        _recompute_affected_hours(stored, tables, period, changed_loads)
    )
    changes = materialize(
        diff_reports(stored.join(recomputed, REPORT_KEY, "left_semi"), recomputed)
    )
    if changed_loads:
        changes_with_month = changes.withColumn("report_month", lit(period.first))
        apply_changes(table, changes_with_month, **{str(period.first): loads})
    return changes


def diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return changed report rows as 'insert', 'update' or 'delete', with old and new minutes."""
    old = col("old_minutes")
    new = col("new_minutes")
    sides = [
        df.select(*REPORT_KEY, col("activity_minutes").alias(name))
        for df, name in ((before, "old_minutes"), (after, "new_minutes"))
    ]
    changed = sides[0].join(sides[1], REPORT_KEY, "full").filter(~old.eqNullSafe(new))
    return changed.select(*REPORT_KEY, change_kind(old, new), old, new)


def change_kind(old: Column, new: Column) -> Column:
    """Classify a changed value as 'insert', 'update' or 'delete'. Null means the row is absent."""
    kind = when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    return kind.alias("change_kind")


def apply_changes(table: StoredTable, changes: DataFrame, **progress: object) -> None:
    """Apply the output of `diff_reports` to a stored report."""
    upserts = changes.withColumnRenamed("new_minutes", "activity_minutes")
    upserts = upserts.dropna(subset=["activity_minutes"]).drop(
        "change_kind", "old_minutes"
    )
    replace_rows(
        table, changes.dropna(subset=["old_minutes"]), upserts, REPORT_KEY, **progress
    )


def compute_load_totals(tables: Extracts, period: Period) -> dict[date, LoadTotals]:
    """Return each load's row count and active seconds by month. There is at most one load a day."""
    log = tables["activity_log"].filter(in_period("activity_ts", period))
    grouped = log.groupBy(month_start("activity_ts"), "loaded_on")
    loads = {month: {} for month in period.months}
    for month, load_date, *totals in grouped.agg(
        count("*"), sum_or_zero("active_seconds")
    ).collect():
        loads[month][str(load_date or UNDATED_LOAD)] = totals
    return loads


def get_refresh_outcome(recorded_loads: LoadTotals | None, loads: LoadTotals) -> str:
    """Return a month's refresh outcome by comparing its load totals with those recorded, if any."""
    if recorded_loads is None:
        return "published"
    if _has_lost_rows(recorded_loads, loads):
        return "log_incomplete"
    return "unchanged" if loads == recorded_loads else "restated"


def filter_loaded_through(tables: Extracts, cutoff: date | None) -> Extracts:
    """Return the extracts with the log filtered to loads on or before `cutoff`, if one is given."""
    if cutoff is None:
        return tables
    log = tables["activity_log"].filter(col("loaded_on") <= cutoff)
    return tables.replacing("activity_log", log)


def _write_months(
    table: StoredTable, tables: Extracts, months: dict[date, LoadTotals]
) -> None:
    """Overwrite the given months' reports and record their load totals in the same commit."""
    report = hourly_report(tables, Period.of_months(min(months), max(months)))
    progress = {str(month): loads for month, loads in months.items()}
    table.replace(report.filter(col("report_month").isin(*months)), months, **progress)


def _has_lost_rows(recorded_loads: LoadTotals, loads: LoadTotals) -> bool:
    return any(
        loads.get(name, [0])[0] < row_count
        for name, (row_count, _) in recorded_loads.items()
    )


def _in_loads(loads: list[str]) -> Column:
    """Build a predicate on the raw `loaded_on` column, so pushdown skips other loads' files."""
    loaded_on = col("loaded_on")
    matches_date = loaded_on.isin(
        [date.fromisoformat(load) for load in loads if load != UNDATED_LOAD]
    )
    return matches_date | loaded_on.isNull() if UNDATED_LOAD in loads else matches_date


def _recompute_affected_hours(
    stored: DataFrame, tables: Extracts, month: Period, loads: list[str]
) -> DataFrame:
    """Recompute activity rows for the provider-hours in `loads`, using the published schedule."""
    late_tables = tables.replacing(
        "activity_log", tables["activity_log"].filter(_in_loads(loads))
    )
    affected_hours = materialize(
        typed_activity(late_tables, month).select(PROVIDER_HOUR).distinct()
    )
    schedule = (
        stored.filter(col("activity_id") == SCHEDULED_ID)
        .select(*REPORT_HOUR, col("activity_minutes").cast("bigint"))
        .toDF(*PROVIDER_HOUR, "scheduled_minutes")
    )
    activity = typed_activity(tables if loads else late_tables, month)
    affected = (
        df.join(affected_hours, PROVIDER_HOUR, "left_semi")
        for df in (activity, schedule)
    )
    return format_report(aggregate_measures(*affected)).filter(
        col("activity_id") != SCHEDULED_ID
    )
