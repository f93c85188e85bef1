"""Apply the slot change feed to a stored schedule and incrementally update the hourly report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from afterclinic.functions.calendar import day_of, loaded_between
from afterclinic.functions.numeric import holds, whole_seconds
from afterclinic.jobs.hourly_history import apply_changes, diff_reports
from afterclinic.operators.dealing import repartition_for_aggregation, id_block
from afterclinic.operators.joins import join_lookup
from afterclinic.operators.slots import PROVIDER_HOUR, is_open, scheduled_segments
from afterclinic.plans.reports.hourly import (
    ACTIVE_ID,
    REPORT_HOUR,
    REPORT_KEY,
    format_report,
    hourly_report,
    aggregate_measures,
)
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.increments import replace_rows, read_matching_rows
from afterclinic.sources.stored import Division, StoredTable, by_month
from afterclinic.sources.workspace import get_job_dir, materialize
from afterclinic.study import PILOT, Period, Study

# Per-activity rows are most of the report, so keep them in a partition that schedule changes skip.
_MEASURE_PARTITIONING = Division("stored_measure", "int(least(activity_id, 0))")


def schedule_change_merge(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    output: str | None = None,
    cutoffs: Sequence[date] | None = None,
) -> DataFrame:
    """Merge slot inserts, updates and deletes, and return the net changes to the hourly report.

    If the report month is not stored yet, it is published using the schedule as of the first
    cutoff. The loads up to each later cutoff are then merged as one batch. The remaining loads form
    a final batch, which stays open for later runs. The cutoffs default to the first and seventh day
    after the end of the month.
    """
    tables = Extracts(spark, source)
    month = study.report_month
    cutoffs = cutoffs or [month.last + timedelta(days) for days in (1, 7)]
    output = output or get_job_dir(spark, f"schedule_{month.first}", source)
    processor = ScheduleChangeProcessor(tables, output, month)
    for after, through in pairwise([None, *cutoffs, None]):
        batch = tables["slot_loads"].filter(loaded_between(after, through))
        if through is None:
            processor.merge(batch)
        elif str(through) > processor.schedule.progress.get("through", ""):
            processor.merge(batch, through=str(through))
    return processor.changes()


class ScheduleChangeProcessor:
    """Maintains the schedule, report and corrections tables under `output`.

    Attributes:
        schedule: The latest version of every schedule row, across all dates. Deleted rows are kept
            as tombstones, marked `deleted`, so a late-arriving older version cannot restore them.
        report: The month's hourly report, based on that schedule.
        corrections: The report's change log, with `correction` as the sequence number.
    """

    def __init__(self, tables: Extracts, output: str, month: Period) -> None:
        self._tables, self._month = tables, month
        self.schedule = StoredTable(
            tables.spark, f"{output}/schedule", by_month("slot_start")
        )
        self.report = StoredTable(
            tables.spark, f"{output}/report", _MEASURE_PARTITIONING
        )
        self.corrections = StoredTable(tables.spark, f"{output}/corrections")
        if self.report.progress.get("month", str(month.first)) != str(month.first):
            raise ValueError(f"{output} holds the report of another month")

    def merge(self, loads: DataFrame, **progress: str) -> None:
        """Upsert rows from `slot_loads`, ignoring duplicate and stale versions.

        The schedule is written last, so retrying an interrupted merge reprocesses the same rows.
        """
        latest = max_by(struct(*loads.columns), "version").alias("newest")
        repartitioned = repartition_for_aggregation(
            loads.withColumn("block", id_block("slot_row_id")), ["block"]
        )
        incoming = (
            repartitioned.groupBy("slot_row_id", "block").agg(latest).select("newest.*")
        )
        if self.schedule.exists:
            self._publish()
            self._merge_versions(materialize(incoming), **progress)
        else:
            self.schedule.replace(incoming, corrections=0, **progress)
            self._publish()

    def changes(self) -> DataFrame:
        """Return the net changes to the report since first publication (see `diff_reports`)."""
        if not self.corrections.exists:
            return diff_reports(*[self.report.read().limit(0)] * 2)
        original_minutes = min_by("old_minutes", "correction").alias("activity_minutes")
        original = materialize(
            self.corrections.read().groupBy(REPORT_KEY).agg(original_minutes)
        )
        return materialize(
            diff_reports(
                original, read_matching_rows(self.report, original, REPORT_KEY)
            )
        )

    def _publish(self) -> None:
        if not self.report.exists:
            slots = self.schedule.read([self._month.first]).filter(~col("deleted"))
            df = hourly_report(self._tables.replacing("slots", slots), self._month)
            self.report.replace(df.drop("report_month"), month=str(self._month.first))

    def _merge_versions(self, incoming: DataFrame, **progress: str) -> None:
        existing = materialize(
            self.schedule.read().join(incoming, "slot_row_id", "left_semi")
        )
        existing_versions = existing.select(
            "slot_row_id", col("version").alias("known")
        )
        joined = incoming.join(existing_versions, "slot_row_id", "left")
        upserts = materialize(
            joined.filter(~holds(col("version") <= col("known"))).drop("known")
        )
        if upserts.isEmpty():
            return
        superseded = materialize(existing.join(upserts, "slot_row_id", "left_semi"))
        changes = materialize(self._report_changes(superseded, upserts))
        self.corrections.append(
            changes.withColumn("correction", lit(self.corrections.version))
        )
        apply_changes(self.report, changes)
        applied_version = self.corrections.version
        replace_rows(
            self.schedule,
            superseded,
            upserts,
            ["slot_row_id"],
            corrections=applied_version,
            **progress,
        )

    def _report_changes(self, superseded: DataFrame, upserts: DataFrame) -> DataFrame:
        """Recompute affected provider-days using the report's active time and return the diff."""
        month = self._month
        slot_day = _provider_day("prov_id", day_of("slot_start"))
        report_day = _provider_day("activity_prov_id", col("activity_date"))
        affected_days = (
            superseded.union(upserts).filter(is_open(month)).select(slot_day)
        )
        if self.corrections.exists:
            # An interrupted merge may have corrected the report for since-superseded versions.
            is_uncommitted = col("correction") >= self.schedule.progress["corrections"]
            affected_days = affected_days.union(
                self.corrections.read().filter(is_uncommitted).select(report_day)
            )
        affected_days = materialize(affected_days.distinct())

        def filter_affected_days(df: DataFrame, provider_day: Column) -> DataFrame:
            return join_lookup(
                df.select("*", provider_day), affected_days, "provider_day", "left_semi"
            )

        unchanged = self.schedule.read([month.first]).join(
            upserts, "slot_row_id", "left_anti"
        )
        current = unchanged.union(upserts).filter(~col("deleted") & is_open(month))
        slots = filter_affected_days(current, slot_day)
        is_measure = (col("activity_id") < 0) & (col("activity_type") != "PAD")
        before = materialize(
            filter_affected_days(self.report.read().filter(is_measure), report_day)
        )
        is_active = col("activity_id") == ACTIVE_ID
        activity = before.filter(is_active).select(
            *[
                col(report_col).alias(activity_col)
                for report_col, activity_col in zip(REPORT_HOUR, PROVIDER_HOUR)
            ],
            lit(None).cast("bigint").alias("activity_id"),
            (col("activity_type") == "AMB").alias("ambulatory"),
            whole_seconds(col("activity_minutes")).alias("active_seconds"),
        )
        schedule = scheduled_segments(self._tables.replacing("slots", slots), month)
        after = format_report(aggregate_measures(activity, schedule))
        return diff_reports(before.filter(~is_active), after.filter(~is_active))


def _provider_day(provider_col: str, day: Column) -> Column:
    return struct(col(provider_col).alias("prov_id"), day.alias("day")).alias(
        "provider_day"
    )
