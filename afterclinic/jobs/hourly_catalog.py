"""Maintain the hourly activity table in the Spark catalog, keeping it available to dashboards."""

from __future__ import annotations

import uuid
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, lit, stack, when

from afterclinic.functions.numeric import holds
from afterclinic.jobs.hourly_history import (
    MONTHS_PER_PASS,
    LoadTotals,
    filter_loaded_through,
    change_kind,
    compute_load_totals,
    get_refresh_outcome,
)
from afterclinic.operators.dealing import repartition_for_aggregation
from afterclinic.plans.reports.hourly import REPORT_KEY, hourly_report
from afterclinic.sources.catalog_table import CatalogTable
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.workspace import get_job_dir
from afterclinic.study import PILOT, Period, Study


def hourly_activity_catalog(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    output: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Backfill a catalog table for the full months of the observation period and return its rows.

    The rows match `hourly_activity_publish`, but a month stays readable while it is restated, and
    a restatement can be rolled back. Months already in the catalog are skipped, so an interrupted
    run is safe to retry. If `name` is omitted, the table name is derived from the output path.
    """
    table = _get_catalog_table(spark, source, output, name)
    publish_to_catalog(table, source, study.observed.whole_months)
    df = table.read()
    return df.select(table.column, *df.drop(table.column).columns)


def hourly_activity_revisions(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    output: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Refresh the catalog table and return every value that changed after publication.

    Uses the same table as `hourly_activity_catalog`. Refreshes each full observed month and unions
    their `diff_revisions` results. The first run has no revisions, so it returns no rows.
    """
    table = _get_catalog_table(spark, source, output, name)
    months = study.observed.whole_months
    refresh_catalog(table, source, months)
    return reduce(
        DataFrame.union, [diff_revisions(table, month) for month in months.months]
    )


def hourly_catalog_table(spark: SparkSession, name: str, output: str) -> CatalogTable:
    """Return the table partitioned by report month. Earlier PAD rows stay with their report."""
    return CatalogTable(spark, name, output, "report_month")


def publish_to_catalog(
    table: CatalogTable,
    source: Source,
    months: Period,
    *,
    restate: bool = False,
    months_per_pass: int = MONTHS_PER_PASS,
) -> list[date]:
    """Publish the reports for a range of months and return the months written.

    Args:
        restate: Overwrite already published months instead of skipping them.
        months_per_pass: Number of months to compute in one pass over the extracts.
    """
    tables = Extracts(table.spark, source)
    published = table.parts
    pending = [month for month in months.months if restate or month not in published]
    for batch in batched(pending, months_per_pass):
        load_totals = compute_load_totals(tables, Period.of_months(batch[0], batch[-1]))
        _write_months(table, tables, {month: load_totals[month] for month in batch})
    return pending


def refresh_catalog(
    table: CatalogTable,
    source: Source,
    months: Period,
    *,
    loaded_through: date | None = None,
) -> dict[date, str]:
    """Write a new edition only for months that are unpublished or whose log has changed.

    Each edition records its load totals, so an interrupted run is safe to retry and a reverted
    month is compared against the totals of its restored edition.

    Args:
        loaded_through: Include only log rows loaded on or before this date.

    Returns:
        The outcome per month: 'published', 'restated', 'unchanged', or 'log_incomplete' if the log
        has lost rows (e.g. because old loads expired). Incomplete months are left unchanged.
    """
    tables = filter_loaded_through(Extracts(table.spark, source), loaded_through)
    stored_totals = table.records(months.months)
    load_totals = compute_load_totals(tables, months)
    outcomes = {
        month: get_refresh_outcome(stored_totals.get(month), totals)
        for month, totals in load_totals.items()
    }
    stale = [
        month
        for month, outcome in outcomes.items()
        if outcome in ("published", "restated")
    ]
    for batch in batched(stale, MONTHS_PER_PASS):
        _write_months(table, tables, {month: load_totals[month] for month in batch})
    return outcomes


def diff_revisions(table: CatalogTable, month: date) -> DataFrame:
    """Diff all consecutive editions of a month using a single scan and a single shuffle.

    Returns:
        One row per `report_month`, `edition` and report key changed since the previous edition,
        with `change_kind` ('insert', 'update' or 'delete'), `old_minutes` and `new_minutes`.
    """
    editions = table.editions(month)
    first = editions[0].number
    last = editions[-1].number
    # With only one edition there is nothing to diff, so the constant filter skips the scan.
    df = table.read_editions(month).drop(table.column).filter(lit(first < last))
    edition = col("edition")
    minutes = col("activity_minutes")
    # Report keys are unique within an edition, which bounds the window partition size.
    window = Window.partitionBy(REPORT_KEY).orderBy(edition)
    window_cols = {
        "before": when(
            lag(edition).over(window) == edition - 1, lag(minutes).over(window)
        ),
        "stays": holds(lead(edition).over(window) == edition + 1),
    }
    upsert_cols = edition, col("before"), minutes
    delete_cols = edition + 1, when(~col("stays"), minutes), lit(None)
    changes = stack(lit(2), *upsert_cols, *delete_cols).alias("edition", "old", "new")
    old, new = col("old"), col("new")
    diff_cols = (
        change_kind(old, new),
        old.alias("old_minutes"),
        new.alias("new_minutes"),
    )
    return (
        repartition_for_aggregation(df, ["activity_prov_id", "activity_date"])
        .withColumns(window_cols)
        .select(*REPORT_KEY, changes)
        .filter(edition.between(first + 1, last) & ~old.eqNullSafe(new))
        .select(lit(month).alias(table.column), "edition", *REPORT_KEY, *diff_cols)
    )


def _get_catalog_table(
    spark: SparkSession, source: Source, output: str | None, name: str | None
) -> CatalogTable:
    output = output or get_job_dir(spark, "hourly_editions", source)
    name = name or f"hourly_activity_{uuid.uuid5(uuid.NAMESPACE_URL, output).hex}"
    return hourly_catalog_table(spark, name, output)


def _write_months(
    table: CatalogTable, tables: Extracts, totals_by_month: dict[date, LoadTotals]
) -> None:
    report_df = hourly_report(
        tables, Period.of_months(min(totals_by_month), max(totals_by_month))
    )
    table.replace(report_df, totals_by_month, records=totals_by_month)
