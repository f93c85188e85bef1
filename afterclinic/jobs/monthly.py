"""Monthly job that writes the three recurring reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from afterclinic.plans.reports.closure import chart_closure_weekly
from afterclinic.plans.reports.hourly import hourly_report
from afterclinic.plans.reports.utilization import ambient_utilization_weekly
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.schemas import COLUMNS, FEEDS
from afterclinic.sources.stored import StoredTable
from afterclinic.sources.workspace import get_job_dir
from afterclinic.study import PILOT, Study

# `specialties` is excluded because no report uses specialty names.
REPORT_EXTRACTS = [name for name in COLUMNS if name not in ("specialties", *FEEDS)]


class Report(NamedTuple):
    """A report definition: its name, builder function, subject ID column and date column."""

    name: str
    build: Callable[..., DataFrame]
    subject: str
    day: str


def _hourly_activity(spark: SparkSession, source: Source, *, study: Study) -> DataFrame:
    return hourly_report(Extracts(spark, source), study.report_month).drop(
        "report_month"
    )


REPORTS = (
    Report("hourly_activity", _hourly_activity, "activity_prov_id", "activity_date"),
    Report("chart_closure_weekly", chart_closure_weekly, "user_id", "week_dt"),
    Report(
        "ambient_utilization_weekly",
        ambient_utilization_weekly,
        "visit_prov_id",
        "week_start",
    ),
)


def monthly_report_run(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    output: str | None = None,
) -> DataFrame:
    """Validate the extracts, write all three reports for the as-of date, and return the manifest.

    Retrying an interrupted run skips the completed reports. The manifest lists each report's row
    count, distinct subject count and date range, computed by reading back the written output.
    """
    output = output or get_job_dir(spark, "monthly_reports", source)
    write_reports(spark, source, output, study)

    manifest = report_table(spark, output, study, "manifest")
    if not manifest.exists:
        entries = (
            _describe(report_table(spark, output, study, r.name), r, study)
            for r in REPORTS
        )
        manifest.replace(reduce(DataFrame.union, entries))
    return manifest.read()


def write_reports(
    spark: SparkSession,
    source: Source,
    output: str,
    study: Study = PILOT,
    reports: Sequence[Report] = REPORTS,
) -> list[str]:
    """Write the reports that do not yet exist for the as-of date and return their names.

    Raises `InvalidExtracts` before anything is written if the extracts fail validation.
    """
    pending = [
        r for r in reports if not report_table(spark, output, study, r.name).exists
    ]
    if pending:
        Extracts(spark, source).validate(REPORT_EXTRACTS)
    for report in pending:
        df = report.build(spark, source, study=study)
        report_table(spark, output, study, report.name).replace(df)
    return [report.name for report in pending]


def report_table(
    spark: SparkSession, output: str, study: Study, name: str
) -> StoredTable:
    """Return the report or manifest table at `<output>/<as-of date>/<name>`."""
    return StoredTable(spark, f"{output}/{study.as_of}/{name}")


def _describe(table: StoredTable, report: Report, study: Study) -> DataFrame:
    return table.read().agg(
        lit(report.name).alias("report"),
        lit(study.as_of).alias("as_of"),
        count("*").alias("row_count"),
        count_distinct(report.subject).alias("subjects"),
        F.min(report.day).alias("first_date"),
        F.max(report.day).alias("last_date"),
    )
