"""The hourly activity report and its intermediate datasets.

The report stores several measures in long format, identified by `activity_id`. The measures
overlap, so minutes must never be summed across ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    explode,
    hour,
    lit,
    stack,
    when,
)

from afterclinic.functions.calendar import (
    day_of,
    in_period,
    explode_months,
    month_start,
)
from afterclinic.functions.numeric import truncated_minutes
from afterclinic.functions.text import activity_type, is_ambulatory
from afterclinic.operators.activity import (
    attribute_log_rows,
    fact_days,
    roster_activity,
    union_facts,
)
from afterclinic.operators.joins import join_lookup
from afterclinic.operators.roster import roster_accounts, roster_ids
from afterclinic.operators.slots import (
    PROVIDER_HOUR,
    is_clinic_hour,
    scheduled_segments,
)
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.stored import StoredTable
from afterclinic.sources.views import register_temp_views
from afterclinic.sources.workspace import get_result_dir
from afterclinic.study import PILOT, Period, Study

# Sentinel activity ids for the report's derived measures. Ids from the log are positive.
SCHEDULED_ID = -999
ACTIVE_ID = -998
OUTSIDE_ID = -997
# Hour of day assigned to placeholder rows.
PAD_HOUR = 12

REPORT_HOUR = ["activity_prov_id", "activity_date", "activity_hour"]
REPORT_KEY = [*REPORT_HOUR, "activity_id", "activity_type"]


def hourly_activity(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    output: str | None = None,
    split_midnight: bool = False,
) -> DataFrame:
    """Compute scheduled, active and outside-hours minutes by provider-hour for the report month.

    Per roster provider, date and hour, id -999 holds the scheduled minutes. Per type (AMB or OTHER),
    id -998 holds all active minutes, -997 repeats them if the hour has no scheduled time, and each
    id from the log holds that activity's minutes. Six zero-minute PAD rows per provider ensure that
    providers without activity still appear in charts.

    Overwrites the table at `output` and replaces the temp view `hourly_activity`. Slots that cross
    midnight may lose their minutes, unless `split_midnight` allocates them to the correct dates.
    """
    table = StoredTable(
        spark, output or get_result_dir(spark, "hourly_activity", source)
    )
    report = hourly_report(Extracts(spark, source), study.report_month, split_midnight)
    table.replace(report.drop("report_month"), as_of=str(study.as_of))
    return register_temp_views(table.read(), "hourly_activity")


def classified_activity(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Return the hourly report's source log rows with their provider and type (AMB or OTHER)."""
    tables = Extracts(spark, source)
    log = tables["activity_log"].filter(in_period("activity_ts", study.report_month))
    return join_lookup(log, roster_accounts(tables), "user_id").select(
        "prov_id",
        "user_id",
        day_of("activity_ts").alias("activity_date"),
        hour("activity_ts").alias("activity_hour"),
        "activity_id",
        activity_type("workspace").alias("activity_type"),
        "active_seconds",
    )


def active_minutes(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Sum active minutes per provider, date, hour and type in the report month."""
    activity = roster_activity(
        Extracts(spark, source), study.report_month, _ambulatory_flag()
    )
    return _logged_minutes(activity)


def minutes_by_activity(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Sum active minutes per hour and activity, including the null-id rows that the report omits."""
    activity = typed_activity(Extracts(spark, source), study.report_month)
    return _logged_minutes(activity, "activity_id")


def outside_hours_minutes(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Return active minutes for hours in the report month that have no scheduled time."""
    tables = Extracts(spark, source)
    period = study.report_month
    null_activity_id = lit(None).cast("bigint").alias("activity_id")
    activity = roster_activity(tables, period, null_activity_id, _ambulatory_flag())
    measures = aggregate_measures(activity, scheduled_segments(tables, period))
    return format_report(measures.filter(col("activity_id") == OUTSIDE_ID)).drop(
        "activity_id"
    )


def zero_padding(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Return the hourly report's placeholder rows: three measures on two dates per provider."""
    return format_report(_padding_rows(Extracts(spark, source), study.report_month))


def hourly_report(
    tables: Extracts, period: Period, split_midnight: bool = False
) -> DataFrame:
    """Build the report for one or more whole months in a single pass, keyed by `report_month`."""
    schedule = scheduled_segments(tables, period, split_midnight)
    measures = aggregate_measures(
        typed_activity(tables, period), schedule, fact_days(tables, period)
    )
    measures = measures.withColumn("report_month", month_start("day"))
    return format_report(
        measures.unionByName(_padding_rows(tables, period)), "report_month"
    )


def typed_activity(tables: Extracts, period: Period) -> DataFrame:
    """Return roster providers' activity with its `activity_id` and `ambulatory` flag."""
    log = tables["activity_log"].filter(in_period("activity_ts", period))
    return attribute_log_rows(
        log, roster_accounts(tables), "activity_id", _ambulatory_flag()
    )


def aggregate_measures(
    activity: DataFrame, schedule: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Sum `seconds` per provider, day, hour, `activity_id` and `activity_type` for all measures.

    A single aggregation sums `typed_activity` and scheduled segments at both the activity and hour
    grain, so each input is read and shuffled once. The totals are then unpivoted into measures.
    See `union_facts` for `days`.
    """
    ambulatory = col("ambulatory")
    seconds = col("active_seconds")
    # Grouping sets are equivalent, but Spark reshuffles their rows regardless of input partitioning.
    totals = (
        union_facts(activity, schedule, days)
        .withColumn("whole_hour", explode(lit([False, True])))
        .filter(col("whole_hour") | col("activity_id").isNotNull())
        .withColumn("activity_id", when(~col("whole_hour"), col("activity_id")))
        .groupBy(*PROVIDER_HOUR, "activity_id", "whole_hour")
        .agg(
            F.sum(when(ambulatory, seconds)).alias("ambulatory_seconds"),
            F.sum(when(~ambulatory, seconds)).alias("other_seconds"),
            F.sum("scheduled_minutes").alias("scheduled_minutes"),
        )
    )
    active_id = coalesce("activity_id", lit(ACTIVE_ID))
    outside_id = when(col("whole_hour") & ~is_clinic_hour(), OUTSIDE_ID)
    measures = [
        (lit(SCHEDULED_ID), "AMB", col("scheduled_minutes") * 60),
        (active_id, "AMB", col("ambulatory_seconds")),
        (active_id, "OTHER", col("other_seconds")),
        (outside_id, "AMB", col("ambulatory_seconds")),
        (outside_id, "OTHER", col("other_seconds")),
    ]
    stack_args = [
        c
        for id_, type_, value in measures
        for c in (id_.cast("bigint"), lit(type_), value)
    ]
    stacked = stack(lit(len(measures)), *stack_args).alias(
        "activity_id", "activity_type", "seconds"
    )
    return totals.select(*PROVIDER_HOUR, stacked).dropna(
        subset=["activity_id", "seconds"]
    )


def format_report(measures: DataFrame, *leading_cols: str) -> DataFrame:
    """Convert `aggregate_measures` output to the report schema, with any `leading_cols` first."""
    return measures.select(
        *leading_cols,
        *[
            col(name).alias(report_name)
            for name, report_name in zip(PROVIDER_HOUR, REPORT_HOUR)
        ],
        col("activity_id").cast("decimal(18,0)"),
        truncated_minutes(col("seconds")).alias("activity_minutes"),
        "activity_type",
    )


def _ambulatory_flag() -> Column:
    return is_ambulatory("workspace").alias("ambulatory")


def _logged_minutes(activity: DataFrame, *extra_keys: str) -> DataFrame:
    type_col = when(col("ambulatory"), "AMB").otherwise("OTHER").alias("activity_type")
    return (
        activity.groupBy(*PROVIDER_HOUR, *extra_keys, type_col)
        .agg(truncated_minutes(F.sum("active_seconds")).alias("activity_minutes"))
        .withColumnsRenamed(dict(zip(PROVIDER_HOUR, REPORT_HOUR)))
    )


def _padding_rows(tables: Extracts, period: Period) -> DataFrame:
    """Build zero-valued rows per measure at noon on each month's last day and one month earlier."""
    last_day = F.last_day("report_month")
    return (
        roster_ids(tables)
        .withColumn("report_month", explode_months(period))
        .withColumn("day", explode(array(last_day, add_months(last_day, -1))))
        .withColumn("activity_id", explode(lit([SCHEDULED_ID, ACTIVE_ID, OUTSIDE_ID])))
        .withColumns(
            {"hour": lit(PAD_HOUR), "activity_type": lit("PAD"), "seconds": lit(0)}
        )
    )
