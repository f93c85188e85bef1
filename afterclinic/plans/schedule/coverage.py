"""Classify months, weeks, days and hours as clinic time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from afterclinic.functions.calendar import (
    day_of,
    explode_days,
    explode_hours,
    explode_months,
    explode_weeks,
    month_start,
    week_key,
    week_start,
)
from afterclinic.functions.text import yes_no
from afterclinic.operators.roster import roster_ids
from afterclinic.operators.slots import (
    clinic_hour_bitmask,
    has_hour,
    is_clinic_hour,
    is_open,
    scheduled_hours,
)
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.study import PILOT, Study


def provider_hour_calendar(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Return one row per roster provider, day and hour of the report month, for gap-free charts."""
    days_df = roster_ids(Extracts(spark, source)).withColumn(
        "base_date", explode_days(study.report_month)
    )
    calendar_cols = {
        "week_key": week_key("base_date"),
        "week_start": week_start("base_date"),
        "month_start": month_start("base_date"),
    }
    hour = explode_hours().alias("base_hour")
    return days_df.withColumns(calendar_cols).select(
        "prov_id", "base_date", hour, *calendar_cols
    )


def unscheduled_weeks(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Return the weeks of the report month in which a roster provider offered no patient time.

    Weeks that cross a month boundary are evaluated only on their days within the month. Any slot
    with a non-null length, including 0, marks the week as scheduled.
    """
    tables = Extracts(spark, source)
    month = study.report_month
    scheduled_weeks_df = (
        tables["slots"]
        .filter(is_open(month) & col("slot_length").isNotNull())
        .select("prov_id", week_start(day_of("slot_start")).alias("week_start"))
        .distinct()
    )
    clamped_week_start = greatest("week_start", lit(month.first))
    return (
        roster_ids(tables)
        .withColumn("week_start", explode_weeks(month))
        .join(scheduled_weeks_df, ["prov_id", "week_start"], "left_anti")
        .select("prov_id", week_key(clamped_week_start).alias("week_key"), "week_start")
    )


def low_volume_months(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    include_empty: bool = False,
) -> DataFrame:
    """Return the months in which a roster provider offered fewer than 16 hours of patient time.

    A slot's full length is attributed to its start month. Months with no slots of non-null length
    are returned only if `include_empty` is set, and only within the observed period.
    """
    tables = Extracts(spark, source)
    roster_df = roster_ids(tables)
    lengths_df = (
        tables["slots"]
        .filter(is_open())
        .select(
            "prov_id", month_start("slot_start").alias("month_start"), "slot_length"
        )
    )
    if include_empty:
        lengths_df = lengths_df.union(
            roster_df.select("prov_id", explode_months(study.observed), lit(0))
        )
    return (
        lengths_df.groupBy("prov_id", "month_start")
        .agg(F.sum("slot_length").alias("minutes"))
        .filter(col("minutes") < study.clinic_month_minutes)
        .join(roster_df, "prov_id")
        .select("prov_id", "month_start", (col("minutes") / 60).alias("monthly_hours"))
    )


def clinic_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return a clinic-day flag and the first and last clinic hours for each day with offered slots.

    A day is not a clinic day if its slots have no length or their minutes are dropped at midnight.
    """
    clinic_hour = when(is_clinic_hour(), col("hour"))
    return (
        scheduled_hours(Extracts(spark, source))
        .groupBy("prov_id", col("day").alias("scheduled_date"))
        .agg(
            yes_no(count(clinic_hour) > 0).alias("clinic_day"),
            count(clinic_hour).cast("int").alias("clinic_hours"),
            F.min(clinic_hour).alias("first_hour"),
            F.max(clinic_hour).alias("last_hour"),
        )
    )


def clinic_flags(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Return clinic month, week, day and hour flags for every provider-hour of the report month.

    A month is a clinic month unless `low_volume_months` returns it, so a month with no slots
    qualifies. A week is a clinic week unless `unscheduled_weeks` returns it.
    """
    tables = Extracts(spark, source)
    month = study.report_month
    scheduled_days_df = (
        scheduled_hours(tables, month)
        .groupBy("prov_id", col("day").alias("base_date"))
        .agg(
            F.sum("offered_minutes").alias("offered"),
            clinic_hour_bitmask().alias("clinic_hours"),
        )
    )
    monthly_minutes = F.sum("offered").over(Window.partitionBy("prov_id"))
    weekly_minutes = F.sum("offered").over(Window.partitionBy("prov_id", "week_start"))
    flags = {
        "clinic_month": yes_no(
            monthly_minutes.isNull() | (monthly_minutes >= study.clinic_month_minutes)
        ),
        "clinic_week": yes_no(weekly_minutes.isNotNull()),
        "clinic_day": yes_no(col("clinic_hours") > 0),
    }
    # Joins and windows run at daily grain. Explode to hours last to avoid shuffling hourly rows.
    return (
        roster_ids(tables)
        .withColumn("base_date", explode_days(month))
        .join(scheduled_days_df, ["prov_id", "base_date"], "left")
        .withColumn("week_start", week_start("base_date"))
        .withColumns(flags)
        .withColumn("base_hour", explode_hours())
        .withColumn("clinic_hour", yes_no(has_hour("clinic_hours", "base_hour")))
        .select(
            "prov_id", "base_date", "base_hour", "week_start", *flags, "clinic_hour"
        )
    )
