"""Control totals that reconcile the extracts with the reports.

Each row gets one status in the `fate` column: the first reason, in the order listed, that fully or
partly excludes it from the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, lit, when

from afterclinic.functions.calendar import MINUTES_PER_DAY, minute_of_day, month_start
from afterclinic.functions.numeric import holds, sum_or_zero
from afterclinic.operators.closure import is_usable, named_closure_series
from afterclinic.operators.encounters import in_pilot, is_visit
from afterclinic.operators.joins import join_lookup
from afterclinic.operators.roster import (
    is_active_internal,
    reportable_specialty_lines,
    roster_ids,
)
from afterclinic.operators.slots import (
    is_template,
    is_unblocked,
    minutes_by_time_of_day,
)
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.study import PILOT, Study


def activity_seconds_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile all logged seconds with the hourly report, by month and status.

    The statuses are 'no_time', 'unknown_user', 'no_provider', 'not_active_internal',
    'no_specialty', 'totals_only' (no activity id) and 'reported'. `late_rows` counts rows loaded
    after the first day of the next month, which a report run on that day would have missed.
    """
    tables = Extracts(spark, source)
    account_totals = (
        tables["activity_log"]
        .withColumn("month_start", month_start("activity_ts"))
        .groupBy(
            "user_id", "month_start", col("activity_id").isNull().alias("no_activity")
        )
        .agg(
            count("*").alias("row_count"),
            sum_or_zero("active_seconds").alias("active_seconds"),
            count_if(col("loaded_on") > add_months("month_start", 1)).alias(
                "late_rows"
            ),
        )
    )
    account_status = col("standing")
    status = (
        when(col("month_start").isNull(), "no_time")
        .when(account_status.isNull(), "unknown_user")
        .when((account_status == "reported") & col("no_activity"), "totals_only")
        .otherwise(account_status)
    )
    return (
        account_totals.join(_account_reporting_status(tables), "user_id", "left")
        .groupBy("month_start", status.alias("fate"))
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("row_count", "active_seconds", "late_rows")
            ]
        )
    )


def slot_minutes_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile template slot minutes by month, including blocked, off-roster and overnight slots.

    The statuses are 'no_start', 'off_roster', 'blocked', 'bad_length' (null or negative),
    'reaches_midnight' (minutes may be lost) and 'counted'. `raw_minutes` sums the slot lengths, and
    `reported_minutes` is the total that `scheduled_minutes` reports for the same slots.
    """
    tables = Extracts(spark, source)
    length = col("slot_length")
    slot_status = (
        when(col("slot_start").isNull(), "no_start")
        .when(~holds(is_unblocked()), "blocked")
        .when(length.isNull() | (length < 0), "bad_length")
        .when(
            minute_of_day("slot_start") + length >= MINUTES_PER_DAY, "reaches_midnight"
        )
        .otherwise("counted")
    )
    provider_totals = (
        tables["slots"]
        .filter(is_template())
        .groupBy(
            "prov_id",
            month_start("slot_start").alias("month_start"),
            slot_status.alias("fate"),
        )
        .agg(
            count("*").alias("slots"),
            F.sum(length).alias("raw"),
            F.sum(minutes_by_time_of_day()).alias("credited"),
        )
    )
    status = col("fate")
    is_off_roster = col("on_roster").isNull() & (status != "no_start")
    is_reported = status.isin("bad_length", "reaches_midnight", "counted")
    roster = roster_ids(tables).withColumn("on_roster", lit(True))
    return (
        provider_totals.join(roster, "prov_id", "left")
        .withColumn("fate", when(is_off_roster, "off_roster").otherwise(status))
        .groupBy("month_start", "fate")
        .agg(
            sum_or_zero("slots").alias("slot_count"),
            sum_or_zero("raw").alias("raw_minutes"),
            sum_or_zero("credited", is_reported).alias("reported_minutes"),
        )
    )


def session_reconciliation(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Reconcile all ambient sessions with the utilization report, by encounter month and status.

    The statuses are 'unknown_encounter', 'no_date', 'other_type', 'before_pilot' and 'counted'.
    Summing `encounters` over the 'counted' rows gives the report's ambient encounter total.
    """
    tables = Extracts(spark, source)
    records = tables["encounters"].withColumn("known", lit(True))
    records = records.unionByName(tables["ambient_sessions"], allowMissingColumns=True)
    status = (
        when(col("known").isNull(), "unknown_encounter")
        .when(col("encounter_date").isNull(), "no_date")
        .when(~holds(is_visit(study)), "other_type")
        .when(~in_pilot(study), "before_pilot")
        .otherwise("counted")
    )
    return (
        records.groupBy("encounter_id")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("known", "encounter_date", "encounter_type")
            ],
            count_if(col("known").isNull()).alias("sessions"),
        )
        .filter(col("sessions") > 0)
        .groupBy(
            month_start("encounter_date").alias("month_start"), status.alias("fate")
        )
        .agg(F.sum("sessions").alias("sessions"), count("*").alias("encounters"))
    )


def closure_reconciliation(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Reconcile all weekly metric rows with per-user closure times, by month and status.

    The statuses are 'unknown_series', 'other_series' (another metric or level), 'unusable' (no
    total or no positive sample size), 'unknown_department', 'unknown_user' and 'counted'.
    """
    tables = Extracts(spark, source)
    all_series = tables["metric_summaries"].select(
        "summary_id", lit(True).alias("known")
    )
    closure = named_closure_series(tables, study).withColumn("is_closure", lit(True))
    status = (
        when(col("known").isNull(), "unknown_series")
        .when(col("is_closure").isNull(), "other_series")
        .when(~col("usable"), "unusable")
        .when(col("department_id").isNull(), "unknown_department")
        .when(col("user_id").isNull(), "unknown_user")
        .otherwise("counted")
    )
    return (
        tables["weekly_metrics"]
        .groupBy("summary_id", "week_dt", holds(is_usable()).alias("usable"))
        .agg(count("*").alias("copies"))
        .join(all_series, "summary_id", "left")
        .join(closure, "summary_id", "left")
        .groupBy(month_start("week_dt").alias("month_start"), status.alias("fate"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
        )
    )


def _account_reporting_status(tables: Extracts) -> DataFrame:
    """Return a status per `user_id`: 'reported', or the reason it maps to no roster provider."""
    line_counts = (
        reportable_specialty_lines(tables)
        .groupBy("prov_id")
        .agg(count("*").alias("lines"))
    )
    provider_status = when(
        is_active_internal(),
        when(col("lines") > 0, "reported").otherwise("no_specialty"),
    ).otherwise("not_active_internal")
    providers = (
        tables["providers"]
        .join(line_counts, "prov_id", "left")
        .select("prov_id", provider_status.alias("standing"))
    )
    accounts = join_lookup(tables["employees"], providers, "prov_id", "left")
    return accounts.select("user_id", "standing").fillna({"standing": "no_provider"})
