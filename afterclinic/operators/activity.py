"""Active time in the health record system, in total and outside scheduled hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, when

from afterclinic.functions.calendar import day_of, in_period
from afterclinic.functions.numeric import zero_if_null, sum_or_zero
from afterclinic.operators.dealing import repartition_for_aggregation
from afterclinic.operators.joins import join_additive, join_lookup
from afterclinic.operators.roster import roster_accounts
from afterclinic.operators.slots import (
    PROVIDER_HOUR,
    is_clinic_hour,
    is_template,
    scheduled_segments,
)
from afterclinic.sources.extracts import Extracts
from afterclinic.study import Period

WORKLOAD_MEASURES = ["scheduled_minutes", "active_seconds", "outside_seconds"]


def attribute_log(
    log: DataFrame, accounts: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Join the log to `accounts`, returning `active_seconds` by `day` and `hour` to be summed.

    `user_id` is replaced by the other columns of `accounts`. Rows with no timestamp or no matching
    account are dropped, null seconds count as 0, and duplicate rows all count. `extra_cols` are
    passed through.
    """
    activity = _to_hourly_activity(log, *extra_cols)
    return join_additive(activity, accounts, "user_id", ["active_seconds"]).drop(
        "user_id"
    )


def attribute_log_rows(
    log: DataFrame, accounts: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Like `attribute_log`, for `extra_cols` so granular that pre-aggregating wastes a shuffle."""
    activity = _to_hourly_activity(log, *extra_cols)
    return join_lookup(activity, accounts, "user_id", spread_by=["day", "hour"]).drop(
        "user_id"
    )


def roster_activity(
    tables: Extracts, period: Period | None, *extra_cols: Column | str
) -> DataFrame:
    """Attribute the period's activity log to roster providers (`prov_id`) with `attribute_log`."""
    log = tables["activity_log"].filter(in_period("activity_ts", period))
    return attribute_log(log, roster_accounts(tables), *extra_cols)


def fact_days(tables: Extracts, period: Period | None) -> DataFrame:
    """Return the account or provider and day of the period's log rows and slots, without a join."""
    log = tables["activity_log"].filter(in_period("activity_ts", period))
    slots = tables["slots"].filter(in_period("slot_start", period) & is_template())
    log_days = log.select("user_id", day_of("activity_ts"))
    return (
        log_days.union(slots.select("prov_id", day_of("slot_start")))
        .toDF("owner", "day")
        .dropna()
    )


def union_facts(
    activity: DataFrame, schedule: DataFrame, days: DataFrame | None
) -> DataFrame:
    """Union attributed activity and scheduled segments for aggregation by provider and hour.

    If `days` (the inputs' `fact_days`) is given, large inputs are repartitioned by provider and day.
    """
    facts = activity.unionByName(schedule, allowMissingColumns=True)
    return (
        facts
        if days is None
        else repartition_for_aggregation(facts, ["prov_id", "day"], like=days)
    )


def align_with_schedule(
    activity: DataFrame, schedule: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Return one row per provider, `day` and `hour` with attributed activity or scheduled time.

    Each row has the `WORKLOAD_MEASURES`, the `offered_minutes` of slots starting in that hour, and
    a `logged` flag for any activity. Aggregating the union of both inputs takes one shuffle and no
    join. The result has at most 24 rows per provider per day regardless of volume, so windows
    partitioned by provider are safe from skew. See `union_facts` for `days`.
    """
    return (
        union_facts(activity, schedule, days)
        .groupBy(PROVIDER_HOUR)
        .agg(
            sum_or_zero("scheduled_minutes").alias("scheduled_minutes"),
            F.sum("offered_minutes").alias("offered_minutes"),
            sum_or_zero("active_seconds").alias("active_seconds"),
            F.sum("active_seconds").isNotNull().alias("logged"),
        )
        .withColumn(
            "outside_seconds",
            when(is_clinic_hour(), 0).otherwise(col("active_seconds")),
        )
    )


def provider_hours(tables: Extracts, period: Period | None = None) -> DataFrame:
    """Align roster activity with the schedule, for a period or for all dates."""
    activity = roster_activity(tables, period)
    schedule = scheduled_segments(tables, period)
    return align_with_schedule(activity, schedule, fact_days(tables, period))


def workload_totals() -> list[Column]:
    """Return a sum expression for each of the `WORKLOAD_MEASURES`, aliased to the measure name."""
    return [sum_or_zero(measure).alias(measure) for measure in WORKLOAD_MEASURES]


def _to_hourly_activity(log: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return log.dropna(subset=["user_id", "activity_ts"]).select(
        "user_id",
        day_of("activity_ts").alias("day"),
        hour("activity_ts").alias("hour"),
        *extra_cols,
        zero_if_null("active_seconds").cast("bigint").alias("active_seconds"),
    )
