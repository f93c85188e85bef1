"""Provider workload outside scheduled hours, by time and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    dayofweek,
    desc,
    inline,
    row_number,
    struct,
    when,
)

from afterclinic.functions.calendar import (
    SATURDAY,
    SUNDAY,
    day_of,
    explode_hours,
    month_start,
    week_start,
)
from afterclinic.functions.numeric import (
    zero_if_null,
    power_of_two,
    safe_divide,
    sum_or_zero,
)
from afterclinic.operators.activity import (
    provider_hours,
    roster_activity,
    workload_totals,
)
from afterclinic.operators.joins import (
    fits_in_broadcast,
    join_lookup,
    with_shuffle_hint,
)
from afterclinic.operators.roster import roster_accounts
from afterclinic.operators.slots import (
    PROVIDER_HOUR,
    clinic_hour_bitmask,
    has_hour,
    is_clinic_hour,
    is_open,
    scheduled_hours,
    split_across_midnight,
)
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.workspace import checkpoint, materialize
from afterclinic.study import PILOT, Study

EIGHT_HOURS_IN_MINUTES = 8 * 60


def workload_per_eight_hours(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Return monthly active and outside-hours minutes per eight scheduled hours.

    Normalizing makes part-time and full-time providers comparable. Excludes months with under 16
    offered hours, and work during weeks with no slots in that month (for example, during leave).
    """
    weekly_df = (
        provider_hours(Extracts(spark, source))
        .groupBy("prov_id", month_start("day").alias("month_start"), week_start("day"))
        .agg(*workload_totals(), F.sum("offered_minutes").alias("offered_minutes"))
        .filter(col("offered_minutes").isNotNull())
    )
    active_minutes = col("active_seconds") / 60
    outside_minutes = col("outside_seconds") / 60
    return (
        weekly_df.groupBy("prov_id", "month_start")
        .agg(*workload_totals(), F.sum("offered_minutes").alias("offered_minutes"))
        .filter(col("offered_minutes") >= study.clinic_month_minutes)
        .select(
            "prov_id",
            "month_start",
            "scheduled_minutes",
            active_minutes.alias("active_minutes"),
            outside_minutes.alias("outside_minutes"),
            safe_divide(
                active_minutes * EIGHT_HOURS_IN_MINUTES, "scheduled_minutes"
            ).alias("active_per_8h"),
            safe_divide(
                outside_minutes * EIGHT_HOURS_IN_MINUTES, "scheduled_minutes"
            ).alias("outside_per_8h"),
        )
    )


def outside_hours_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Split weekly outside-hours work into before, between and after clinic hours, and days off.

    Days with no clinic hours are split into weekdays and weekends. The five categories sum to the
    week's outside-hours seconds.
    """
    hour = col("hour")
    day_window = Window.partitionBy("prov_id", "day")
    clinic_hour = when(is_clinic_hour(), hour)
    first_hour = col("first_hour")
    last_hour = col("last_hour")
    is_weekend = dayofweek("day").isin(SATURDAY, SUNDAY)
    categories = {
        "before_seconds": hour < first_hour,
        "between_seconds": hour.between(first_hour, last_hour),
        "after_seconds": hour > last_hour,
        "weekday_off_seconds": first_hour.isNull() & ~is_weekend,
        "weekend_off_seconds": first_hour.isNull() & is_weekend,
    }
    return (
        provider_hours(Extracts(spark, source))
        .repartition("prov_id")
        .withColumn("first_hour", F.min(clinic_hour).over(day_window))
        .withColumn("last_hour", F.max(clinic_hour).over(day_window))
        .filter("logged")
        .groupBy("prov_id", week_start("day").alias("week_start"))
        .agg(
            *[
                sum_or_zero("outside_seconds", condition).alias(name)
                for name, condition in categories.items()
            ]
        )
    )


def top_outside_activities(
    spark: SparkSession, source: Source, *, places: int = 5
) -> DataFrame:
    """Return the top `places` activities by outside-hours time for each provider and month.

    Only activities with a positive total are ranked. `share` is relative to all ranked activities,
    including those below the cutoff. Ties are broken by ascending activity ID.
    """
    group_keys = ["prov_id", "month_start"]
    activity_totals_df = _outside_by_activity(Extracts(spark, source))
    activity_totals_df = checkpoint(
        activity_totals_df.filter(col("outside_seconds") > 0)
    )
    monthly_totals_df = activity_totals_df.groupBy(group_keys).agg(
        F.sum("outside_seconds").alias("all_seconds")
    )
    rank_window = Window.partitionBy(group_keys).orderBy(
        desc("outside_seconds"), "activity_id"
    )
    return (
        activity_totals_df.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .join(monthly_totals_df, group_keys)
        .withColumn("share", col("outside_seconds") / col("all_seconds"))
        .select(*group_keys, "place", "activity_id", "outside_seconds", "share")
    )


def outside_minutes_prorated(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily outside-hours work, prorated for partially scheduled hours.

    The hourly rule treats an hour with any scheduled minute as fully scheduled. `prorated_minutes`
    instead weights each hour's work by the fraction not covered by a slot, while `uncovered_minutes`
    counts only work in hours with no coverage. Overnight slots cover their actual hours.
    """
    tables = Extracts(spark, source)
    # Encode each hour's minutes as a 60-bit mask so overlapping slots merge with a bitwise OR.
    first_minute = col("first_minute")
    minute_bitmask = power_of_two(
        first_minute + col("scheduled_minutes")
    ) - power_of_two(first_minute)
    coverage_df = split_across_midnight(tables["slots"].filter(is_open())).select(
        *PROVIDER_HOUR, minute_bitmask.alias("minute_bits")
    )
    free_minutes = col("free_minutes")
    return (
        roster_activity(tables, None)
        .unionByName(coverage_df, allowMissingColumns=True)
        .groupBy(PROVIDER_HOUR)
        .agg(
            F.sum("active_seconds").alias("seconds"),
            (60 - bit_count(zero_if_null(bit_or("minute_bits")))).alias("free_minutes"),
        )
        .filter(col("seconds").isNotNull())
        .groupBy("prov_id", col("day").alias("activity_date"))
        .agg(
            (sum_or_zero("seconds") / 60).alias("active_minutes"),
            (sum_or_zero("seconds", free_minutes == 60) / 60).alias(
                "uncovered_minutes"
            ),
            (F.sum(col("seconds") * free_minutes) / 3600).alias("prorated_minutes"),
        )
    )


def _outside_by_activity(tables: Extracts) -> DataFrame:
    """Aggregate `outside_seconds` by roster provider, month and activity.

    Pre-aggregating by hour and activity would barely reduce the row count, so log rows are joined
    to their account's clinic hours and aggregated directly by month. If the schedule is too large
    to broadcast, the hour is added to the join key. This spreads even the busiest account over
    thousands of keys without an extra scan of the log to detect skew.
    """
    accounts_df = roster_accounts(tables)
    schedules_df = (
        scheduled_hours(tables)
        .groupBy("prov_id", "day")
        .agg(clinic_hour_bitmask().alias("clinic_hours"))
        .groupBy("prov_id")
        .agg(collect_list(struct("day", "clinic_hours")).alias("days"))
    )
    account_schedules_df = join_lookup(accounts_df, schedules_df, "prov_id")
    account_days_df = materialize(
        account_schedules_df.select("user_id", inline("days"))
    )
    log_df = (
        tables["activity_log"]
        .dropna(subset=["user_id", "activity_ts", "activity_id"])
        .withColumns({"day": day_of("activity_ts"), "hour": F.hour("activity_ts")})
    )
    in_clinic = has_hour("clinic_hours", "hour")
    if fits_in_broadcast(account_days_df):
        outside_df = log_df.join(
            broadcast(account_days_df), ["user_id", "day"], "left"
        ).filter(~in_clinic)
    else:
        clinic_hours_df = (
            account_days_df.withColumn("hour", explode_hours())
            .filter(in_clinic)
            .drop("clinic_hours")
        )
        outside_df = log_df.join(
            with_shuffle_hint(clinic_hours_df), ["user_id", "day", "hour"], "left_anti"
        )
    return (
        outside_df.groupBy(
            "user_id", month_start("day").alias("month_start"), "activity_id"
        )
        .agg(F.sum("active_seconds").alias("seconds"))
        .join(accounts_df, "user_id")
        .groupBy("prov_id", "month_start", "activity_id")
        .agg(F.sum("seconds").alias("outside_seconds"))
    )
