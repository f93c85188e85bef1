"""Provider workload trends over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, median

from afterclinic.functions.calendar import (
    explode_days,
    explode_months,
    month_start,
    week_start,
)
from afterclinic.functions.numeric import safe_divide, sum_or_zero
from afterclinic.operators.activity import provider_hours, roster_activity
from afterclinic.operators.roster import roster_ids
from afterclinic.operators.runs import number_runs, cumulative_window
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.study import PILOT, Study


def workload_month_over_month(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Compare each provider's scheduled, active and outside-hours seconds with the previous month.

    Covers every roster provider and full month of the observed period, filling empty months with 0.
    `change_ratio` is null unless the previous month's total is positive.
    """
    tables = Extracts(spark, source)
    months = study.observed.whole_months
    month_spine_df = roster_ids(tables).withColumn(
        "month_start", explode_months(months)
    )
    measure_window = Window.partitionBy("prov_id", "measure").orderBy("month_start")
    change = col("total_seconds") - col("previous_seconds")
    return (
        provider_hours(tables, months)
        .withColumn("month_start", month_start("day"))
        .unionByName(month_spine_df, allowMissingColumns=True)
        .groupBy("prov_id", "month_start")
        .agg(
            (sum_or_zero("scheduled_minutes") * 60).alias("scheduled"),
            sum_or_zero("active_seconds").alias("active"),
            sum_or_zero("outside_seconds").alias("outside"),
        )
        .unpivot(["prov_id", "month_start"], None, "measure", "total_seconds")
        .withColumn("previous_seconds", lag("total_seconds").over(measure_window))
        .withColumn("change_ratio", safe_divide(change, "previous_seconds"))
    )


def rolling_outside_hours(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Return each provider's daily outside-hours seconds with trailing 7-day and 28-day totals.

    Covers every roster provider and day of the observed period. Earlier work is excluded.
    """
    tables = Extracts(spark, source)
    date_spine_df = roster_ids(tables).withColumn("day", explode_days(study.observed))
    daily_df = (
        provider_hours(tables, study.observed)
        .filter(col("outside_seconds") != 0)
        .unionByName(date_spine_df, allowMissingColumns=True)
        .groupBy("prov_id", col("day").alias("activity_date"))
        .agg(sum_or_zero("outside_seconds").alias("outside_seconds"))
    )
    provider_window = Window.partitionBy("prov_id").orderBy("activity_date")
    running_totals = {
        "seconds_so_far": F.sum("outside_seconds").over(
            cumulative_window(provider_window)
        ),
        "days_so_far": count_if(col("outside_seconds") > 0).over(
            cumulative_window(provider_window)
        ),
    }

    # Spark recomputes a sliding window frame for each row, so subtract running totals instead.
    def trailing_sum(running_total_col: str, num_days: int) -> Column:
        return col(running_total_col) - lag(running_total_col, num_days, 0).over(
            provider_window
        )

    return daily_df.withColumns(running_totals).select(
        *daily_df.columns,
        trailing_sum("seconds_so_far", 7).alias("seconds_7d"),
        trailing_sum("seconds_so_far", 28).alias("seconds_28d"),
        trailing_sum("days_so_far", 28).cast("int").alias("days_worked_28d"),
    )


def outside_hours_spikes(
    spark: SparkSession, source: Source, *, min_weeks: int = 8, deviations: float = 4
) -> DataFrame:
    """Return the weeks in which a provider's outside-hours work spikes above their own baseline.

    The baseline is the median over weeks with any logged work. A spike exceeds it by more than
    `deviations` times the median absolute deviation (MAD). Providers with fewer than `min_weeks`
    such weeks, or with a MAD of 0, are excluded.
    """
    provider_window = Window.partitionBy("prov_id")
    excess = col("outside_seconds") - col("median_seconds")
    mad = col("mad_seconds")
    return (
        provider_hours(Extracts(spark, source))
        .filter("logged")
        .groupBy("prov_id", week_start("day").alias("week_start"))
        .agg(F.sum("outside_seconds").alias("outside_seconds"))
        .withColumn("weeks", count("*").over(provider_window))
        .withColumn("median_seconds", median("outside_seconds").over(provider_window))
        .withColumn("mad_seconds", median(F.abs(excess)).over(provider_window))
        .filter((col("weeks") >= min_weeks) & (mad > 0) & (excess > deviations * mad))
        .drop("weeks")
    )


def days_without_rest(
    spark: SparkSession, source: Source, *, min_days: int = 7
) -> DataFrame:
    """Return runs of at least `min_days` consecutive active days for each provider.

    A day is active if the provider's total seconds in the health record system exceed 0.
    """
    active_days_df = (
        roster_activity(Extracts(spark, source), None)
        .groupBy("prov_id", "day")
        .agg(F.sum("active_seconds").alias("seconds"))
        .filter(col("seconds") > 0)
    )
    provider_window = Window.partitionBy("prov_id").orderBy("day")
    is_consecutive = datediff("day", lag("day").over(provider_window)) == 1
    return (
        number_runs(active_days_df, provider_window, continues=is_consecutive)
        .groupBy("prov_id", "run")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count("*").cast("int").alias("run_days"),
            F.sum("seconds").alias("active_seconds"),
        )
        .filter(col("run_days") >= min_days)
        .drop("run")
    )
