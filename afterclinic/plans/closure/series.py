"""Week-over-week changes in closure series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    lag,
    least,
    lit,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from afterclinic.operators.closure import SAME_DAY, THREE_DAY, closure_weeks
from afterclinic.operators.runs import number_runs
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.study import PILOT, Study

# Fitted values this close to 0 are floating-point noise.
EPSILON = 1e-9


def closure_slow_runs(
    spark: SparkSession, source: Source, *, study: Study = PILOT, min_weeks: int = 3
) -> DataFrame:
    """Find sustained chart backlogs: runs of consecutive weeks that miss the three-day target.

    A run must last at least `min_weeks`. A missing or invalid week ends it.
    """
    series_window = Window.partitionBy("summary_id").orderBy("week_dt")
    is_slow = col("mean_days") > THREE_DAY
    is_consecutive = datediff("week_dt", lag("week_dt").over(series_window)) == 7
    weeks = closure_weeks(Extracts(spark, source), study)
    return (
        number_runs(
            weeks,
            series_window,
            continues=is_consecutive & lag(is_slow).over(series_window),
        )
        .filter(is_slow)
        .groupBy("summary_id", "run")
        .agg(
            F.min("week_dt").alias("first_week"),
            F.max("week_dt").alias("last_week"),
            F.max("user_id").alias("user_target"),
            count("*").cast("int").alias("run_weeks"),
            F.sum("sample_size").alias("closed_encounters"),
            F.max("mean_days").alias("worst_days"),
        )
        .filter(col("run_weeks") >= min_weeks)
        .drop("run")
    )


def closure_band_transitions(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Count transitions between same-day, three-day and slower bands, before and during the pilot.

    A transition is a pair of weeks in one series that are seven days apart, assigned to the phase
    of the later week. Shares sum to 1 within each `phase` and `from_band`.
    """
    days = col("mean_days")
    band = (
        when(days <= SAME_DAY, "same_day")
        .when(days <= THREE_DAY, "three_day")
        .otherwise("slower")
    )
    previous_week_window = (
        Window.partitionBy("summary_id")
        .orderBy(unix_date("week_dt"))
        .rangeBetween(-7, -7)
    )
    phase = when(col("week_dt") < study.pilot_start, "before").otherwise("pilot")
    from_band_window = Window.partitionBy("phase", "from_band")
    return (
        closure_weeks(Extracts(spark, source), study)
        .withColumn("to_band", band)
        .withColumn("from_band", F.max("to_band").over(previous_week_window))
        .filter(col("from_band").isNotNull())
        .groupBy(phase.alias("phase"), "from_band", "to_band")
        .agg(count("*").alias("transitions"))
        .withColumn(
            "share", col("transitions") / F.sum("transitions").over(from_band_window)
        )
    )


def closure_whole_day_flags(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Count the series that meet each closure target per week, using exact and truncated days.

    A source that uses integer division truncates 1.9 days to 1 and flags it as same-day. The
    difference between the two counts shows how much truncation overstates compliance.
    """
    days = col("mean_days")
    return (
        closure_weeks(Extracts(spark, source), study)
        .groupBy("week_dt")
        .agg(
            count("*").alias("series_count"),
            count_if(days <= SAME_DAY).alias("same_day_exact"),
            count_if(days < SAME_DAY + 1).alias("same_day_whole"),
            count_if(days <= THREE_DAY).alias("three_day_exact"),
            count_if(days < THREE_DAY + 1).alias("three_day_whole"),
        )
    )


def closure_trend_break(
    spark: SparkSession, source: Source, *, study: Study = PILOT, min_weeks: int = 3
) -> DataFrame:
    """Estimate each closure series' linear trend and its level shift at the start of the pilot.

    Fits `mean_days = start_days + trend_per_week * t + step_days * (t >= 0)` by least squares,
    where t is weeks since the pilot began, for series with at least `min_weeks` in each phase. The
    model is two parallel lines, so the shared slope is fitted after mean-centring each phase.
    """
    series_window = Window.partitionBy("summary_id")
    phase_window = Window.partitionBy("summary_id", "post")
    t = col("t")
    days = col("mean_days")
    is_post = col("post")
    dt = col("centred_t")
    dy = col("centred_days")
    trend = col("trend")
    fitted = (
        closure_weeks(Extracts(spark, source), study)
        .repartition("summary_id")
        .withColumn("t", datediff("week_dt", lit(study.pilot_start)) / 7)
        .withColumn("post", t >= 0)
        .withColumns(
            {
                "centred_t": t - avg(t).over(phase_window),
                "centred_days": days - avg(days).over(phase_window),
            }
        )
        .withColumn(
            "trend",
            try_divide(
                F.sum(dt * dy).over(series_window), F.sum(dt * dt).over(series_window)
            ),
        )
    )

    def fit_intercept(in_phase: Column) -> Column:
        return avg(when(in_phase, days - trend * t))

    estimates = {
        "start_days": fit_intercept(~is_post),
        "trend_per_week": F.max(trend),
        "step_days": fit_intercept(is_post) - fit_intercept(~is_post),
        "rmse": sqrt(avg((dy - trend * dt) ** 2)),
    }
    return (
        fitted.groupBy("summary_id")
        .agg(
            count_if(~is_post).cast("int").alias("weeks_before"),
            count_if(is_post).cast("int").alias("weeks_after"),
            *[
                when(F.abs(value) <= EPSILON, 0.0).otherwise(value).alias(name)
                for name, value in estimates.items()
            ],
        )
        .filter(least("weeks_before", "weeks_after") >= min_weeks)
    )
