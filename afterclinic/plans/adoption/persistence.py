"""Retention and discontinuation among adopters of the tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lit,
    map_from_entries,
    product,
    sequence,
    sqrt,
    struct,
    try_element_at,
    unix_date,
    when,
)

from afterclinic.functions.calendar import weeks_between
from afterclinic.functions.numeric import zero_if_null, safe_divide
from afterclinic.operators.encounters import (
    PROVIDER_WEEK,
    latest_pilot_visit,
    pilot_visits,
    weekly_counts,
)
from afterclinic.operators.runs import cumulative_window
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.study import PILOT, Study

# Tolerance below the lower control limit, so that floating-point error does not trigger alerts.
ALERT_MARGIN = 1e-9


def adopter_weekly_use(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Return each adopter's weekly usage, including weeks with no usage or no encounters.

    Follow-up runs from the first week of use through the latest week in which any provider has an
    encounter. `cumulative_share` is the ambient share of the adopter's follow-up encounters so far.
    """
    cumulative = cumulative_window(
        Window.partitionBy("visit_prov_id").orderBy("week_start")
    )
    ambient = col("ambient_encounters")
    total = col("total_encounters")
    return _follow_up_weeks(Extracts(spark, source), study).select(
        *PROVIDER_WEEK,
        "weeks_since",
        total,
        ambient,
        safe_divide(ambient, total).alias("use_share"),
        (F.sum(ambient).over(cumulative) / F.sum(total).over(cumulative)).alias(
            "cumulative_share"
        ),
    )


def adoption_retention_cohorts(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Compute weekly retention for provider cohorts defined by their first week of use.

    Providers may lapse and resume, so `retention` can rise again.
    """
    return (
        _follow_up_weeks(Extracts(spark, source), study)
        .groupBy("cohort_week", "weeks_since")
        .agg(
            count("*").alias("cohort_size"),
            count_if(col("total_encounters") > 0).alias("working_providers"),
            count_if(col("ambient_encounters") > 0).alias("using_providers"),
        )
        .withColumn("retention", safe_divide("using_providers", "cohort_size"))
    )


def utilization_drop_alerts(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    baseline_weeks: int = 4,
    min_baseline: int = 20,
    sigmas: float = 3,
) -> DataFrame:
    """Return weeks in which a provider's usage falls significantly below their rolling baseline.

    Uses a control chart for proportions (p-chart). The baseline pools the previous `baseline_weeks`
    calendar weeks and requires at least `min_baseline` encounters. The lower control limit is
    `sigmas` binomial standard errors below it.
    """
    window = (
        Window.partitionBy("visit_prov_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    baseline = F.sum("total_encounters").over(window)
    baseline_share = col("baseline_share")
    standard_error = sqrt(
        baseline_share * (1 - baseline_share) / col("total_encounters")
    )
    return (
        weekly_counts(pilot_visits(Extracts(spark, source), study))
        .select(
            *PROVIDER_WEEK,
            "total_encounters",
            safe_divide("ambient_encounters", "total_encounters").alias("use_share"),
            baseline.alias("baseline_encounters"),
            safe_divide(F.sum("ambient_encounters").over(window), baseline).alias(
                "baseline_share"
            ),
        )
        .withColumn("lower_limit", baseline_share - sigmas * standard_error)
        .filter(col("baseline_encounters") >= min_baseline)
        .filter(col("lower_limit") - col("use_share") > ALERT_MARGIN)
    )


def discontinuation_survival(
    spark: SparkSession, source: Source, *, study: Study = PILOT, quiet_days: int = 28
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for days until adopters stop using the tool.

    An adopter has stopped if their last use is at least `quiet_days` before the end of follow-up.
    The others are right-censored: they count as at risk through their last observed use.
    """
    tables = Extracts(spark, source)
    stopped = datediff(latest_pilot_visit(tables, study), "last_use") >= quiet_days
    durations = (
        pilot_visits(tables, study)
        .filter("ambient")
        .groupBy("visit_prov_id")
        .agg(
            F.min("encounter_date").alias("first_use"),
            F.max("encounter_date").alias("last_use"),
        )
        .select(
            datediff("last_use", "first_use").alias("days_used"), stopped.alias("ended")
        )
        .groupBy("days_used")
        .agg(
            count_if("ended").alias("stopped"),
            count_if(~col("ended")).alias("censored"),
        )
    )
    # At most one row per pilot day remains, so unpartitioned windows are safe here.
    at_risk_window = cumulative_window(Window.orderBy(desc("days_used")))
    at_risk = F.sum(col("stopped") + col("censored")).over(at_risk_window)
    conditional_survival = 1 - col("stopped") / col("at_risk")
    survival = product(conditional_survival).over(
        cumulative_window(Window.orderBy("days_used"))
    )
    risk_table = durations.select(
        "days_used", at_risk.alias("at_risk"), "stopped", "censored"
    )
    return risk_table.withColumn("survival", survival)


def _follow_up_weeks(tables: Extracts, study: Study) -> DataFrame:
    """Return one row per adopter and follow-up week, with that week's encounter counts.

    Each provider's counts are collected into a map with at most one entry per calendar week, so
    missing weeks can be zero-filled without joining back to the encounters.
    """
    counts = struct("total_encounters", "ambient_encounters")
    usage_week = when(col("ambient_encounters") > 0, col("week_start"))
    week_counts = try_element_at("counts", "week_start")
    return (
        weekly_counts(pilot_visits(tables, study))
        .groupBy("visit_prov_id")
        .agg(
            F.min(usage_week).alias("cohort_week"),
            map_from_entries(collect_list(struct("week_start", counts))).alias(
                "counts"
            ),
        )
        .filter(col("cohort_week").isNotNull())
        .withColumn(
            "last_week", weeks_between("cohort_week", latest_pilot_visit(tables, study))
        )
        .withColumn("weeks_since", explode(sequence(lit(0), "last_week")))
        .withColumn("week_start", date_add("cohort_week", 7 * col("weeks_since")))
        .select(
            *PROVIDER_WEEK,
            "cohort_week",
            "weeks_since",
            zero_if_null(week_counts["total_encounters"]).alias("total_encounters"),
            zero_if_null(week_counts["ambient_encounters"]).alias("ambient_encounters"),
        )
    )
