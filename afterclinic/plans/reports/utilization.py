"""The weekly utilization report for the ambient documentation tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from afterclinic.functions.calendar import week_start
from afterclinic.operators.encounters import (
    PROVIDER_WEEK,
    flagged_encounters,
    is_eligible,
    weekly_counts,
)
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.study import PILOT, Study

MEASURES = ["total_amb_encounters", "total_encounters", "perc"]


def ambient_utilization_weekly(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Compute the weekly share of each provider's encounters that used the tool, sorted descending.

    `perc` is a fraction. Weeks with no usage are omitted, so averaging it overstates usage; see
    `adopter_weekly_use` for those weeks. Encounters with a null provider form one group per week.
    """
    providers = Extracts(spark, source)["providers"]
    provider_names = providers.select(
        col("prov_id").alias("visit_prov_id"), "prov_name"
    )
    return (
        weekly_adoption(spark, source, study=study)
        .join(provider_names, "visit_prov_id", "left")
        .select("visit_prov_id", "prov_name", "week_start", *MEASURES)
        .orderBy(desc("perc"), *PROVIDER_WEEK)
    )


def weekly_adoption(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Return the utilization report's counts and shares, unsorted and without provider names."""
    encounters = flagged_encounters(Extracts(spark, source), is_eligible(study))
    return weeks_with_use(weekly_counts(encounters))


def eligible_encounters(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Return one row per encounter eligible for the utilization report, with a tool usage flag."""
    encounters = flagged_encounters(Extracts(spark, source), is_eligible(study))
    return encounters.withColumn("week_start", week_start("encounter_date"))


def weeks_with_use(counts: DataFrame, *trailing_cols: str) -> DataFrame:
    """Build report rows from encounter counts for weeks with usage, appending any `trailing_cols`."""
    ambient_count = col("ambient_encounters")
    return counts.filter(ambient_count > 0).select(
        *PROVIDER_WEEK,
        ambient_count.alias("total_amb_encounters"),
        "total_encounters",
        (ambient_count / col("total_encounters")).alias("perc"),
        *trailing_cols,
    )
