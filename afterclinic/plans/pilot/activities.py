"""Changes in time spent per activity after adopting the tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from afterclinic.functions.calendar import day_of
from afterclinic.functions.numeric import safe_divide, sum_or_zero
from afterclinic.operators.encounters import encounter_counts, provider_visits
from afterclinic.operators.joins import join_additive, join_lookup
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.workspace import checkpoint, materialize
from afterclinic.study import PILOT, Study


def activity_time_shift(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Compute the seconds per visit that adopters spend on each activity, before and after adoption.

    The adoption date is that of a provider's first ambient visit and belongs to the after period.
    All adopters are pooled, whether or not they are on the roster. `change_ratio` is the relative
    change in seconds per visit.
    """
    tables = Extracts(spark, source)
    adopters = checkpoint(_adopters(tables, study))
    accounts = join_lookup(tables["employees"], adopters, "prov_id").select(
        "user_id", "adopted_on"
    )
    activity_log = (
        tables["activity_log"]
        .dropna(subset=["activity_ts", "activity_id"])
        .select(
            "user_id",
            day_of("activity_ts").alias("day"),
            "activity_id",
            "active_seconds",
        )
    )
    is_before_adoption = col("day") < col("adopted_on")
    per_visit_cols = {
        f"per_visit_{period}": safe_divide(
            f"seconds_{period}", adopters.agg(F.sum(period)).scalar()
        )
        for period in ("before", "after")
    }
    return (
        join_additive(
            activity_log, materialize(accounts), "user_id", ["active_seconds"]
        )
        .groupBy("activity_id")
        .agg(
            sum_or_zero("active_seconds", is_before_adoption).alias("seconds_before"),
            sum_or_zero("active_seconds", ~is_before_adoption).alias("seconds_after"),
        )
        .withColumns(per_visit_cols)
        .withColumn(
            "change_ratio", safe_divide("per_visit_after", "per_visit_before") - 1
        )
    )


def _adopters(tables: Extracts, study: Study) -> DataFrame:
    """Return each adopter's `adopted_on` date and visit counts `before` and `after` adoption."""
    encounter_date = col("encounter_date")
    adopted_on = col("adopted_on")
    ambient_date = when(col("ambient_encounters") > 0, encounter_date)
    return (
        provider_visits(tables, study)
        .groupBy(col("visit_prov_id").alias("prov_id"), encounter_date)
        .agg(*encounter_counts())
        .withColumn(
            "adopted_on", F.min(ambient_date).over(Window.partitionBy("prov_id"))
        )
        .filter(adopted_on.isNotNull())
        .groupBy("prov_id", adopted_on)
        .agg(
            sum_or_zero("total_encounters", encounter_date < adopted_on).alias(
                "before"
            ),
            sum_or_zero("total_encounters", encounter_date >= adopted_on).alias(
                "after"
            ),
        )
    )
