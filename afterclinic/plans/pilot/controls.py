"""Comparisons of adopters against controls, the providers who never adopted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, desc, hypot, least, when

from afterclinic.functions.calendar import weeks_between
from afterclinic.functions.numeric import standard_error
from afterclinic.operators.neighbours import nearest_neighbours
from afterclinic.operators.roster import SPECIALTY_LINE
from afterclinic.operators.runs import preceding_window
from afterclinic.plans.pilot.panel import (
    baseline_workload_facts,
    unpivot_outcomes,
    is_adopter,
    load_or_build_panel,
    visit_facts,
    workload_facts,
)
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.workspace import checkpoint
from afterclinic.study import PILOT, Study


def pilot_difference_in_differences(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    panel: str | None = None,
) -> DataFrame:
    """Estimate the pilot's effect for each adoption cohort by difference-in-differences.

    `effect` is the cohort's mean change from before its adoption week to after it, minus that of
    the controls. Cohorts are dropped unless at least one adopter and one control have data in both
    periods.
    """
    adoption_week = col("adoption_week")
    change = col("change")
    adopter_change = when(adoption_week == col("week_start"), change)
    control_change = when(adoption_week.isNull(), change)
    return (
        changes_around_each_week(load_or_build_panel(spark, source, study, panel))
        .groupBy("measure", "week_start")
        .agg(
            count(adopter_change).alias("adopters"),
            count(control_change).alias("controls"),
            avg(adopter_change).alias("adopter_change"),
            avg(control_change).alias("control_change"),
            (avg(adopter_change) - avg(control_change)).alias("effect"),
            hypot(standard_error(adopter_change), standard_error(control_change)).alias(
                "std_error"
            ),
        )
        .filter(least("adopters", "controls") > 0)
        .withColumnRenamed("week_start", "adoption_week")
    )


def pilot_event_study(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    panel: str | None = None,
) -> DataFrame:
    """Compare adopters' outside-hours rate with that of controls, by week relative to adoption.

    An adopter's gap is their difference from the control mean in the same calendar week, and the
    shift is that gap minus their mean gap before adoption. A trend in shifts before week 0 (a
    pre-trend) suggests that adopters were already changing.
    """
    panel_df = load_or_build_panel(
        spark, source, study, panel, (workload_facts, visit_facts)
    )
    rate = col("outside_per_8h")
    adoption_week = col("adoption_week")
    panel_df = checkpoint(
        panel_df.filter(rate.isNotNull()).select(
            "prov_id", "week_start", adoption_week, rate
        )
    )
    # Safe to broadcast: one row per observed week, regardless of data size.
    control_means = (
        panel_df.filter(adoption_week.isNull())
        .groupBy("week_start")
        .agg(avg(rate).alias("usual"))
    )
    gap = rate - col("usual")
    relative_week = weeks_between(adoption_week, "week_start")
    baseline_gap = avg(when(relative_week < 0, gap)).over(Window.partitionBy("prov_id"))
    return (
        panel_df.filter(adoption_week.isNotNull())
        .join(broadcast(control_means), "week_start")
        .select(
            relative_week.alias("relative_week"), (gap - baseline_gap).alias("shift")
        )
        .filter(col("shift").isNotNull())
        .groupBy("relative_week")
        .agg(
            count("*").alias("providers"),
            avg("shift").alias("mean_shift"),
            standard_error("shift").alias("std_error"),
        )
    )


def matched_controls(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    panel: str | None = None,
    places: int = 3,
) -> DataFrame:
    """Match each adopter to the controls in the same specialty with the closest baseline workload.

    `distance` is the Manhattan distance over pre-pilot scheduled and outside-hours seconds. Only
    providers with a specialty code and pre-pilot scheduled time are eligible. Ties go to the lower
    id. Matching is with replacement, so a control may match several adopters.
    """
    panel_df = load_or_build_panel(
        spark, source, study, panel, (baseline_workload_facts, visit_facts)
    )
    return match_controls(Extracts(spark, source), panel_df, study, places)


def match_controls(
    tables: Extracts, panel: DataFrame, study: Study, places: int
) -> DataFrame:
    """Compute `matched_controls` for a given panel."""
    specialty_codes = (
        tables["provider_specialties"]
        .filter((col("line") == SPECIALTY_LINE) & col("specialty_code").isNotNull())
        .select("prov_id", col("specialty_code").alias("group"))
    )
    baselines = checkpoint(
        panel.filter(col("week_start") < study.pilot_week)
        .groupBy("prov_id", is_adopter().alias("adopter"))
        .agg(
            (60 * F.sum("scheduled_minutes")).alias("x"),
            F.sum("outside_seconds").alias("y"),
        )
        .filter(col("x") > 0)
        .join(specialty_codes, "prov_id")
        .withColumnRenamed("prov_id", "id")
    )
    adopter = col("adopter")
    return nearest_neighbours(
        baselines.filter(adopter), baselines.filter(~adopter), places
    ).select(
        col("id").alias("adopter_id"),
        "place",
        col("neighbour").alias("control_id"),
        col("group").alias("specialty_code"),
        "distance",
    )


def changes_around_each_week(panel: DataFrame) -> DataFrame:
    """Compute the `change` in mean from before to after each week, per provider and `measure`.

    The panel has a row for every provider and week, so two running means give a control's change
    around every cohort's adoption week without joining controls to cohorts.
    """
    provider_window = Window.partitionBy("prov_id", "measure")
    mean_before = avg("value").over(
        preceding_window(provider_window.orderBy("week_start"))
    )
    mean_after = avg("value").over(
        preceding_window(provider_window.orderBy(desc("week_start")))
    )
    return (
        unpivot_outcomes(panel)
        .withColumn("change", mean_after - mean_before)
        .dropna(subset=["change"])
    )
