"""Baseline balance checks and effect estimates adjusted for providers' self-selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    lit,
    sqrt,
    stack,
    struct,
    var_samp,
    when,
)

from afterclinic.functions.numeric import zero_if_null, safe_divide
from afterclinic.operators.joins import join_lookup
from afterclinic.operators.labels import pad_labels
from afterclinic.plans.models.predictions import score_propensity
from afterclinic.plans.pilot.controls import changes_around_each_week, match_controls
from afterclinic.plans.pilot.panel import (
    BASELINE_FACT_BUILDERS,
    is_adopter,
    load_or_build_panel,
    pad_outcomes,
)
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.workspace import checkpoint
from afterclinic.study import PILOT, Study


def baseline_balance(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    panel: str | None = None,
) -> DataFrame:
    """Compare the pre-pilot weekly averages of adopters and controls.

    `standardized_difference` is the difference in group means divided by the pooled standard
    deviation. Beyond about 0.1, prefer the matched or weighted effect to an unadjusted comparison.
    """
    adopter, value = col("adopter"), col("value")
    adopter_value = when(adopter, value)
    control_value = when(~adopter, value)
    pooled_stddev = sqrt((var_samp(adopter_value) + var_samp(control_value)) / 2)
    mean_diff = avg(adopter_value) - avg(control_value)
    characteristics = {
        "scheduled_minutes": avg("scheduled_minutes"),
        "active_minutes": avg("active_seconds") / 60,
        "outside_minutes": avg("outside_seconds") / 60,
        "encounters": avg("encounters"),
        "close_days": avg("close_days"),
    }
    providers = (
        load_or_build_panel(spark, source, study, panel, BASELINE_FACT_BUILDERS)
        .filter(col("week_start") < study.pilot_week)
        .groupBy("prov_id", is_adopter().alias("adopter"))
        .agg(*[mean.alias(name) for name, mean in characteristics.items()])
        .unpivot(["prov_id", "adopter"], None, "characteristic", "value")
    )
    return (
        pad_labels(providers, "characteristic", characteristics)
        .groupBy("characteristic")
        .agg(
            count(adopter_value).alias("adopters"),
            count(control_value).alias("controls"),
            avg(adopter_value).alias("adopter_mean"),
            avg(control_value).alias("control_mean"),
            safe_divide(mean_diff, pooled_stddev).alias("standardized_difference"),
        )
    )


def matched_pilot_effect(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    panel: str | None = None,
    places: int = 3,
) -> DataFrame:
    """Estimate the pilot's effect on adopters relative to their `matched_controls`.

    Each adopter's change around their adoption week is compared with the mean change of their
    matched controls around the same week. See `weighted_contrast` for the output schema.
    """
    panel_df = checkpoint(load_or_build_panel(spark, source, study, panel))
    changes = changes_around_each_week(panel_df)
    key_cols = ["measure", "week_start"]
    adopter_changes = changes.filter(_is_adoption_week()).withColumnRenamed(
        "prov_id", "adopter_id"
    )
    control_changes = changes.filter(~is_adopter()).select(
        struct("prov_id", *key_cols).alias("match"), col("change").alias("match_change")
    )
    pairs = checkpoint(
        match_controls(Extracts(spark, source), panel_df, study, places)
        .join(adopter_changes, "adopter_id")
        .withColumn("match", struct(col("control_id").alias("prov_id"), *key_cols))
    )
    group_cols = (lit(True), "adopter_id", "change"), (
        lit(False),
        "control_id",
        "match_change",
    )
    stacked = stack(lit(2), *group_cols[0], *group_cols[1]).alias(
        "adopter", "prov_id", "change"
    )
    return weighted_contrast(
        join_lookup(pairs, control_changes, "match")
        .withColumn(
            "weight", 1 / count("*").over(Window.partitionBy("adopter_id", "measure"))
        )
        .select("measure", "weight", stacked)
    )


def propensity_weighted_effect(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    panel: str | None = None,
) -> DataFrame:
    """Estimate the pilot's effect on adopters relative to all controls, weighted by propensity.

    Each control is weighted by their odds of adopting, from `adoption_propensity`, and contributes
    a change around each adoption week in proportion to that cohort's size. See `weighted_contrast`
    for the output schema.
    """
    panel_df = checkpoint(load_or_build_panel(spark, source, study, panel))
    changes = changes_around_each_week(panel_df).join(
        score_propensity(panel_df, study), "prov_id"
    )
    # Safe to broadcast: at most one row per outcome and observed week, regardless of data size.
    cohort_sizes = (
        changes.filter(_is_adoption_week()).groupBy("measure", "week_start").count()
    )
    odds = safe_divide("propensity", 1 - col("propensity"))
    weight = when(is_adopter(), 1.0).otherwise(odds * col("count"))
    return weighted_contrast(
        changes.filter(_is_adoption_week() | ~is_adopter())
        .join(broadcast(cohort_sizes), ["measure", "week_start"])
        .withColumns({"adopter": is_adopter(), "weight": weight})
    )


def weighted_contrast(df: DataFrame) -> DataFrame:
    """Compare the mean `change`, weighted by `weight`, between `adopter` rows and control rows.

    Returns one row per outcome, with the counts of `adopters` and `controls`, their mean changes,
    the `effect` and its `std_error`. The standard error treats the weights as fixed and is
    clustered by provider.
    """
    providers = df.groupBy("measure", "adopter", "prov_id").agg(
        F.sum("weight").alias("weight"),
        F.sum(col("weight") * col("change")).alias("part"),
    )
    weight = col("weight")
    weighted_sum = col("part")
    mean = safe_divide(F.sum(weighted_sum), F.sum(weight))
    residual_ss = (
        F.sum(weighted_sum**2)
        - 2 * mean * F.sum(weighted_sum * weight)
        + mean**2 * F.sum(weight**2)
    )
    variance = safe_divide(greatest(residual_ss, lit(0.0)), F.sum(weight) ** 2)
    group_stats = providers.groupBy("measure", "adopter").agg(
        count("*").alias("size"),
        mean.alias("mean"),
        when(count("*") > 1, variance).alias("variance"),
    )

    def get_group_stat(adopter: bool, column: str) -> Column:
        return F.max(when(col("adopter") == adopter, col(column)))

    return (
        pad_outcomes(group_stats)
        .groupBy("measure")
        .agg(
            zero_if_null(get_group_stat(True, "size")).alias("adopters"),
            zero_if_null(get_group_stat(False, "size")).alias("controls"),
            get_group_stat(True, "mean").alias("adopter_change"),
            get_group_stat(False, "mean").alias("control_change"),
            (get_group_stat(True, "mean") - get_group_stat(False, "mean")).alias(
                "effect"
            ),
            sqrt(
                get_group_stat(True, "variance") + get_group_stat(False, "variance")
            ).alias("std_error"),
        )
    )


def _is_adoption_week() -> Column:
    return col("week_start") == col("adoption_week")
