"""Predict which providers would benefit most from the tool."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    nullifzero,
    pmod,
    when,
    xxhash64,
)

from afterclinic.plans.models.regression import cross_fit_means
from afterclinic.plans.pilot.panel import (
    is_adopter,
    load_or_build_panel,
    visit_facts,
    workload_facts,
)
from afterclinic.sources.extracts import Source
from afterclinic.sources.workspace import checkpoint
from afterclinic.study import PILOT, Study

# Thresholds for inverse-variance weights, which stop shared accounts from dominating the fit. The
# assumed variance has a floor set by the low threshold, grows linearly with a provider's minutes,
# and grows quadratically above the high threshold.
_LOW_MINUTES, _HIGH_MINUTES = 30, 1000


def rollout_benefit_prediction(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    panel: str | None = None,
    late_weeks: int = 6,
    folds: int = 10,
) -> DataFrame:
    """Predict each provider's weekly outside-hours minutes with and without the tool.

    Includes providers with scheduled time before the pilot. `arm` is 'control' if they never adopt,
    'late' if they adopt in the last `late_weeks` observed weeks, and 'adopter' otherwise. Separate
    regressions for adopters and controls use only pre-pilot features to predict the change from the
    pre-pilot mean (`baseline_minutes`) to the mean of those last weeks (`actual_minutes`).
    Providers are hashed by id into `folds` folds, and predictions are out-of-fold. With no training
    data, the prediction falls back to the baseline.

    Adopters are self-selected, so `minutes_saved` is subject to selection bias.
    """
    panel_df = load_or_build_panel(
        spark, source, study, panel, [workload_facts, visit_facts]
    )
    return predict_benefit(panel_df, study, late_weeks, folds)


def predict_benefit(
    panel: DataFrame, study: Study, late_weeks: int = 6, folds: int = 10
) -> DataFrame:
    """Compute `rollout_benefit_prediction` from an existing panel DataFrame."""
    first_late_week = study.observed.weeks[-late_weeks:][0]
    week = col("week_start")
    is_baseline = week < study.pilot_week
    is_scheduled_baseline = is_baseline & (col("scheduled_minutes") > 0)
    arm = when(~is_adopter(), "control").when(
        col("adoption_week") >= first_late_week, "late"
    )

    def mean_minutes(seconds_col: str, condition: Column) -> Column:
        return F.sum(when(condition, col(seconds_col))) / nullifzero(
            60 * count_if(condition)
        )

    providers = checkpoint(
        panel.groupBy("prov_id", arm.otherwise("adopter").alias("arm"))
        .agg(
            F.sum(when(is_baseline, col("scheduled_minutes"))).alias("scheduled"),
            mean_minutes("outside_seconds", is_baseline).alias("baseline_minutes"),
            mean_minutes("outside_seconds", week >= first_late_week).alias(
                "actual_minutes"
            ),
            mean_minutes("outside_seconds", is_scheduled_baseline).alias(
                "clinic_outside"
            ),
            mean_minutes("active_seconds", is_scheduled_baseline).alias(
                "clinic_active"
            ),
        )
        .filter(col("scheduled") > 0)
    )
    baseline = col("baseline_minutes")
    outside = col("clinic_outside")
    variance_scale = F.abs(baseline) + _LOW_MINUTES
    predicted_changes = cross_fit_means(
        providers,
        [col("arm") == "adopter", col("arm") == "control"],
        features=[
            lit(1.0),
            baseline,
            outside - baseline,
            col("clinic_active") - outside,
        ],
        label=col("actual_minutes") - baseline,
        weight=1 / (variance_scale * (1 + variance_scale / _HIGH_MINUTES)),
        fold=pmod(xxhash64("prov_id"), lit(folds)),
        folds=folds,
    )
    with_tool, without_tool = (
        greatest(baseline + change, lit(0.0)) for change in predicted_changes
    )
    return providers.select(
        "prov_id",
        "arm",
        baseline,
        "actual_minutes",
        with_tool.alias("minutes_with"),
        without_tool.alias("minutes_without"),
        (without_tool - with_tool).alias("minutes_saved"),
    )
