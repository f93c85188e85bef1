"""Out-of-sample predictions of adoption, outside-hours work and slow closure."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    log1p,
    pmod,
    stddev_samp,
    when,
    xxhash64,
)

from afterclinic.functions.numeric import zero_if_null, safe_divide
from afterclinic.operators.closure import THREE_DAY, closure_weeks
from afterclinic.operators.runs import preceding_window
from afterclinic.plans.models.regression import fit_probability, fit_weighted_mean
from afterclinic.plans.pilot.panel import (
    BASELINE_FACT_BUILDERS,
    is_adopter,
    load_or_build_panel,
    workload_facts,
)
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.workspace import checkpoint
from afterclinic.study import PILOT, Study


def adoption_propensity(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    panel: str | None = None,
    folds: int = 5,
) -> DataFrame:
    """Estimate each provider's probability of adopting the tool from pre-pilot workload.

    Used to correct for self-selection and to plan the rollout. Providers with pre-pilot encounters
    are hashed into `folds` by id, and each fold is scored by a logistic regression fitted to the
    other folds, so a provider's own label never leaks into their `propensity`.
    """
    return score_propensity(
        load_or_build_panel(spark, source, study, panel, BASELINE_FACT_BUILDERS),
        study,
        folds,
    )


def score_propensity(panel: DataFrame, study: Study, folds: int = 5) -> DataFrame:
    """Compute `adoption_propensity` for a given panel."""
    features = {
        "scheduled": _log_scale(avg("scheduled_minutes") / 60),
        "active": _log_scale(avg("active_seconds") / 3600),
        "outside": _log_scale(avg("outside_seconds") / 3600),
        "visits": _log_scale(avg("encounters")),
        "closing": _log_scale(avg("close_days")),
        "closing_unknown": (count("close_days") == 0).cast("double"),
    }
    providers = checkpoint(
        panel.filter(col("week_start") < study.pilot_week)
        .groupBy("prov_id", is_adopter().cast("int").alias("adopted"))
        .agg(*[feature.alias(name) for name, feature in features.items()])
        .filter(col("visits") > 0)
    )
    fold = pmod(xxhash64("prov_id"), lit(folds))

    def score_out_of_fold(fold_id: int) -> Column:
        prediction = fit_probability(
            providers.filter(fold != fold_id), list(features), "adopted"
        )
        return when(fold == fold_id, prediction)

    with ThreadPoolExecutor(folds) as pool:
        propensity = coalesce(*pool.map(score_out_of_fold, range(folds)))
    return providers.select("prov_id", "adopted", propensity.alias("propensity"))


def outside_hours_forecast(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    panel: str | None = None,
    weeks: int = 6,
) -> DataFrame:
    """Forecast each provider's outside-hours minutes one week ahead for the last observed weeks.

    The baseline is the provider's mean over earlier weeks of the same type (with or without
    scheduled time). A regression fitted to the weeks before the forecast period adjusts it for
    recent weeks and the upcoming schedule load. `previous_minutes` is the naive benchmark.
    """
    forecast_start = study.observed.weeks[-weeks:][0]
    minutes = col("actual_minutes")
    scheduled = col("scheduled_minutes")
    baseline = col("usual")
    provider_window = Window.partitionBy("prov_id").orderBy("week_start")
    week_type_window = Window.partitionBy("prov_id", scheduled > 0).orderBy(
        "week_start"
    )
    overall_mean = avg(minutes).over(preceding_window(provider_window))
    stddev = stddev_samp(minutes).over(preceding_window(week_type_window))
    mean_scheduled = avg(scheduled).over(preceding_window(week_type_window))
    features = {
        "last_week": col("previous_minutes") - baseline,
        "recent_alike": avg(minutes).over(week_type_window.rowsBetween(-6, -1))
        - baseline,
        "all_weeks": overall_mean - baseline,
        "fullness": stddev
        * safe_divide(scheduled - mean_scheduled, scheduled + mean_scheduled),
    }
    history = checkpoint(
        load_or_build_panel(spark, source, study, panel, [workload_facts])
        .select("prov_id", "week_start", scheduled, "outside_seconds")
        .withColumn("actual_minutes", col("outside_seconds") / 60)
        .withColumn("previous_minutes", lag(minutes).over(provider_window))
        .withColumn(
            "usual",
            coalesce(
                avg(minutes).over(preceding_window(week_type_window)),
                zero_if_null(overall_mean),
            ),
        )
        .withColumns({name: zero_if_null(value) for name, value in features.items()})
        # Weight errors relative to the provider's mean, so that shared accounts don't dominate the fit.
        .withColumns(
            {"surprise": minutes - baseline, "weight": (F.abs(overall_mean) + 30) ** -2}
        )
    )
    train_df = history.filter(
        (col("week_start") < forecast_start) & col("weight").isNotNull()
    )
    adjustment = fit_weighted_mean(train_df, list(features), "surprise", "weight")
    predicted = greatest(baseline + adjustment, lit(0.0)).alias("predicted_minutes")
    return history.filter(col("week_start") >= forecast_start).select(
        "prov_id", "week_start", minutes, "previous_minutes", predicted
    )


def slow_closure_risk(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Predict the risk that a user misses the three-day closure target in their next reported week.

    A logistic regression on each series' last, recent and long-run closure times is trained on
    weeks up to the first day of the report month and scores the later ones. `slow` is the observed
    label, and `previous_slow` is the naive benchmark.
    """
    series_window = Window.partitionBy("summary_id").orderBy("week_dt")
    log_ratio_to_target = _log_scale(col("mean_days")) - _log_scale(lit(THREE_DAY))
    features = {
        "last_pace": lag(log_ratio_to_target).over(series_window),
        "recent_pace": avg(log_ratio_to_target).over(series_window.rowsBetween(-4, -1)),
        "usual_pace": avg(log_ratio_to_target).over(preceding_window(series_window)),
    }
    history = checkpoint(
        closure_weeks(Extracts(spark, source), study)
        .withColumn("slow", (col("mean_days") > THREE_DAY).cast("int"))
        .withColumns({"previous_slow": lag("slow").over(series_window), **features})
        .select("summary_id", "week_dt", "slow", "previous_slow", *features)
        .filter(col("previous_slow").isNotNull())
    )
    is_training_week = col("week_dt") <= study.report_month.first
    risk = fit_probability(history.filter(is_training_week), list(features), "slow")
    return history.filter(~is_training_week).withColumn("risk", risk).drop(*features)


def _log_scale(value: Column) -> Column:
    """Apply log1p to a long-tailed column, returning 0 for null and negative values."""
    return log1p(greatest(value, lit(0.0)))
