"""Estimate the tool's effect with a two-way (provider and week) fixed effects regression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    collect_list,
    count,
    lit,
    map_from_arrays,
    regr_sxx,
    regr_sxy,
    size,
    sqrt,
    when,
)

from afterclinic.functions.calendar import weeks_between
from afterclinic.functions.numeric import sum_or_zero
from afterclinic.functions.vectors import array_literal
from afterclinic.plans.pilot.panel import (
    OUTCOMES,
    unpivot_outcomes,
    load_or_build_panel,
    pad_outcomes,
)
from afterclinic.sources.extracts import Source
from afterclinic.sources.workspace import checkpoint
from afterclinic.study import PILOT, Study

# Below this residual sum of squares, the fixed effects absorb all use and no effect is identified.
MIN_VARIATION = 1e-9


class TwoWayFit(NamedTuple):
    """Fit for one outcome: week fixed effects for use and for the outcome, and the tool effect."""

    use_by_week: np.ndarray
    value_by_week: np.ndarray
    effect: float | None


def pilot_fixed_effects(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    panel: str | None = None,
) -> DataFrame:
    """Estimate the effect of tool use, controlling for provider and calendar week fixed effects.

    `effect` is the change in an outcome from no use to use in every encounter. The panel may be
    unbalanced. Standard errors are clustered by provider.
    """
    observations = checkpoint(
        regression_rows(load_or_build_panel(spark, source, study, panel), study)
    )
    fits = fit_two_way(observations, study).values()
    week = col("week")
    adjusted_use = (
        col("use_share") - lookup_by_outcome([fit.use_by_week for fit in fits])[week]
    )
    adjusted_value = (
        col("value") - lookup_by_outcome([fit.value_by_week for fit in fits])[week]
    )
    provider_stats = observations.groupBy("measure", "prov_id").agg(
        count("*").alias("weeks"),
        regr_sxx(adjusted_value, adjusted_use).alias("variation"),
        regr_sxy(adjusted_value, adjusted_use).alias("covariation"),
    )
    effect = lookup_by_outcome([fit.effect or 0.0 for fit in fits])
    score = col("covariation") - effect * col("variation")
    variation = when(F.sum("variation") >= MIN_VARIATION, F.sum("variation"))
    return (
        pad_outcomes(provider_stats)
        .groupBy("measure")
        .agg(
            sum_or_zero("weeks").alias("provider_weeks"),
            count("prov_id").alias("providers"),
            (F.sum("covariation") / variation).alias("effect"),
            (sqrt(F.sum(score * score)) / variation).alias("std_error"),
        )
    )


def regression_rows(panel: DataFrame, study: Study) -> DataFrame:
    """Return `use_share` and `value` per provider, `measure` and zero-based `week`."""
    week = weeks_between(lit(study.observed.weeks[0]), "week_start").alias("week")
    return (
        unpivot_outcomes(panel)
        .select("prov_id", "measure", week, "use_share", "value")
        .dropna()
    )


def fit_two_way(observations: DataFrame, study: Study) -> dict[str, TwoWayFit]:
    """Solve the regression for each of the `OUTCOMES` exactly, in one pass over `regression_rows`.

    Demeaning by provider removes the provider fixed effects. That leaves one normal equation per
    observed week, aggregated in Spark, regardless of the number of providers.
    """
    num_weeks = len(study.observed.weeks)
    provider_window = Window.partitionBy("prov_id", "measure")
    demeaned = observations.select(
        "measure",
        "week",
        (col("use_share") - avg("use_share").over(provider_window)).alias("use"),
        (col("value") - avg("value").over(provider_window)).alias("value"),
        collect_list("week").over(provider_window).alias("seen"),
    )
    week_weights = [
        array_contains("seen", week).cast("int") / size("seen")
        for week in range(num_weeks)
    ]
    equations = (
        demeaned.groupBy("measure", "week")
        .agg(
            count("*").alias("providers"),
            array(*map(F.sum, week_weights)).alias("overlap"),
            F.sum("use").alias("use"),
            F.sum("value").alias("value"),
            F.sum(col("use") * col("use")).alias("variation"),
            F.sum(col("use") * col("value")).alias("covariation"),
        )
        .collect()
    )
    return {
        name: _solve([e for e in equations if e.measure == name], num_weeks)
        for name in OUTCOMES
    }


def lookup_by_outcome(values: list) -> Column:
    """Look up the scalar or vector for each row's `measure`, given `values` in `OUTCOMES` order."""
    return map_from_arrays(lit(OUTCOMES), array_literal(np.array(values)))[
        col("measure")
    ]


def _solve(equations: list[Row], num_weeks: int) -> TwoWayFit:
    lhs = np.zeros((num_weeks, num_weeks))
    rhs = np.zeros((num_weeks, 2))
    cross_products = np.zeros(2)
    for row in equations:
        lhs[row.week] -= row.overlap
        lhs[row.week, row.week] += row.providers
        rhs[row.week] = row.use, row.value
        cross_products += row.variation, row.covariation
    # Week effects are identified only up to a constant; `lstsq` returns the centred solution.
    week_effects = np.linalg.lstsq(lhs, rhs, rcond=1e-12)[0]
    variation, covariation = cross_products - rhs[:, 0] @ week_effects
    effect = float(covariation / variation) if variation >= MIN_VARIATION else None
    return TwoWayFit(week_effects[:, 0], week_effects[:, 1], effect)
