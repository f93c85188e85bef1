"""Mixed-effects model of how the tool's effect varies across specialties and providers.

For each outcome, after subtracting the calendar-week fixed effects,

    value = (a + a_specialty + a_provider) + (b + b_specialty + b_provider) * use_share + error.

Each level's random intercept and slope are jointly normal. A provider's errors are AR(1), with
correlation `autocorrelation ** k` at a lag of `k` weeks. Covariances are expressed relative to the
residual variance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from afterclinic.functions.numeric import zero_if_null, safe_divide
from afterclinic.operators.joins import join_lookup
from afterclinic.operators.labels import pad_labels
from afterclinic.operators.roster import specialty_names
from afterclinic.plans.models import lines
from afterclinic.plans.models.fixed_effects import (
    fit_two_way,
    lookup_by_outcome,
    regression_rows,
)
from afterclinic.plans.models.newton import SearchState, minimise
from afterclinic.plans.pilot.panel import OUTCOMES, load_or_build_panel
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.workspace import checkpoint
from afterclinic.study import PILOT, Study

# Parameters of each candidate: the autocorrelation and each level's intercept-slope covariance matrix.
PARAMETERS = ["autocorrelation"] + [
    f"{level}_{entry}"
    for level in ("provider", "specialty")
    for entry in lines.SymmetricMatrix._fields
]
# The optimiser's starting point, on the unconstrained scale that `_decode_parameters` expects.
INITIAL_POINT = np.array([0.2, 1.0, 0.0, 0.5, 0.3, 0.0, 0.2])
# Stop when the expected decrease in deviance is below this statistically negligible threshold.
DEVIANCE_TOLERANCE = 0.01
# A relative variance, or its unexplained fraction, is treated as zero below this threshold.
SINGULAR_TOLERANCE = 1e-3


def pilot_mixed_effects(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    panel: str | None = None,
    max_passes: int = 40,
) -> DataFrame:
    """Estimate the tool's effect overall, per specialty and per provider with a linear mixed model.

    Each row has a `level`, the outcome without use (`intercept`), the change at full use (`effect`)
    and its `std_error`. Estimates based on few weeks are shrunk toward the parent level. The
    'overall' rows also hold the standard deviations and correlation of intercepts and effects at
    both levels, the residual standard deviation and `autocorrelation`, and a `converged` flag.

    Variances are fitted by restricted maximum likelihood (REML). Week intercepts come from the
    fixed-effects regression and are treated as known. A fit is `singular` if, at some level,
    intercepts or effects have zero variance or are perfectly correlated; that level's effects are
    then uninformative. An outcome whose effect the regression cannot estimate, or that has zero
    residual variance, gets only an 'overall' row, with null estimates and `converged` set to false.
    """
    specialties = specialty_names(Extracts(spark, source)).select(
        "prov_id", "specialty"
    )
    regression_df = regression_rows(
        load_or_build_panel(spark, source, study, panel), study
    )
    regression_df = checkpoint(regression_df.join(specialties, "prov_id", "left"))
    fits = fit_two_way(regression_df, study)
    week_effects = [
        fit.value_by_week - (fit.effect or 0.0) * fit.use_by_week
        for fit in fits.values()
    ]
    adjusted_df = regression_df.withColumn(
        "value", col("value") - lookup_by_outcome(week_effects)[col("week")]
    )
    estimable = [measure for measure, fit in fits.items() if fit.effect is not None]
    return fit_mixed_model(
        adjusted_df.filter(col("measure").isin(estimable)), OUTCOMES, max_passes
    )


def fit_mixed_model(df: DataFrame, measures: list[str], max_passes: int) -> DataFrame:
    """Compute `pilot_mixed_effects` from `regression_rows` output with a `specialty` column."""
    lagged_df = checkpoint(_lagged_sums(df))
    model = _MixedModel(lagged_df)
    states = minimise(
        model.deviances,
        dict.fromkeys(measures, INITIAL_POINT),
        DEVIANCE_TOLERANCE,
        max_passes,
    )
    unfitted = [measure for measure in measures if measure not in states]
    is_unfitted = col("level").isNull()
    return pad_labels(model.estimates(states), "measure", unfitted).withColumns(
        {
            "level": coalesce("level", lit("overall")),
            "converged": when(is_unfitted, False).otherwise(col("converged")),
        }
    )


class _MixedModel:
    """Computes each level's sufficient statistics for many candidate parameter sets in one pass."""

    def __init__(self, lagged_df: DataFrame) -> None:
        # Repartition by provider across all cores before the candidate join multiplies the rows.
        num_partitions = lagged_df.sparkSession.sparkContext.defaultParallelism
        self._lagged = lagged_df.repartition(num_partitions, "prov_id")
        total_weeks = F.sum("weeks").alias("weeks")
        self._whitened = [total_weeks, *_whitened_sums()]
        self._integrated = [total_weeks, *lines.integrated_sums()]

    def deviances(
        self, points_by_measure: dict[str, np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Return -2 times the restricted log-likelihood, up to a constant, at each measure's points."""
        overall = self._levels(points_by_measure)[-1]
        deviance = (
            (col("weeks") - 2) * log(_error_variance())
            + col("log_det")
            + log(lines.gram_matrix().determinant())
        )
        results = {
            measure: np.full(len(points), np.nan)
            for measure, points in points_by_measure.items()
        }
        for measure, candidate, value in overall.select(
            "measure", "candidate", deviance
        ).collect():
            results[measure][candidate] = value
        return results

    def estimates(self, states: dict[str, SearchState]) -> DataFrame:
        """Return fitted intercepts and slopes for all levels, each predicted from its parent level."""
        fitted_points = {
            measure: state.point[np.newaxis] for measure, state in states.items()
        }
        providers, specialties, overall = self._levels(fitted_points)
        covariance = lines.gram_matrix().inverse()
        overall = checkpoint(
            overall.withColumn(
                "line", lines.pack(covariance.times(lines.response_vector()))
            )
            .withColumn("covariance", lines.pack(covariance))
            .withColumn("variance", _error_variance())
        )
        specialties = checkpoint(_predict(specialties, overall, ["measure"]))
        providers = _predict(providers, specialties, ["measure", "specialty"])

        converged = [measure for measure, state in states.items() if state.converged]
        diagnostics = {
            "converged": col("measure").isin(converged),
            "singular": _is_singular(),
        }
        summary = _variance_components() | diagnostics
        result_df = overall.withColumns({"level": lit("overall"), **summary})
        for level, level_df in (("specialty", specialties), ("provider", providers)):
            level_df = level_df.withColumn("level", lit(level))
            result_df = result_df.unionByName(level_df, allowMissingColumns=True)
        return result_df.select(
            "measure",
            "level",
            "specialty",
            "prov_id",
            col("weeks").alias("provider_weeks"),
            col("line.intercept"),
            col("line.slope").alias("effect"),
            _standard_deviation(col("covariance.slope")).alias("std_error"),
            *summary,
        )

    def _levels(
        self, points_by_measure: dict[str, np.ndarray]
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        # Safe to broadcast: a few dozen candidates per outcome, regardless of data size.
        candidates = broadcast(
            _build_candidates(self._lagged.sparkSession, points_by_measure)
        )
        candidate_cols = candidates.columns
        providers = self._lagged.join(candidates, "measure").groupBy(
            *candidate_cols, "specialty", "prov_id"
        )
        providers = lines.with_posterior_covariance(
            providers.agg(*self._whitened), _covariance("provider")
        )
        specialties = providers.groupBy(*candidate_cols, "specialty").agg(
            *self._integrated
        )
        specialties = lines.with_posterior_covariance(
            specialties, _covariance("specialty")
        )
        return (
            providers,
            specialties,
            specialties.groupBy(candidate_cols).agg(*self._integrated),
        )


def _build_candidates(
    spark: SparkSession, points_by_measure: dict[str, np.ndarray]
) -> DataFrame:
    fields = [("measure", pa.string()), ("candidate", pa.int32())]
    schema = pa.schema(fields + [(name, pa.float64()) for name in PARAMETERS])
    rows = [
        dict(zip(schema.names, (measure, candidate, *_decode_parameters(point))))
        for measure, points in points_by_measure.items()
        for candidate, point in enumerate(points)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _decode_parameters(point: np.ndarray) -> list[float]:
    """Map seven unconstrained values to valid `PARAMETERS`, using a Cholesky factor per level.

    The sinh transform lets the optimiser reach both zero and very large variances in a few steps.
    """
    values = [np.tanh(point[0])]
    for l11, l21, l22 in np.sinh(point[1:]).reshape(2, 3):
        values += [l11 * l11, l11 * l21, l21 * l21 + l22 * l22]
    return values


def _covariance(level: str) -> lines.SymmetricMatrix:
    return lines.SymmetricMatrix(
        *[col(f"{level}_{entry}") for entry in lines.SymmetricMatrix._fields]
    )


def _lagged_sums(df: DataFrame) -> DataFrame:
    """Sum cross-products of current and lagged terms per provider, measure and `gap` between rows.

    These are sufficient statistics for the likelihood, so optimiser passes don't rescan weekly rows.
    """
    provider_window = Window.partitionBy("prov_id", "measure").orderBy("week")
    current = {"1": lit(1.0), "x": col("use_share"), "y": col("value")}
    previous = {term: col(f"previous_{term}") for term in current}
    sums = [
        struct(
            F.sum(current[a] * current[b]).alias("now"),
            F.sum(current[a] * previous[b] + previous[a] * current[b]).alias("mixed"),
            F.sum(previous[a] * previous[b]).alias("then"),
        ).alias(f"s_{a}{b}")
        for a, b in (name.removeprefix("s_") for name in lines.SUM_COLUMNS[:-1])
    ]
    lag_cols = {
        f"previous_{term}": lag(value, 1, 0.0).over(provider_window)
        for term, value in current.items()
    }
    return (
        df.withColumns(
            {"gap": col("week") - lag("week").over(provider_window), **lag_cols}
        )
        .groupBy("prov_id", "measure", "specialty", "gap")
        .agg(count("*").alias("weeks"), *sums)
    )


def _whitened_sums() -> list[Column]:
    """Return aggregate expressions for a provider's sums with the AR(1) autocorrelation removed."""
    rho = zero_if_null(F.pow("autocorrelation", "gap"))
    innovation_variance = 1 - rho * rho

    def whiten(sums: Column) -> Column:
        return safe_divide(
            sums["now"] - rho * (sums["mixed"] - rho * sums["then"]),
            innovation_variance,
        )

    products = [F.sum(whiten(col(name))).alias(name) for name in lines.SUM_COLUMNS[:-1]]
    return [*products, F.sum(col("weeks") * log(innovation_variance)).alias("log_det")]


def _error_variance() -> Column:
    explained_ss = lines.response_vector().dot(
        lines.gram_matrix().inverse().times(lines.response_vector())
    )
    return safe_divide(col("s_yy") - explained_ss, col("weeks") - 2)


def _predict(groups: DataFrame, parents: DataFrame, join_keys: list[str]) -> DataFrame:
    parent_key = struct(join_keys).alias("parent")
    parent_estimates = parents.select(parent_key, "line", "covariance", "variance")
    line, covariance = lines.predict_group_line(
        lines.unpack_line("line"), lines.unpack_matrix("covariance")
    )
    return join_lookup(
        groups.select("*", parent_key), parent_estimates, "parent"
    ).withColumns({"line": lines.pack(line), "covariance": lines.pack(covariance)})


def _standard_deviation(relative_variance: Column) -> Column:
    return sqrt(col("variance") * greatest(relative_variance, lit(0.0)))


def _is_singular() -> Column:
    margins = []
    for intercept, cross, slope in map(_covariance, ("specialty", "provider")):
        margins += [intercept, slope, 1 - safe_divide(cross * cross, intercept * slope)]
    return least(*margins) < SINGULAR_TOLERANCE


def _variance_components() -> dict[str, Column]:
    columns = {}
    for level in ("specialty", "provider"):
        intercept, cross, slope = _covariance(level)
        columns[f"{level}_intercept_sd"] = _standard_deviation(intercept)
        columns[f"{level}_effect_sd"] = _standard_deviation(slope)
        columns[f"{level}_correlation"] = safe_divide(cross, sqrt(intercept * slope))
    residual_cols = {
        "residual_sd": sqrt("variance"),
        "autocorrelation": col("autocorrelation"),
    }
    return columns | residual_cols
