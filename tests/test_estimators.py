"""Test the pilot's estimators against dense linear algebra, brute force and simulated data."""

from __future__ import annotations

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from afterclinic.plans.models.fixed_effects import pilot_fixed_effects
from afterclinic.plans.models.mixed_effects import fit_mixed_model, pilot_mixed_effects
from afterclinic.plans.models.newton import minimise
from afterclinic.plans.models.predictions import adoption_propensity
from afterclinic.plans.models.selection import propensity_weighted_effect
from afterclinic.plans.pilot import changes, weights
from afterclinic.plans.pilot.panel import OUTCOMES
from afterclinic.study import Study
from tests.compare import assert_same_rows, run_spec
from tests.extracts import collect_sorted


@pytest.fixture(params=["sample", "messy"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def get_expected_table(source: str, spec_name: str) -> pd.DataFrame:
    return run_spec(source, spec_name).to_pandas(date_as_object=False)


def test_fixed_effects_match_dummy_variable_regression(spark, source, panel_of):
    result = pilot_fixed_effects(spark, source, panel=panel_of(source)).collect()
    assert sorted(row.measure for row in result) == sorted(OUTCOMES)
    panel_pdf = get_expected_table(source, "provider_week_panel")
    for row in result:
        complete_pdf = panel_pdf.dropna(subset=[row.measure, "use_share"])
        dummies = pd.get_dummies(
            complete_pdf[["prov_id", "week_start"]].astype(str)
        ).to_numpy(float)
        xy = complete_pdf[["use_share", row.measure]].to_numpy()
        x, y = (xy - dummies @ np.linalg.lstsq(dummies, xy)[0]).T
        effect = x @ y / (x @ x)
        scores = (
            pd.Series(x * (y - effect * x))
            .groupby(complete_pdf.prov_id.to_numpy())
            .sum()
        )
        assert (row.provider_weeks, row.providers) == (len(complete_pdf), len(scores))
        assert row.effect == pytest.approx(effect, rel=1e-8)
        assert row.std_error == pytest.approx(
            np.linalg.norm(scores) / (x @ x), rel=1e-8
        )


def test_rejects_panel_from_different_study(spark, empty, panel_of):
    later_study = Study(pilot_start=date(2024, 4, 2))
    with pytest.raises(ValueError, match="holds no panel of .* from 2024-04-02"):
        pilot_fixed_effects(spark, empty, study=later_study, panel=panel_of(empty))


def test_estimators_return_no_estimates_for_empty_input(spark, empty, panel_of):
    panel = panel_of(empty)
    fixed_df = pilot_fixed_effects(spark, empty, panel=panel)
    assert collect_sorted(fixed_df) == [
        (name, 0, 0, None, None) for name in sorted(OUTCOMES)
    ]
    intervals_df = changes.pilot_bootstrap_interval(spark, empty, panel=panel)
    assert collect_sorted(intervals_df) == [
        (name, 0, None, None, None) for name in sorted(OUTCOMES)
    ]
    weighted_df = propensity_weighted_effect(spark, empty, panel=panel)
    assert collect_sorted(weighted_df, "adopters", "effect") == [(0, None)] * 3
    mixed_df = pilot_mixed_effects(spark, empty, panel=panel)
    assert (
        collect_sorted(mixed_df, "level", "effect", "converged")
        == [("overall", None, False)] * 3
    )
    assert weights.adopter_raking_weights(spark, empty).isEmpty()


def test_bootstrap_interval_approximates_reference_with_more_resamples(
    spark, source, panel_of
):
    intervals_df = changes.pilot_bootstrap_interval(
        spark, source, panel=panel_of(source)
    )
    adopters_pdf = get_expected_table(source, "changes_around_cohorts").query(
        "cohort == adoption_week"
    )
    for row in intervals_df.collect():
        values = adopters_pdf.change[adopters_pdf.measure == row.measure].to_numpy()
        means = (
            np.random.default_rng(1).choice(values, (100_000, len(values))).mean(axis=1)
        )
        assert row.providers == len(values) >= 10
        assert row.mean_change == pytest.approx(values.mean())
        assert 0.01 <= np.mean(means <= row.ci_low) <= 0.045
        assert 0.955 <= np.mean(means <= row.ci_high) <= 0.99


def test_bootstrap_is_deterministic_across_sessions(
    spark, cluster_like, sample, panel_of
):
    assert_same_rows(
        changes.pilot_bootstrap_interval(spark, sample, panel=panel_of(sample)),
        changes.pilot_bootstrap_interval(cluster_like, sample),
    )


def test_bootstrap_interval_is_accurate_for_thousands_of_adopters_across_blocks(spark):
    rng = np.random.default_rng(2)
    values = rng.lognormal(size=2500)
    data = {
        "measure": [OUTCOMES[0]] * 2500,
        "prov_id": np.arange(2500),
        "change": values,
    }
    df = spark.createDataFrame(pa.table(data))
    means = changes.bootstrap_means(df, 4000).toPandas().resampled
    reference_means = np.array([rng.choice(values, 2500).mean() for _ in range(40_000)])
    assert len(means) == 4000
    assert means.mean() == pytest.approx(values.mean(), rel=0.005)
    assert means.std() == pytest.approx(values.std() / 50, rel=0.05)
    for quantile in (0.025, 0.975):
        assert np.mean(reference_means < means.quantile(quantile)) == pytest.approx(
            quantile, abs=0.008
        )


def test_propensity_weighting_matches_brute_force_pairing(spark, source, panel_of):
    panel = panel_of(source)
    scores_pdf = adoption_propensity(spark, source, panel=panel).toPandas()
    changes_pdf = get_expected_table(source, "changes_around_cohorts").merge(scores_pdf)
    for row in propensity_weighted_effect(spark, source, panel=panel).collect():
        measure_pdf = changes_pdf[changes_pdf.measure == row.measure]
        adopters_pdf = measure_pdf.query("cohort == adoption_week")
        pairs_pdf = adopters_pdf[["cohort"]].merge(measure_pdf.query("adopted == 0"))
        control_mean = np.average(
            pairs_pdf.change, weights=pairs_pdf.propensity / (1 - pairs_pdf.propensity)
        )
        assert (row.adopters, row.controls) == (
            len(adopters_pdf),
            pairs_pdf.prov_id.nunique(),
        )
        assert row.effect == pytest.approx(adopters_pdf.change.mean() - control_mean)


def reference_raking_weights(
    roster: dict[str, tuple], adopters: set[str], iterations: int
) -> dict[str, float]:
    """Compute raking weights by iterative proportional fitting over individual providers."""
    weight_by_id = dict.fromkeys(adopters, 1.0)
    adopter_labels = [{roster[id_][margin] for id_ in adopters} for margin in (0, 1)]
    population = [
        labels
        for labels in roster.values()
        if all(map(set.__contains__, adopter_labels, labels))
    ]
    for margin in (0, 1) * iterations:
        targets = Counter(labels[margin] for labels in population)
        sums = Counter()
        for id_ in adopters:
            sums[roster[id_][margin]] += weight_by_id[id_]
        for id_ in adopters:
            weight_by_id[id_] *= (
                targets[roster[id_][margin]] / sums[roster[id_][margin]]
            )
    return weight_by_id


def test_raking_matches_per_provider_reference(spark, source):
    roster_rows = run_spec(source, "provider_roster").to_pylist()
    roster = {
        row["prov_id"]: (row["specialty"], row["prov_type"]) for row in roster_rows
    }
    adopters = (
        roster.keys() & run_spec(source, "weekly_adoption")["visit_prov_id"].to_pylist()
    )
    result = weights.adopter_raking_weights(spark, source).collect()
    assert {row.prov_id: row.weight for row in result} == pytest.approx(
        reference_raking_weights(roster, adopters, 20)
    )
    assert all(roster[row.prov_id] == (row.specialty, row.prov_type) for row in result)


def test_distributed_raking_matches_single_task_raking(spark):
    data = {
        "specialty": ["a", "a", None, None, "unseen"],
        "prov_type": ["x", None, "x", None, "x"],
        "providers": [9, 4, 2, 7, 5],
        "adopters": [3, 1, 0, 2, 0],
    }
    cells_df = spark.createDataFrame(pa.table(data))
    assert_same_rows(
        weights.rake(cells_df, 3, one_task_cells=0), weights.rake(cells_df, 3)
    )


def test_newton_converges_from_distant_start_and_drops_nan_objectives():
    objectives = {
        "valley": lambda x, y: (1 - x) ** 2 + 5 * (y - x**2) ** 2,
        "well": lambda x, y: np.log1p((x - 4) ** 2 + (y + 3) ** 2),
        "undefined": lambda x, y: x * np.nan,
    }
    results = minimise(
        lambda candidates: {
            name: objectives[name](*points.T) for name, points in candidates.items()
        },
        dict.fromkeys(objectives, np.array([-1.5, 2.0])),
        tolerance=1e-8,
        max_passes=60,
    )
    assert {name: result.converged for name, result in results.items()} == {
        "valley": True,
        "well": True,
    }
    assert results["valley"].point == pytest.approx([1, 1], abs=1e-3)
    assert results["well"].point == pytest.approx([4, -3], abs=1e-3)


@pytest.fixture(scope="module")
def simulated(spark) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return a panel simulated from a known mixed model, with 20% of weeks missing, and its fit."""
    rng, provider_pdfs = np.random.default_rng(4), []
    for specialty in [None, *"ABCDEFGHIJK"]:
        specialty_coefs = [100, -20] + rng.normal(0, [8, 6])
        for _ in range(12):
            intercept, effect = specialty_coefs + rng.normal(0, [10, 5])
            errors = [rng.normal(0, 3)]
            while len(errors) < 20:
                errors.append(0.6 * errors[-1] + rng.normal(0, 3 * 0.8))
            use_share = rng.random(20) * (rng.random() < 0.8)
            value = intercept + effect * use_share + errors
            weekly_data = {"week": range(20), "use_share": use_share, "value": value}
            labels = {
                "measure": "m",
                "specialty": specialty,
                "prov_id": f"P{len(provider_pdfs)}",
            }
            provider_pdfs.append(pd.DataFrame(labels | weekly_data))
    panel_pdf = pd.concat(provider_pdfs, ignore_index=True).sample(
        frac=0.8, random_state=1
    )
    panel_df = spark.createDataFrame(
        pa.Table.from_pandas(panel_pdf, preserve_index=False)
    )
    return panel_pdf, fit_mixed_model(panel_df, ["m"], max_passes=40).toPandas()


def test_mixed_model_recovers_simulated_variances(simulated):
    _, fit = simulated
    overall = fit[fit.level == "overall"].iloc[0]
    assert fit.level.value_counts().to_dict() == {
        "provider": 144,
        "specialty": 12,
        "overall": 1,
    }
    assert overall.converged
    assert overall.effect == pytest.approx(-20, abs=3 * overall.std_error)
    assert overall.autocorrelation == pytest.approx(0.6, abs=0.07)
    assert overall.residual_sd == pytest.approx(3, rel=0.1)
    assert overall.provider_intercept_sd == pytest.approx(10, rel=0.2)
    assert overall.provider_effect_sd == pytest.approx(5, rel=0.2)
    assert overall.specialty_intercept_sd == pytest.approx(8, rel=0.6)
    assert overall.specialty_effect_sd == pytest.approx(6, rel=0.6)


class DenseMixedModel:
    """Reference mixed model using the full covariance matrix and an 'overall' row's parameters."""

    def __init__(self, panel_pdf: pd.DataFrame, parameters: pd.Series) -> None:
        self.x = np.c_[np.ones(len(panel_pdf)), panel_pdf.use_share]
        y = panel_pdf.value.to_numpy()
        self.groups = {
            "specialty": panel_pdf.specialty.fillna(""),
            "provider": panel_pdf.prov_id,
        }
        self.spread = {}
        same_group = {
            k: np.equal.outer(*[pd.factorize(v)[0]] * 2) for k, v in self.groups.items()
        }
        lags = np.abs(np.subtract.outer(*[panel_pdf.week.to_numpy()] * 2))
        marginal_cov = (
            same_group["provider"]
            * parameters.residual_sd**2
            * parameters.autocorrelation**lags
        )
        for level in self.groups:
            sds = parameters[[f"{level}_intercept_sd", f"{level}_effect_sd"]].to_numpy(
                float
            )
            correlation = parameters[f"{level}_correlation"]
            self.spread[level] = np.outer(sds, sds) * [
                [1, correlation],
                [correlation, 1],
            ]
            marginal_cov += same_group[level] * (self.x @ self.spread[level] @ self.x.T)
        self.inverse = np.linalg.inv(marginal_cov)
        self.covariance = np.linalg.inv(self.x.T @ self.inverse @ self.x)
        self.line = self.covariance @ self.x.T @ self.inverse @ y
        self.residuals = y - self.x @ self.line
        self.deviance = (
            np.linalg.slogdet(marginal_cov)[1]
            - np.linalg.slogdet(self.covariance)[1]
            + self.residuals @ self.inverse @ self.residuals
        )

    def predict(self, **group_ids: str) -> list[float]:
        """Predict the intercept, effect and standard error for an optional specialty and provider."""
        random_effects_cov = np.zeros((2, 2))
        cross_cov = np.zeros_like(self.x.T)
        for level, group_id in group_ids.items():
            random_effects_cov += self.spread[level]
            cross_cov += (
                self.spread[level]
                @ self.x.T
                * (self.groups[level] == group_id).to_numpy()
            )
        blup_weights = cross_cov @ self.inverse
        fixed_weights = np.eye(2) - blup_weights @ self.x
        error_cov = (
            random_effects_cov
            - blup_weights @ cross_cov.T
            + fixed_weights @ self.covariance @ fixed_weights.T
        )
        return [*(self.line + blup_weights @ self.residuals), np.sqrt(error_cov[1, 1])]


def test_mixed_model_predictions_match_dense_reference(simulated):
    panel_pdf, fit = simulated
    dense_model = DenseMixedModel(panel_pdf, fit[fit.level == "overall"].iloc[0])
    for row in fit.fillna({"specialty": ""}).itertuples():
        group_ids = {"specialty": row.specialty, "provider": row.prov_id}
        depth = ["overall", *group_ids].index(row.level)
        expected = dense_model.predict(**dict(list(group_ids.items())[:depth]))
        assert [row.intercept, row.effect, row.std_error] == pytest.approx(
            expected, rel=1e-6
        )


def test_mixed_model_maximises_restricted_likelihood(simulated):
    panel_pdf, fit = simulated
    fitted_params = (
        fit[fit.level == "overall"].iloc[0].filter(regex="_sd$|correlation$")
    )
    fitted_deviance = DenseMixedModel(panel_pdf, fitted_params).deviance
    for name, value in fitted_params.items():
        for delta in (-0.05, 0.05):
            perturbed_params = fitted_params.copy()
            perturbed_params[name] = value + delta * (
                value if name.endswith("_sd") else 1
            )
            assert (
                DenseMixedModel(panel_pdf, perturbed_params).deviance
                > fitted_deviance - 0.01
            )


def test_interior_solution_is_not_singular(simulated):
    assert list(simulated[1].query("level == 'overall'").singular) == [False]


def test_mixed_model_includes_every_provider_in_regression_sample(
    spark, source, panel_of
):
    fit = pilot_mixed_effects(spark, source, panel=panel_of(source)).toPandas()
    outcomes_pdf = get_expected_table(source, "panel_outcomes").dropna(
        subset=["outcome", "use_share"]
    )
    week_counts = (
        fit[fit.level == "provider"].set_index(["measure", "prov_id"]).provider_weeks
    )
    assert (
        week_counts.to_dict()
        == outcomes_pdf.groupby(["measure", "prov_id"]).size().to_dict()
    )
    assert list(fit.converged[fit.level == "overall"]) == [True] * 3
    assert fit.singular[fit.provider_correlation.abs() > 0.9999].all()
    assert np.isfinite(fit[["intercept", "effect", "std_error"]]).all(axis=None)
