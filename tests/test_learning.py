"""Tests that evaluate predictions on held-out rows and check clustering and PCA against NumPy."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from afterclinic.plans.models import predictions
from afterclinic.plans.models.clusters import work_pattern_clusters
from afterclinic.plans.models.components import activity_mix_components
from afterclinic.sources.extracts import Extracts
from tests.compare import assert_same_rows, run_spec
from tests.extracts import ONE_PROVIDER, make_log_row, collect_sorted, write_extracts

MODELS = [
    predictions.adoption_propensity,
    predictions.outside_hours_forecast,
    predictions.slow_closure_risk,
    work_pattern_clusters,
    activity_mix_components,
]


@pytest.fixture(params=["sample", "messy"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert model(spark, empty).collect() == []


@pytest.mark.parametrize("model", MODELS)
def test_models_are_deterministic_regardless_of_partitioning(
    spark, cluster_like, messy, model
):
    first_result = model(spark, messy).toArrow()
    assert first_result.num_rows > 0
    assert not first_result.to_pandas().isna().any(axis=None)
    assert_same_rows(first_result, model(cluster_like, messy))


def test_propensity_matches_with_and_without_stored_panel(spark, sample, panel_of):
    assert_same_rows(
        predictions.adoption_propensity(spark, sample),
        predictions.adoption_propensity(spark, sample, panel=panel_of(sample)),
    )


def test_forecast_outperforms_previous_week_baseline(spark, sample, panel_of):
    forecast = predictions.outside_hours_forecast(spark, sample, panel=panel_of(sample))
    assert_same_rows(
        forecast.drop("predicted_minutes"), run_spec(sample, "weeks_to_forecast")
    )
    forecast_pdf = forecast.toPandas()
    mae = (
        forecast_pdf.filter(regex="^pre")
        .sub(forecast_pdf.actual_minutes, axis=0)
        .abs()
        .mean()
    )
    assert (forecast_pdf.predicted_minutes >= 0).all()
    assert mae.predicted_minutes <= 0.9 * mae.previous_minutes


def test_forecast_has_no_leakage_from_target_or_later_weeks(spark, tiny):
    week = date(2024, 6, 16)
    tables = Extracts(spark, tiny)
    truncated_tables = {
        n: tables[n]
        for n in ("providers", "provider_specialties", "employees", "slots")
    }
    truncated_tables["activity_log"] = tables["activity_log"].where(
        col("activity_ts") < week
    )
    assert_same_rows(
        *(
            predictions.outside_hours_forecast(spark, extracts)
            .where(col("week_start") <= week)
            .drop("actual_minutes")
            for extracts in (tiny, truncated_tables)
        )
    )


def test_closure_risk_outperforms_previous_week_and_base_rate(spark, sample):
    risks = predictions.slow_closure_risk(spark, sample)
    assert_same_rows(risks.drop("risk"), run_spec(sample, "closure_weeks_to_score"))
    risks_pdf = risks.toPandas()
    weeks_pdf = run_spec(sample, "closure_weeks").to_pandas()
    risks_pdf["base_rate"] = (
        weeks_pdf.days[weeks_pdf.week_dt <= date(2024, 6, 1)] > 3
    ).mean()
    brier_scores = (
        risks_pdf[["risk", "previous_slow", "base_rate"]]
        .sub(risks_pdf.slow, axis=0)
        .pow(2)
        .mean()
    )
    assert risks_pdf.risk.between(0, 1).all()
    assert brier_scores.risk <= 0.85 * brier_scores.previous_slow
    assert brier_scores.risk < brier_scores.base_rate


def test_closure_risk_has_no_leakage_from_target_or_later_weeks(spark, tiny):
    week = date(2024, 6, 22)
    tables = Extracts(spark, tiny)
    inflated_seconds = col("sum_seconds") * when(col("week_dt") >= week, 9).otherwise(1)
    perturbed_tables = {
        "metric_summaries": tables["metric_summaries"],
        "weekly_metrics": tables["weekly_metrics"].withColumn(
            "sum_seconds", inflated_seconds
        ),
    }
    assert_same_rows(
        *(
            predictions.slow_closure_risk(spark, extracts)
            .where(col("week_dt") <= week)
            .drop("slow")
            for extracts in (tiny, perturbed_tables)
        )
    )


def test_models_handle_single_provider(spark, tmp_path):
    weeks = [date(2024, 5, 18), date(2024, 5, 25), date(2024, 6, 1), date(2024, 6, 8)]
    source = write_extracts(
        tmp_path,
        activity_log=[make_log_row("2024-05-27 20:00", 1, 600)],
        encounters=[(1, "P1", date(2024, 1, 8), 101, None)],
        metric_summaries=[(1, 50019, "3^5", None, None)],
        weekly_metrics=[
            (1, week, total, 1) for week, total in zip(weeks, [1.0, 1.0, 1e6, 1.0])
        ],
        **ONE_PROVIDER,
    )
    propensity, forecast, risk, clusters, components = (
        model(spark, source) for model in MODELS
    )
    assert collect_sorted(propensity) == [("P1", 0, 0.5)]
    assert forecast.where("predicted_minutes BETWEEN 0 AND 10").count() == 6
    assert risk.where("risk BETWEEN 0 AND 1").count() == 1
    assert collect_sorted(clusters.drop("cluster_id")) == [("P1", 20, 0.0)]
    assert components.isEmpty()


def test_cluster_inertia_does_not_exceed_peak_quarter_of_day_baseline(spark, source):
    log = run_spec(source, "log_against_schedule").to_pandas().query("outside > 0")
    seconds = log.pivot_table(
        "outside", "prov_id", "activity_hour", "sum", fill_value=0
    )
    profiles = seconds.div(seconds.sum(axis=1), axis=0)

    def compute_squared_distances(labels: pd.Series) -> pd.Series:
        return (
            (profiles - profiles.groupby(labels).transform("mean")).pow(2).sum(axis=1)
        )

    clusters_pdf = (
        work_pattern_clusters(spark, source)
        .toPandas()
        .set_index("prov_id")
        .sort_index()
    )
    peak_quarters = seconds.T.groupby(seconds.columns // 6).sum().idxmax()
    assert clusters_pdf.peak_hour.to_dict() == seconds.idxmax(axis=1).to_dict()
    assert set(clusters_pdf.cluster_id) == {0, 1, 2, 3}
    np.testing.assert_allclose(
        clusters_pdf.squared_distance,
        compute_squared_distances(clusters_pdf.cluster_id),
        atol=1e-10,
    )
    assert (
        clusters_pdf.squared_distance.sum()
        <= compute_squared_distances(peak_quarters).sum()
    )


def test_reaching_max_passes_before_convergence_warns_or_raises(spark, sample):
    with pytest.warns(UserWarning, match="still improving after 1 passes"):
        work_pattern_clusters(spark, sample, max_passes=1)
    with pytest.raises(RuntimeError, match="not settled after 1 passes"):
        activity_mix_components(spark, sample, max_passes=1)


@pytest.fixture
def many_activities(tmp_path) -> str:
    rng = np.random.default_rng(0)
    user_activities = [(n, id_) for n in range(60) for id_ in rng.integers(1, 700, 40)]
    user_activities += [(n, 1 + n % 10 // 2 % 4 + n % 3 // 2) for n in range(60)] * 30
    return write_extracts(
        tmp_path,
        employees=[(f"U{n}", None, None, None) for n in range(60)],
        activity_log=[
            make_log_row("2024-01-08", int(id_), 60, None, f"U{n}")
            for n, id_ in user_activities
        ],
    )


@pytest.mark.parametrize("tables", ["sample", "messy", "many_activities"])
def test_components_match_numpy_svd(request, spark, tables):
    source = request.getfixturevalue(tables)
    shares = run_spec(source, "account_activity_shares").to_pandas()
    profiles = shares.pivot_table("share", "user_id", "activity_id", fill_value=0)
    _, singular_values, axes = np.linalg.svd(
        profiles - profiles.mean(), full_matrices=False
    )

    components_pdf = (
        activity_mix_components(spark, source).toPandas().sort_values("activity_id")
    )
    assert set(components_pdf.component) == {1, 2, 3}
    for component, rows in components_pdf.groupby("component"):
        axis = axes[component - 1]
        variance_ratio = singular_values[component - 1] ** 2 / np.sum(
            singular_values**2
        )
        assert list(rows.activity_id) == list(profiles.columns)
        np.testing.assert_allclose(rows.mean_share, profiles.mean())
        np.testing.assert_allclose(rows.explained_share, variance_ratio, atol=1e-6)
        np.testing.assert_allclose(
            rows.loading, axis * np.sign(max(axis, key=abs)), atol=1e-4
        )


def test_two_accounts_yield_single_component(spark, tmp_path):
    user_activities = [("U1", 1, 30), ("U2", 2, 10), ("U2", 3, 10)]
    source = write_extracts(
        tmp_path,
        employees=[(user, None, None, None) for user in ("U1", "U2")],
        activity_log=[
            make_log_row("2024-01-08", id_, seconds, None, user)
            for user, id_, seconds in user_activities
        ],
    )
    actual = collect_sorted(activity_mix_components(spark, source))
    scale = 6**-0.5
    expected = [
        (1, 1, 0.5, 1, 2 * scale),
        (1, 2, 0.25, 1, -scale),
        (1, 3, 0.25, 1, -scale),
    ]
    np.testing.assert_allclose(actual, expected)
