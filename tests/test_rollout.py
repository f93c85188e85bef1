"""Tests for rollout planning: wave randomization, benefit prediction and peer adoption."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, when
from afterclinic.jobs.rollout_waves import assign_waves, rollout_wave_assignment
from afterclinic.plans.adoption.spread import colleague_adoption_spread
from afterclinic.plans.models.benefit import rollout_benefit_prediction
from tests.compare import assert_same_rows, run_spec
from tests.extracts import collect_sorted, write_extracts


def test_waves_are_unique_per_block_and_balanced_in_full_and_partial_blocks(
    cluster_like,
):
    # 6,000 providers with a null specialty, plus 1,500 specialties with two providers each.
    specialty_code = when(col("id") >= 6000, expr("id div 2")).alias("specialty_code")
    seconds = (col("id") % 7).alias("outside_seconds")
    providers_df = cluster_like.range(9000).select(
        col("id").alias("prov_id"), specialty_code, seconds
    )
    assigned, repartitioned, reseeded = (
        assign_waves(df, 3, seed)
        .toPandas()
        .fillna(-1)
        .set_index("prov_id")
        .sort_index()
        for df, seed in (
            (providers_df, 1),
            (providers_df.repartition(5), 1),
            (providers_df, 2),
        )
    )
    assert (
        assigned.equals(repartitioned) and np.mean(assigned.wave == reseeded.wave) < 0.4
    )
    assert not assigned.duplicated(["specialty_code", "block", "wave"]).any()
    for subset, block_size, n_blocks in (
        (assigned[:6000], 3, 2000),
        (assigned[6000:], 2, 1500),
    ):
        counts = subset.groupby(["place", "wave"]).size()
        assert (
            len(counts) == 3 * block_size
            and (abs(counts - n_blocks / 3) < 2 * n_blocks**0.5).all()
        )


def test_predicted_minutes_are_unbiased_and_outperform_baseline(spark, large, panel_of):
    predictions = rollout_benefit_prediction(
        spark, large, panel=panel_of(large)
    ).toArrow()
    expected_arms = run_spec(large, "rollout_arms")
    assert_same_rows(predictions.select(expected_arms.column_names), expected_arms)

    pdf = predictions.to_pandas().query("arm != 'late'")
    predicted = pdf.minutes_with.where(pdf.arm == "adopter", pdf.minutes_without)
    bias_ratio = (
        predicted.groupby(pdf.arm).mean() / pdf.groupby("arm").actual_minutes.mean()
    )
    errors = [
        abs(estimate - pdf.actual_minutes).mean()
        for estimate in (predicted, pdf.baseline_minutes)
    ]
    assert bias_ratio.between(0.9, 1.1).all() and errors[0] <= 0.92 * errors[1]
    assert (
        min(pdf.minutes_with.min(), pdf.minutes_without.min())
        >= 0
        < pdf.minutes_saved.mean()
    )


def write_department_extracts(
    path, departments: list[list[int]], visits: list[tuple[int, int, bool]]
) -> str:
    """Write extracts from per-provider department IDs and (provider, week, used_ambient) visits."""
    memberships = [
        (str(provider), dept)
        for provider, depts in enumerate(departments)
        for dept in depts
    ]
    week_starts = [date(2024, 3, 10) + timedelta(weeks=week) for week in range(10)]
    return write_extracts(
        path,
        departments=[(dept, None) for dept in {dept for _, dept in memberships}],
        employees=[(str(n), str(n), None, None) for n in range(len(departments))],
        metric_summaries=[
            (n, 50019, "3^5", str(dept), user)
            for n, (user, dept) in enumerate(memberships)
        ],
        encounters=[
            (n, str(p), week_starts[week], 101, None)
            for n, (p, week, _) in enumerate(visits)
        ],
        ambient_sessions=[
            (n, None) for n, (_, _, used_ambient) in enumerate(visits) if used_ambient
        ],
    )


def test_colleagues_are_deduplicated_across_shared_departments(cluster_like, tmp_path):
    rng = random.Random(0)
    departments = [rng.sample(range(25), n % 11) for n in range(150)] * 2 + [
        [99],
        range(40),
    ]
    visits = [
        (p, week, rng.random() < 0.25) for p in range(302) for week in range(p % 3, 10)
    ]
    source = write_department_extracts(tmp_path, departments, visits)
    expected = run_spec(source, "colleague_adoption_spread")
    assert set(expected["exposure_band"].to_pylist()) == {None, 0, 1, 2, 3, 4}
    assert_same_rows(colleague_adoption_spread(cluster_like, source), expected)


def test_counts_are_exact_for_department_too_large_to_self_join(spark, tmp_path):
    visits = [(p, p % 2, p % 2 == 0) for p in range(60_001)]
    source = write_department_extracts(
        tmp_path, [[0, 1 + p] for p in range(60_001)], visits
    )
    rows = collect_sorted(colleague_adoption_spread(spark, source))
    assert [row[1:4] for row in rows] == [(0, 30_001, 30_001), (3, 30_000, 0)]
    assert rows[1][-1] == pytest.approx(30_001 / 60_000, rel=1e-9)
