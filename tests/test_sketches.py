"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from afterclinic.plans.profiles import sketches
from tests.compare import run_spec


@pytest.fixture(params=["large", "messy", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def index_rows_by_key(table: pa.Table) -> dict[tuple, dict]:
    """Index rows by their first two columns, asserting that this composite key is unique."""
    rows_by_key = {tuple(row.values())[:2]: row for row in table.to_pylist()}
    assert len(rows_by_key) == table.num_rows
    return rows_by_key


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    estimates = index_rows_by_key(
        sketches.approx_activity_quantiles(spark, source).toArrow()
    )
    exact = index_rows_by_key(run_spec(source, "sorted_activity_seconds"))
    assert estimates.keys() == exact.keys()
    for key, estimate in estimates.items():
        seconds = np.array(exact[key]["seconds"])
        assert estimate["row_count"] == len(seconds)
        for column, probability in sketches.QUANTILES.items():
            ranks = np.flatnonzero(seconds == estimate[column]) + 1
            assert (
                np.abs(ranks - probability * len(seconds)).min()
                <= 0.002 * len(seconds) + 1
            )


def test_approx_distinct_counts_are_within_five_percent(spark, source):
    estimates = index_rows_by_key(
        sketches.approx_activity_reach(spark, source).toArrow()
    )
    exact = index_rows_by_key(run_spec(source, "exact_activity_reach"))
    assert estimates.keys() == exact.keys()
    for key, estimate in estimates.items():
        assert estimate["row_count"] == exact[key]["row_count"]
        for column in ("users", "user_hours"):
            assert estimate[column] >= 1
            assert estimate[column] == pytest.approx(
                exact[key][column], rel=0.05, abs=2
            )


def test_detects_heavy_hitters_and_excludes_low_volume_accounts(spark, source):
    heavy_hitters = index_rows_by_key(
        sketches.approx_heavy_accounts(spark, source).toArrow()
    )
    exact = index_rows_by_key(run_spec(source, "monthly_account_rows"))
    assert heavy_hitters.keys() <= exact.keys()
    for key, counts in exact.items():
        account_rows = counts["account_rows"]
        month_rows = counts["month_rows"]
        if key in heavy_hitters:
            assert account_rows >= 0.01 * month_rows
            assert heavy_hitters[key]["month_rows"] == month_rows
            assert (
                abs(heavy_hitters[key]["estimated_rows"] - account_rows)
                <= 0.005 * month_rows
            )
        else:
            assert account_rows < 0.02 * month_rows
