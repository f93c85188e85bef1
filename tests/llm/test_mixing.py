"""Test mix targets against hand-computed values and budgets against an exhaustive subset search."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

from afterclinic.llm.mixing import apply_mix, plan_mix
from afterclinic.llm.support.subset_sum import find_nearest_subset_sum
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    split_words,
)


def test_subset_sum_minimizes_distance_to_budget():
    rng = np.random.default_rng(0)
    for _ in range(200):
        sizes, counts = rng.choice(40, 4, replace=False), rng.integers(1, 5, 4)
        budget = rng.uniform(0, sizes @ counts)
        selected = find_nearest_subset_sum(sizes, counts, budget)
        min_error = min(
            abs(sizes @ candidate - budget)
            for candidate in product(*map(range, counts + 1))
        )
        assert (0 <= selected).all() and (selected <= counts).all()
        assert abs(sizes @ selected - budget) == pytest.approx(min_error)


def brute_force_closest_sum(
    sizes: np.ndarray, counts: np.ndarray, budget: float
) -> int:
    reachable = np.zeros(sizes @ counts + 1, bool)
    reachable[0] = True
    for size in np.repeat(sizes, counts):
        reachable[size:] |= reachable[:-size].copy()
    sums = np.flatnonzero(reachable)
    return sums[np.abs(sums - budget).argmin()]


@pytest.mark.parametrize(
    ("lengths", "kinds", "most"),
    [
        (range(5_000, 60_000), 16, 1),
        (range(1000, 1004), 3, 200),
        ([1, *range(700, 9000, 700)], 8, 20),
        (range(1, 12), 3, 4),
    ],
    ids=["few long texts", "nearly equal lengths", "wide gaps", "ties"],
)
def test_subset_sum_matches_brute_force_for_any_budget(lengths, kinds, most):
    rng = np.random.default_rng(kinds)
    for seed in range(60):
        sizes = rng.choice(lengths, kinds, replace=False)
        counts = rng.integers(1, most + 1, kinds)
        budget = rng.integers(2 * sizes @ counts + 1) / 2
        selected = find_nearest_subset_sum(sizes, counts, budget, seed)
        assert (0 <= selected).all() and (selected <= counts).all()
        assert sizes @ selected == brute_force_closest_sum(sizes, counts, budget)


def test_excludes_entire_size_group_to_meet_budget():
    assert find_nearest_subset_sum(
        np.array([1000, 1001]), np.array([500, 500]), 300_000
    ).tolist() == [300, 0]


def test_large_unreachable_budget_avoids_exhaustive_search():
    sizes = np.array([20_000, 40_000, 1])
    counts = np.array([10**9, 10**9, 1])
    assert sizes @ find_nearest_subset_sum(sizes, counts, 10**13 + 9000) == 10**13 + 1


def test_large_budget_is_met_exactly_with_uniform_sampling_across_sizes():
    sizes = np.arange(0, 3000)
    counts = 10**10 // (sizes + 10)
    budget = int(sizes @ counts) // 3
    selected = find_nearest_subset_sum(sizes, counts, budget)
    assert sizes @ selected == budget
    assert selected[1:] / counts[1:] == pytest.approx(1 / 3, abs=1e-3)


def test_assigns_weights_in_code_point_order_and_redistributes_excess(
    spark, cluster_like
):
    # Splitting 1,500 words 5:2:1:5 caps the null source, then "B", and leaves 500 for "a".
    sizes = {"B": 300, "a": 300, "é": 325, None: 75}
    lengths = [
        (source, n)
        for source, size in sizes.items()
        for n in [3, 4, 7, 11] * (size // 25)
    ]
    texts = ["w " * n for _, n in lengths]
    sources = [source for source, _ in lengths]
    rows = plan_mix(
        make_documents(spark, texts, sources=sources), (5, 2, 1), share=1.5
    ).collect()

    targets = {"B": 600, "a": 500, "é": 250, None: 150}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in rows} == sizes
    assert {
        s: sum(row.taken for row in rows if row.source == s) for s in sizes
    } == targets
    assert {row.copies for row in rows if row.source == "a"} == {1, 2}
    assert {row.copies for row in rows if row.source == "é"} == {0, 1}

    repartitioned = make_documents(cluster_like, texts, sources=sources).repartition(5)
    assert sorted(plan_mix(repartitioned, (5, 2, 1), share=1.5).collect()) == sorted(
        rows
    )


def test_handles_edge_cases_and_weights_keyed_by_source(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 100_000, "unwanted", *["twin"] * 10]
    sources = [None] * 7 + ["other"] + ["twins"] * 10
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None] * 8 + [1] * 10, sources)
    )
    total_words = sum(len(split_words(text)) for text in texts)
    plan = plan_mix(
        docs,
        {None: total_words - 11, "twins": 13},
        share=(total_words + 2) / total_words,
    )
    text_counts = Counter(row.text for row in apply_mix(plan).collect())
    assert text_counts == {text: 1 for text in texts[3:7]} | {"twin": 13}
    assert sorted(plan.columns) == sorted(
        [*docs.columns, "source_size", "target", "copies"]
    )


def test_duplicate_rows_dominating_a_source_are_partially_sampled(cluster_like):
    docs = make_documents(
        cluster_like, ["same two"] * 3000, ids=[7] * 2000 + [*range(1000)]
    )
    rows = plan_mix(with_conflicting_columns(docs), (1,), share=1.5).collect()
    assert Counter(row.copies for row in rows) == {1: 1500, 2: 1500}


def test_unselected_text_is_pruned_from_shuffle_and_words_are_counted_once(
    cluster_like, tiny
):
    docs = cluster_like.read.parquet(f"{tiny}/documents.parquet")
    result = plan_mix(docs, (1,)).select("doc_id", "taken")
    query_plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert (
        "given_text" not in query_plan and query_plan.count("regexp_extract_all") == 1
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_and_blank_texts_select_nothing(spark, texts):
    rows = plan_mix(make_documents(spark, texts), (5, 2, 1)).collect()
    assert [(row.target, row.taken) for row in rows] == [(0, 0)] * len(texts)
