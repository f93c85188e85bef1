"""Tests for the rule ensemble on held-out texts and for outlier rules against Python and NumPy."""

from __future__ import annotations

import math
import random
import string
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from afterclinic.llm.quality_classifier import RuleEnsemble, fit_rule_ensemble
from afterclinic.llm.quality_rules import evaluate_quality
from afterclinic.llm.support import robust_covariance
from afterclinic.llm.support.robust_covariance import (
    chi_square_cdf,
    chi_square_quantile,
    with_robust_distances,
)
from afterclinic.llm.support.trees import SplitCondition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"
# Ratio of a bivariate normal distribution's covariance to the covariance of its central 75%.
CONSISTENCY_FACTOR = 0.75 / (0.75 - 0.25 * math.log(4))

# Transformations that generate low-quality text.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(text.split()[:3] * 40),
]


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 10 or 100 * n_repeated > 20 * len(words),
    )


def reference_statistics(text: str | None) -> list[float]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    chars = "".join(words)
    ratios = [
        (len(chars), words),
        (len(set(words)), words),
        (len(words), lines),
        (len(lines) - len(set(lines)), lines),
        (sum(char in "#*$%&|<>" for char in chars), chars),
        (sum(unicodedata.category(char) == "Lu" for char in chars), chars),
        (sum(char in string.digits for char in chars), chars),
        (sum(char in string.punctuation for char in chars), chars),
    ]
    return [len(words), *[count / max(len(items), 1) for count, items in ratios]]


def reference_score(model: RuleEnsemble, text: str | None) -> float:
    features = reference_statistics(text)
    log_odds = model.intercept
    for rule, weight in model.weights.items():
        log_odds += weight * all(
            (features[c.feature] > c.threshold) == c.above for c in rule
        )
    return 1 / (1 + math.exp(-log_odds))


def test_rule_scores_match_python_reference_for_all_features(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "bc ",
        "Á",
        "7",
        "é#\n",
        "😀|\t",
        "\n",
        ".",
        " \r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(150)] + EDGE_CASE_TEXTS

    def sample_condition(feature: int) -> SplitCondition:
        # Draw thresholds from observed feature values to exercise ties.
        threshold = float(reference_statistics(rng.choice(texts))[feature])
        return SplitCondition(feature, threshold, rng.random() < 0.5)

    rules = [
        tuple(map(sample_condition, rng.sample(range(9), 1 + n % 3))) for n in range(60)
    ]
    model = RuleEnsemble(0.3, {rule: rng.gauss(0, 0.5) for rule in rules})
    rows = model.score(make_documents(spark, texts)).orderBy("doc_id").collect()
    expected = [reference_score(model, text) for text in texts]
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-12)
    assert [row.predicted for row in rows] == [score >= 0.5 for score in expected]


def test_sparse_rule_ensemble_classifies_held_out_texts(spark):
    quality = [int(i % 4 > 0) for i in range(800)]
    texts = [generate_text(i, 40 + i % 90) for i in range(800)]
    texts = [
        text if quality[i] else TEXT_CORRUPTIONS[i % 3](text)
        for i, text in enumerate(texts)
    ]
    labels = [*enumerate(quality[:500]), (600, None), (None, 1), (9999, 0)]
    docs = make_documents(spark, texts)
    model = fit_rule_ensemble(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=300
    )
    assert 0 < len(model.weights) < 25 and "capital_share" in str(model)

    scored = model.score(docs.filter("doc_id >= 500"))
    assert (
        np.mean([row.predicted == quality[row.doc_id] for row in scored.collect()])
        > 0.98
    )
    assert not uses_python_udf(scored)

    edge_cases = [*EDGE_CASE_TEXTS, generate_text(0, 50_000)] * 2
    rows = model.score(
        with_conflicting_columns(
            make_documents(spark, edge_cases, [None] * len(edge_cases))
        )
    ).collect()
    assert (
        len(rows) == len(edge_cases)
        and len({(row.text, row.score) for row in rows}) == len(edge_cases) // 2
    )
    assert all(0 < row.score < 1 and row.n_words == "own" for row in rows)
    assert [row.score for row in rows] == pytest.approx(
        [reference_score(model, r.text) for r in rows]
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(0, 0)], 0), ([(0, 1)], 1)]
)
def test_prediction_is_constant_with_empty_or_single_class_labels(
    spark, labels, predicted
):
    docs = make_documents(spark, ["a", "b c"])
    model = fit_rule_ensemble(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.predicted for row in model.score(docs).collect()] == [predicted] * 2
    assert model.score(make_documents(spark, [])).collect() == []


def test_counts_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "A ",
        "é#\n",
        "😀|\t",
        "\n",
        " \r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    # Repeated 5-grams cover exactly 20% of the first text and just over 20% of the second.
    texts += [f"p q r s t {' '.join(map(str, range(n)))} p q r s t" for n in (40, 39)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        generate_text(0, 40_000),
        "x " * 40_000,
    ]
    evaluated = evaluate_quality(with_conflicting_columns(make_documents(spark, texts)))
    rows = evaluated.orderBy("doc_id").collect()
    assert [row[1:7] for row in rows] == list(map(plain_counts, texts))
    assert [row.base_failed for row in rows[300:302]] == [False, True]
    assert all(row.kept is False for row in rows if row.base_failed)
    assert not uses_python_udf(evaluated)


def test_outliers_are_detected_per_source(spark):
    texts = [generate_text(i, 150) for i in range(100)]
    texts = (
        texts[:48]
        + [text.upper() for text in texts[48:]]
        + [TEXT_CORRUPTIONS[1](texts[0])] * 3
    )
    sources = [None] * 60 + ["headlines"] * 41 + ["twins"] * 2
    ids = [None, *range(1, 102), 101]
    rows = (
        evaluate_quality(make_documents(spark, texts, ids, sources))
        .orderBy("doc_id")
        .collect()
    )
    expected = [True] * 48 + [False] * 12 + [True] * 40 + [False] * 3
    assert [row.kept for row in rows] == expected


def test_corrupted_text_is_rejected_regardless_of_group_size(spark):
    sources = [str(size) for size in [*range(1, 13), 60] for _ in range(size)]
    corrupt_mask = [sources.index(source) == i for i, source in enumerate(sources)]
    texts = [
        (
            TEXT_CORRUPTIONS[1](generate_text(i, 150))
            if is_corrupt
            else generate_text(i, 150)
        )
        for i, is_corrupt in enumerate(corrupt_mask)
    ]
    rows = (
        evaluate_quality(make_documents(spark, texts, sources=sources))
        .orderBy("doc_id")
        .collect()
    )
    assert [not row.kept for row in rows] == corrupt_mask and not any(
        row.base_failed for row in rows
    )


def test_covariance_determinants_approximate_brute_force_minimum(spark):
    rng = np.random.default_rng(0)
    groups = rng.normal(size=(60, 12, 2)) @ rng.normal(size=(60, 2, 2))
    for group_index, points in enumerate(groups):
        points[: 1 + group_index % 3] += 15

    def compute_min_log_det(points: np.ndarray) -> float:
        covariances = np.array(
            [np.cov(subset, rowvar=False, ddof=0) for subset in combinations(points, 9)]
        )
        return np.log(
            np.linalg.det(CONSISTENCY_FACTOR * covariances + 0.5**2 * np.eye(2))
        ).min()

    group_keys = np.repeat(np.arange(60), 12).astype(str)
    table = pa.table(
        {"id": range(720), "group": group_keys, "x": list(groups.reshape(-1, 2))}
    )
    result = with_robust_distances(
        spark.createDataFrame(table), "id", [0.5] * 2, 0.75, pooled_rows=0
    )
    log_dets = np.array([row.log_det for row in result.orderBy("id").collect()[::12]])
    excess = log_dets - list(map(compute_min_log_det, groups))
    # Concentration steps (C-steps) from a single starting point can converge to a local minimum.
    assert excess.min() > -1e-9 and np.mean(excess < 1e-9) >= 0.7 and excess.max() < 0.5


def test_evaluate_quality_returns_no_rows_for_empty_input(spark):
    assert evaluate_quality(make_documents(spark, [])).collect() == []


def test_covariance_estimate_is_robust_to_clustered_outliers(cluster_like, monkeypatch):
    monkeypatch.setattr(robust_covariance, "_BROADCAST_GROUPS", 0)
    rng = np.random.default_rng(0)
    points = rng.multivariate_normal([5, -5], [[1, 0.95], [0.95, 1]], 3000)
    # Multivariate outliers: neither coordinate is extreme on its own.
    points[:300] = rng.normal([6.5, -6.5], 0.1, (300, 2))
    table = pa.table({"id": range(3000), "group": ["g"] * 3000, "x": list(points)})
    result = with_robust_distances(
        cluster_like.createDataFrame(table), "id", [1e-6] * 2, 0.75
    )
    distances = np.array([row.distance for row in result.orderBy("id").collect()])

    reference_distances = distances
    for _ in range(30):
        inliers = points[np.argsort(reference_distances)[:2250]]
        centred = points - inliers.mean(axis=0)
        covariance = np.cov(inliers.T, bias=True)
        reference_distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
    assert np.median(
        distances * CONSISTENCY_FACTOR / reference_distances
    ) == pytest.approx(1, abs=0.02)
    is_outlier = distances > chi_square_quantile(0.999, 2)
    assert is_outlier[:300].all() and is_outlier[300:].mean() < 0.005


def test_chi_square_functions_match_known_values():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)
    assert chi_square_cdf(2.0, 2) == pytest.approx(1 - math.exp(-1))
