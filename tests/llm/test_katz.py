"""Test the Katz backoff language model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
from collections import Counter
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from afterclinic.llm.katz import KatzModel, fit_katz, good_turing_discounts, tokenize
from afterclinic.llm.support import parcels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_words,
    generate_text,
    with_conflicting_columns,
)

END, UNKNOWN = " end", " unknown"


def ngrams(text: str | None, n: int) -> list[tuple]:
    tokens = [END] * (n - 1) + lower_words(text) + [END]
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def build_reference_model(texts: list[str | None], order: int):
    """Return a function mapping an n-gram to P(last token | context) over the full vocabulary."""
    counts = [
        Counter(g for text in texts for g in ngrams(text, n + 1)) for n in range(order)
    ]
    counts_of_counts = [Counter(ngram_counts.values()) for ngram_counts in counts]
    discounts = [
        good_turing_discounts([histogram[r] for r in range(8)], 5)
        for histogram in counts_of_counts
    ]
    assert all(min(order_discounts) < 1 for order_discounts in discounts[1:])
    vocabulary = [word for (word,) in counts[0]] + [UNKNOWN]

    @cache
    def get_distribution(context: tuple) -> dict[str, float]:
        n = len(context)
        lower_order = get_distribution(context[1:]) if context else {UNKNOWN: 1.0}
        seen = {
            word: count
            for word in vocabulary
            if (count := counts[n].get((*context, word)))
        }
        discounted = {
            word: count * discounts[n][min(count, 6)] for word, count in seen.items()
        }
        total = sum(seen.values()) + (discounted == seen)
        unseen = {word: prob for word, prob in lower_order.items() if word not in seen}
        backoff_weight = (1 - sum(discounted.values()) / total) / sum(unseen.values())
        return {w: c / total for w, c in discounted.items()} | {
            w: backoff_weight * p for w, p in unseen.items()
        }

    known_words = set(vocabulary)
    return lambda ngram: get_distribution(ngram[:-1])[
        ngram[-1] if ngram[-1] in known_words else UNKNOWN
    ]


@pytest.mark.parametrize(("order", "fan_out"), [(1, 4096), (2, 3), (3, 4096)])
def test_scores_match_reference_model(cluster_like, monkeypatch, order, fan_out):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    texts = [
        generate_text(seed, 60, vocabulary=400) for seed in range(50)
    ] + EDGE_CASE_TEXTS
    held_out = col("doc_id") % 5 == 0
    tokenized = tokenize(
        make_documents(cluster_like, texts).coalesce(2), held_out, chunk_bytes=2000
    )
    scores = fit_katz(tokenized, order).score(tokenized).orderBy("doc_id").collect()

    probability = build_reference_model(
        [text for i, text in enumerate(texts) if i % 5], order
    )
    expected = [
        sum(math.log10(probability(g)) for g in ngrams(text, order)) for text in texts
    ]
    assert [row.score for row in scores] == pytest.approx(expected, rel=1e-10)
    assert [row.n_tokens for row in scores] == [len(ngrams(text, 1)) for text in texts]


def test_saved_model_probabilities_sum_to_one(spark, tmp_path):
    texts = [generate_text(seed, 200, vocabulary=300) for seed in range(20)]
    fit_katz(tokenize(make_documents(spark, texts)), path=f"{tmp_path}/model")
    vocabulary = sorted({word for text in texts for word in lower_words(text)})
    # An unknown context backs off to unigrams, so ratios between the probes isolate P(word | "lo").
    next_words = [*vocabulary, "unseen", ""]
    probes = [f"lo {word}" for word in next_words] + [
        f"unseen {word}" for word in next_words
    ]
    model = KatzModel.load(spark, f"{tmp_path}/model")
    rows = (
        model.score(tokenize(make_documents(spark, probes))).orderBy("doc_id").collect()
    )
    probability = build_reference_model(texts, 2)
    probe_probs = [10**row.score for row in rows]
    start_ratio = probability((END, "unseen")) / probability((END, "lo"))
    unigram_probs = [probability((word or END,)) for word in next_words]
    ratios = [
        probe_probs[i] / probe_probs[i + len(next_words)]
        for i in range(len(next_words))
    ]
    assert sum(
        start_ratio * ratio * prob for ratio, prob in zip(ratios, unigram_probs)
    ) == pytest.approx(1)


def test_discounted_mass_equals_singleton_count():
    counts_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    discounts = good_turing_discounts(counts_of_counts, 5)
    assert discounts[1] == pytest.approx((0.6 - 0.21) / 0.79) and discounts[6] == 1
    assert sum(
        r * counts_of_counts[r] * (1 - discounts[r]) for r in range(7)
    ) == pytest.approx(counts_of_counts[1])
    assert good_turing_discounts([0, 1, 9, 0, 0, 0, 0], 5) == [1.0] * 7


def test_scoring_depends_on_word_order_and_handles_edge_cases(spark):
    texts = ["a b c d " * 30_000] * 2 + ["A B C D", "d c b a", None]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids=[1, 1, 2, 3, None])
    )
    tokenized = tokenize(docs, col("doc_id") > 1)
    rows = fit_katz(tokenized).score(tokenized).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == [1, 120_001, 120_001, 5, 5]
    assert [row.held_out for row in rows] == [False, False, False, True, True]
    assert -math.inf < rows[4].score < rows[3].score < 0


@pytest.mark.parametrize("texts", [[], ["all held out"]])
def test_empty_training_set_gives_zero_log_probability(spark, texts):
    tokenized = tokenize(make_documents(spark, texts), lit(True))
    rows = fit_katz(tokenized).score(tokenized).collect()
    assert [(row.n_known, row.score) for row in rows] == [(0, 0.0)] * len(texts)
