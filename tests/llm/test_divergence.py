"""Test source divergences against brute-force sums over all terms and source pairs."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from afterclinic.llm import divergence
from afterclinic.llm.divergence import profile_sources
from afterclinic.llm.support.pattern_tree import PatternTree
from afterclinic.llm.support.term_counts import CHUNK_BYTES, count_terms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    generate_text,
    with_conflicting_columns,
)


def shares(
    texts: list[list[str]], vocabulary: list[str], weight: int
) -> dict[str, int]:
    counts = Counter(term for terms in texts for term in terms)
    total = sum(weight * counts[term] + 2 for term in vocabulary)
    return {
        term: 1 + 10**9 * (weight * counts[term] + 2) // total for term in vocabulary
    }


def divergence_term(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


def rank_items(group: tuple, values: dict[str, int]) -> list[tuple]:
    ranked = sorted(values, key=lambda item: (-values[item], item.encode()))
    return [
        (*group, item, values[item], rank) for rank, item in enumerate(ranked, start=1)
    ]


def brute_force(
    corpus: list[tuple], min_documents: int, weight: int = 1
) -> list[list[tuple]]:
    by_lang, pairs, distinctive_terms = {}, [], []
    for text, source, lang in corpus:
        terms = re.findall(r"[a-z\x80-\U0010FFFF]+", ascii_lower(text))
        by_lang.setdefault(lang or "", {}).setdefault(source or "", []).append(terms)
    for lang, sources in by_lang.items():
        lang_docs = [terms for texts in sources.values() for terms in texts]
        doc_freq = Counter(term for terms in lang_docs for term in set(terms))
        vocabulary = [
            term for term, count in doc_freq.items() if count >= min_documents
        ]
        q = shares(lang_docs, vocabulary, weight)
        by_source = {
            source: shares(texts, vocabulary, weight)
            for source, texts in sources.items()
        }
        for source, p in by_source.items():
            divergences = {
                s: sum(divergence_term(p[t], by_source[s][t]) for t in vocabulary)
                for s in by_source
                if s != source
            }
            source_terms = set().union(*sources[source])
            term_scores = {
                t: divergence_term(p[t], q[t])
                for t in vocabulary
                if t in source_terms and p[t] > q[t]
            }
            pairs += rank_items((lang, source), divergences)
            distinctive_terms += rank_items((lang, source), term_scores)[:10]
    return [sorted(pairs), sorted(distinctive_terms)]


def run_audit(
    spark, corpus: list[tuple], min_documents: int, band_sources: int
) -> list[list[tuple]]:
    texts, sources, langs = ([row[i] for row in corpus] for i in range(3))
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts), sources, langs)
    )
    profiles = profile_sources(docs, min_documents)
    results = profiles.pair_divergences(band_sources), profiles.telling_terms()
    return [sorted(map(tuple, result.collect())) for result in results]


@pytest.mark.parametrize("band_sources", [3, 128])
def test_edge_cases_match_brute_force_for_any_band_size(cluster_like, band_sources):
    rng = random.Random(0)
    sources = ["hot"] * 5 + ["a", "B", "é", "😀", "\uffff", "", None]
    texts = [
        generate_text(seed, 40, vocabulary=300) for seed in range(150)
    ] + EDGE_CASE_TEXTS * 9
    corpus = [
        (text, rng.choice(sources), rng.choice(["en", "", None])) for text in texts
    ]
    corpus += corpus[:20] + [(generate_text(0, 100_000, vocabulary=300), "long", "en")]
    # Cover sources with no terms, tied terms, an empty vocabulary and a single-source language.
    corpus += [
        (None, "mute😀", "en"),
        ("1 2", "mute\uffff", "en"),
        *[("z y x", "tie", "en")] * 3,
    ]
    corpus += [
        ("rare", "a", "few"),
        ("words", "b", "few"),
        *[("alone", "a", "one")] * 3,
    ]
    assert run_audit(cluster_like, corpus, 3, band_sources) == brute_force(corpus, 3)


def test_large_counts_do_not_lose_precision(spark, monkeypatch):
    original_count_terms = divergence.count_terms
    weight = 10**13 + 1

    def count_scaled_terms(texts, group):
        return original_count_terms(texts, group).withColumn(
            "count", col("count") * weight
        )

    monkeypatch.setattr(divergence, "count_terms", count_scaled_terms)
    corpus = [("a a a", "x", "en"), ("b", "y", "en"), ("a b b c c c c", "z", "en")]
    assert run_audit(spark, corpus, 1, 128) == brute_force(corpus, 1, weight)


@pytest.mark.parametrize("piece_bytes", [1, 500, CHUNK_BYTES])
def test_term_counts_match_regex_for_any_chunk_size(spark, piece_bytes):
    rng = random.Random(1)
    characters = [*map(chr, range(0x100)), *"İẞK\u2028😀", *"aAzZ" * 60]
    texts = ["".join(rng.choices(characters, k=rng.randrange(60))) for _ in range(300)]
    texts += ["", "1 2", "", "ab", "cd", "ab ab AB", "ab ab AB", "x" * 5_000]
    corpus = [(rng.choice(["", "a", "é"]), text) for text in texts]
    counts, doc_freq = Counter(), Counter()
    for source, text in corpus:
        occurrences = [
            (source, term)
            for term in re.findall(divergence.TERM_PATTERN, ascii_lower(text))
        ]
        counts.update(occurrences)
        doc_freq.update(set(occurrences))
    docs = spark.createDataFrame(corpus, "source string, text string").coalesce(2)
    actual = sorted(map(tuple, count_terms(docs, ["source"], piece_bytes).collect()))
    assert actual == sorted(
        (*key, count, doc_freq[key]) for key, count in counts.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert run_audit(spark, [], 10, 128) == [[], []]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=5), min_size=1),
    st.booleans(),
)
def test_pattern_tree_preserves_pair_weights_and_deduplicates_prefixes(
    paths, sort_paths
):
    paths = sorted(paths) if sort_paths else paths
    weights = np.arange(1, len(paths) + 1)
    lengths = np.array([len(path) for path in paths])
    tree = PatternTree.of(np.concatenate(paths)[:, None], lengths, weights)
    actual, expected = Counter(), Counter()
    for ancestors, nodes in tree.ancestor_pairs():
        for ancestor, node in zip(ancestors, nodes):
            actual[tree.items[ancestor, 0], tree.items[node, 0]] += tree.weights[node]
    for path, weight in zip(paths, weights):
        for pair in combinations(path, 2):
            expected[pair] += weight
    assert actual == expected
    prefixes = {tuple(path[: n + 1]) for path in paths for n in range(len(path))}
    assert len(tree.items) == len(prefixes) or not sort_paths
