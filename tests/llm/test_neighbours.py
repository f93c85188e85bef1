"""Tests for the learned partition index against brute-force cosine similarity search."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from afterclinic.llm import neighbours
from afterclinic.llm.neighbours import _rerank, build_index
from afterclinic.llm.routing import balanced_partitions, neighbour_graph
from tests.llm.corpus import with_conflicting_columns


def create_vectors_df(spark, embeddings, ids=None):
    ids = pa.array(range(len(embeddings)) if ids is None else ids, pa.int64())
    embedding_array = pa.array(list(embeddings), pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": embedding_array})
    )


def generate_clustered_vectors(
    count: int, spread: float, clusters: int = 40
) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(clusters, 16))[rng.integers(clusters, size=count)]
    points = centres + spread * rng.normal(size=(count, 16))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def exact_neighbours(unit_vectors: np.ndarray, step: int) -> list[tuple[int, int]]:
    pairs = []
    for query_id in range(0, len(unit_vectors), step):
        order = np.argsort(
            -(unit_vectors * unit_vectors[query_id]).sum(axis=1), kind="stable"
        )
        pairs += [(query_id, int(vec_id)) for vec_id in order[order != query_id][:5]]
    return pairs


def partition_sizes(index) -> dict[str, int]:
    return dict(index.vectors.groupBy("partition").count().collect())


def test_partition_count_scales_with_table_size_while_candidates_stay_bounded(spark):
    def measure_index(count: int) -> tuple[int, float]:
        unit_vectors = generate_clustered_vectors(count, 0.2, clusters=count // 50)
        vectors = create_vectors_df(spark, unit_vectors)
        index = build_index(vectors, partition_size=50, sample_size=1000)
        queries = vectors.filter("vec_id % 50 = 0")
        sizes = partition_sizes(index)
        actual = {(row.query_id, row.vec_id) for row in index.search(queries).collect()}
        expected = set(exact_neighbours(unit_vectors, 50))
        assert index.tree.levels > 1 and len(actual & expected) >= 0.9 * len(expected)
        visits = index.tree.visits(
            queries, index.beam, index.probes, at_least=6
        ).collect()
        return len(sizes), sum(sizes[row.partition] for row in visits) / (count // 50)

    (partitions, candidates), (scaled_partitions, scaled_candidates) = measure_index(
        4000
    ), measure_index(16_000)
    assert scaled_partitions > 3 * partitions and scaled_candidates < 1.5 * candidates


def test_search_only_matches_vectors_of_same_dimension(cluster_like):
    unit_vectors = generate_clustered_vectors(300, 0.3)
    embeddings = [
        *unit_vectors,
        *unit_vectors[:200, :8],
        [1.0, 0.0],
        [1.0, 1.0],
        [0.0, 1.0],
        [1.0],
    ]
    vectors = create_vectors_df(cluster_like, embeddings)
    rows = build_index(vectors).search(vectors.filter("vec_id % 50 = 0")).collect()
    assert all(
        len(embeddings[row.query_id]) == len(embeddings[row.vec_id]) for row in rows
    )
    assert sorted(row[:3] for row in rows)[50:] == [(500, 1, 501), (500, 2, 502)]


@pytest.mark.parametrize(("spread", "most_probed"), [(0.3, 0.2), (100.0, 0.6)])
def test_recall_is_high_when_probing_subset_of_partitions(spark, spread, most_probed):
    unit_vectors = generate_clustered_vectors(4000, spread)
    vectors = create_vectors_df(spark, unit_vectors * np.arange(1, 4001)[:, None])
    index = build_index(vectors, sample_size=2000)
    sizes = partition_sizes(index)
    assert sum(sizes.values()) == 4000 and index.probes <= most_probed * len(sizes)
    rows = index.search(vectors.filter("vec_id % 50 = 0")).collect()
    expected = set(exact_neighbours(unit_vectors, 50))
    assert len({(row.query_id, row.vec_id) for row in rows} & expected) >= 0.9 * len(
        expected
    )
    exact_scores = [
        unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in rows
    ]
    assert [row.score for row in rows] == pytest.approx(exact_scores, abs=1e-14)


def test_blocked_exact_search_matches_brute_force_on_skewed_data(cluster_like):
    unit_vectors = generate_clustered_vectors(900, 0.5)
    unit_vectors[::3] = unit_vectors[0]
    vectors = create_vectors_df(cluster_like, unit_vectors)
    index = build_index(vectors, block_values=16 * 64, trial_queries=30)
    matches = index.exact_search(vectors.filter("vec_id % 10 = 0"))
    rows = matches.orderBy("query_id", "rank").collect()
    assert [(row.query_id, row.vec_id) for row in rows] == exact_neighbours(
        unit_vectors, 10
    )


def test_heavily_duplicated_vector_is_indexed_but_needs_few_comparisons(
    spark, monkeypatch
):
    comparisons = spark.sparkContext.accumulator(0)

    def rerank_spy(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        comparisons.add(len(queries) * len(candidates))
        return _rerank(k, queries, candidates)

    unit_vectors = generate_clustered_vectors(20_000, 0.3)
    unit_vectors[1000:] = unit_vectors[1000]
    vectors = create_vectors_df(spark, unit_vectors)
    index = build_index(vectors)
    monkeypatch.setattr(neighbours, "_rerank", rerank_spy)
    rows = index.search(vectors.filter("vec_id % 50 = 0 AND vec_id > 1000")).collect()
    assert {(row.rank, row.vec_id) for row in rows} == set(
        enumerate(range(1000, 1005), start=1)
    )
    assert index.vectors.count() == 20_000 and comparisons.value < 1000 * len(rows) / 5


def test_rerank_uses_bounded_memory_with_many_near_ties():
    rng = np.random.default_rng(0)
    near_duplicates = rng.normal(size=256) + 1e-9 * rng.normal(size=(2000, 256))
    candidates = pa.table({"vec_id": range(2000), "embedding": list(near_duplicates)})
    tracemalloc.start()
    try:
        matches = _rerank(5, candidates[:128], candidates)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(matches) == 5 * 128 and peak_bytes < 20 * near_duplicates.nbytes


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    embeddings = [
        [1.0, 0.0],
        [1e300, 1e300],
        [-1e-300, 0.0],
        [-1e-300, 0.0],
        [3.0, 0.0],
    ]
    embeddings += [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    vectors = with_conflicting_columns(
        create_vectors_df(spark, embeddings, [0, 1, 2, 2, None, *range(5, 12)])
    )
    rows = build_index(vectors).search(vectors).orderBy("query_id", "rank").collect()
    expected = [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 1), (2, 2, 0)]
    assert [row[:3] for row in rows] == expected
    assert [row.score for row in rows[:2]] == pytest.approx([0.5**0.5, -1])


def test_empty_index_returns_no_neighbours(spark):
    assert (
        build_index(create_vectors_df(spark, []))
        .search(create_vectors_df(spark, [[1.0]]))
        .collect()
        == []
    )


def test_partitions_are_balanced_with_small_edge_cut():
    unit_vectors = generate_clustered_vectors(2048, 0.3)
    knn_graph = neighbour_graph(unit_vectors)
    partition_ids = balanced_partitions(unit_vectors, knn_graph, levels=3)
    assert np.bincount(partition_ids).tolist() == [256] * 8
    assert np.mean(partition_ids[knn_graph] != partition_ids[:, None]) < 0.15
