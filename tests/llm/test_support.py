"""Test the support utilities against plain Python reference results."""

from __future__ import annotations

import operator
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql.functions import col, lit, spark_partition_id, when

from afterclinic.llm.katz import fit_katz, tokenize
from afterclinic.llm.support import components, parcels
from afterclinic.llm.support.chunks import (
    join_annotations,
    chunk_count,
    store_in_chunks,
    select_texts,
)
from afterclinic.llm.support.columns import prefix_scan
from afterclinic.llm.support.components import EDGE_SCHEMA, connected_components
from afterclinic.llm.support.count_tables import distinct_keys
from afterclinic.llm.support.hashing import word_hashes
from afterclinic.llm.support.logistic import fit_lasso_logistic
from afterclinic.llm.support.parcels import compress_records, decompress_records
from afterclinic.llm.support.repeats import report_duplicate_keys, shard_route
from afterclinic.llm.support.skew import (
    join_salted,
    with_offsets,
    with_random_buckets,
    with_row_numbers,
)
from afterclinic.llm.support.trees import fit_boosted_trees, sigmoid
from tests.llm.corpus import make_documents, generate_text, split_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(
    st.lists(st.none() | st.text("ab\x00é😀 \t\n\x0b\x1c") | st.text("ab", min_size=40))
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = word_hashes(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@hypothesis_settings
@given(
    arrays(np.int64, st.tuples(st.integers(1, 4), st.integers(1, 30))), st.booleans()
)
def test_record_compression_round_trip(records, presort):
    records = np.sort(records) if presort else records
    np.testing.assert_array_equal(
        decompress_records(compress_records(records)), records
    )


@hypothesis_settings
@given(arrays(np.int64, (3, 12), elements=st.sampled_from([0, 1, 2**31, 2**62])))
def test_distinct_keys_deduplicates_and_sorts_keys_of_any_magnitude(keys):
    unique_indices, inverse_indices = distinct_keys(keys)
    np.testing.assert_array_equal(keys[:, unique_indices], np.unique(keys, axis=1))
    np.testing.assert_array_equal(keys[:, unique_indices][:, inverse_indices], keys)


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    df = spark.createDataFrame(
        [(list(range(1, n)),) for n in range(20)], "values array<int>"
    )
    for values, sums in df.select(
        "values", prefix_scan(col("values"), operator.add)
    ).collect():
        assert sums == list(accumulate(values))


def test_salted_join_spreads_hot_key_across_partitions(cluster_like):
    skewed_df = cluster_like.range(3000).withColumn(
        "key", (col("id") < 10).cast("long")
    )
    lookup_df = cluster_like.range(1).select(
        col("id").alias("key"), lit("hot").alias("name")
    )
    joined_df = join_salted(skewed_df, lookup_df, ["key"], "id", "left")
    partition_counts = joined_df.groupBy("name", spark_partition_id()).count().collect()
    assert sum(row["count"] for row in partition_counts if row.name is None) == 10
    hot_key_counts = [row["count"] for row in partition_counts if row.name]
    assert sum(hot_key_counts) == 2990 and max(hot_key_counts) < 2500


def test_row_numbering_spreads_duplicate_rows_across_partitions(cluster_like):
    name_col = when(col("id") % 3 > 0, col("id")).alias("name")
    df = cluster_like.range(9000).select(name_col, (col("id") < 300).alias("group"))
    df = with_random_buckets(df, 0, "name")
    offsets_df = with_offsets(df.groupBy("group", "stripe").count(), ["group"])
    numbered = with_row_numbers(df, offsets_df, ["group"]).withColumn(
        "task", spark_partition_id()
    )
    numbered = sorted(
        numbered.collect(), key=lambda row: (row.group, row.draw, row.turn)
    )
    assert [row.turn for row in numbered] == [*range(8700), *range(300)]
    assert (
        max(Counter(row.task for row in numbered if row.name is None).values()) < 2000
    )


def test_join_annotations_does_not_shuffle_texts(cluster_like):
    texts = [generate_text(seed, 50) for seed in range(60)]
    chunks_df = store_in_chunks(make_documents(cluster_like, texts), chunk_bytes=500)
    assert 20 <= chunk_count(chunks_df) == chunks_df.select("chunk").distinct().count()
    annotations_df = chunks_df.filter("given_doc_id < 5").select(
        "row", col("given_doc_id").alias("note")
    )
    annotated_df = join_annotations(chunks_df, annotations_df, "note")
    assert {row.given_doc_id: row.note for row in annotated_df.collect()} == {
        i: i if i < 5 else None for i in range(60)
    }
    final_plan = (
        annotated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (
        final_plan.count("Exchange hashpartitioning") == 1
        and "Bucketed: true" in final_plan
    )


@pytest.mark.parametrize(
    ("chunk_bytes", "chunks"), [(10**6, 15), (10**7, 2), (2**30, 1)]
)
def test_chunk_size_is_respected_across_batches(spark, chunk_bytes, chunks):
    docs_df = spark.range(30_000, numPartitions=1).select(lit("x" * 500).alias("text"))
    stored_df = store_in_chunks(docs_df, chunk_bytes)
    assert (chunk_count(stored_df), stored_df.select("row").distinct().count()) == (
        chunks,
        30_000,
    )


@pytest.mark.parametrize("chunks", [64, 512])
def test_hot_key_records_per_task_stay_bounded_as_chunk_count_grows(
    spark, monkeypatch, chunks
):
    records_per_key = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    original_unpack_all = parcels._unpack_all

    def unpack_all_spy(table: pa.Table, width: int = 0) -> np.ndarray:
        fields = original_unpack_all(table, width)
        records_per_key.add(np.unique(fields[0], return_counts=True)[1].tolist())
        return fields

    monkeypatch.setattr(parcels, "_unpack_all", unpack_all_spy)
    monkeypatch.setattr(parcels, "FAN_OUT", 8)
    docs_df = make_documents(spark, ["same"] * chunks)

    tokenized = tokenize(docs_df, chunk_bytes=1)
    scores = fit_katz(tokenized, order=1).score(tokenized).collect()
    expected_probability = (chunks / (2 * chunks + 1)) ** 2
    assert [10**row.score for row in scores] == pytest.approx(
        [expected_probability] * chunks
    )

    texts_df = select_texts(store_in_chunks(docs_df, chunk_bytes=1))
    reports_df = report_duplicate_keys(
        texts_df, lambda _: (np.ones(1, np.uint64), None), shard_route(texts_df)
    )
    assert [
        decompress_records(row.parcel)[1].tolist() for row in reports_df.collect()
    ] == [[chunks]] * chunks
    assert 8 <= max(records_per_key.value) <= 24


def test_connected_components_of_shuffled_path_and_star_graphs(cluster_like):
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 300)), (7, 7)]
    labels = connected_components(
        cluster_like.createDataFrame(edges, EDGE_SCHEMA)
    ).collect()
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 300), 500]
    ]
    assert sorted(map(tuple, labels)) == expected


def test_edges_per_task_stay_bounded_for_high_degree_node(spark, monkeypatch):
    edge_counts = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    original_contract = components._contract

    def contract_spy(endpoints: np.ndarray) -> np.ndarray:
        edge_counts.add([endpoints.shape[1]])
        return original_contract(endpoints)

    monkeypatch.setattr(components, "_contract", contract_spy)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    path = random.Random(2).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((2000, leaf) for leaf in range(100, 2000)), (7, 7)]
    labels_df = connected_components(
        session.createDataFrame(edges, EDGE_SCHEMA), edges_at_once=20
    )
    expected = [(n, 0) for n in range(1, 60)] + [(n, 100) for n in range(101, 2001)]
    assert (
        sorted(map(tuple, labels_df.collect())) == expected
        and max(edge_counts.value) <= 21
    )


def test_compiled_trees_match_fitted_trees_and_learn_interaction(spark):
    features = np.random.default_rng(0).random((400, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(float)
    ensemble = fit_boosted_trees(features, labels, trees=8, depth=3, rate=0.5)
    logits = sum(tree.predict(features) for tree in ensemble)
    assert np.mean((logits > 0) == labels) > 0.98
    df = spark.createDataFrame(pa.table(list(features.T), ["a", "b", "c"]))
    logit_col = sum(tree.column([df.a, df.b, df.c]) for tree in ensemble)
    np.testing.assert_allclose(
        [value for (value,) in df.select(logit_col).collect()], logits
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 12)) < 0.5
    labels = (
        rng.random(2000) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    ).astype(float)
    intercept, weights = fit_lasso_logistic(features, labels, penalty=0.02)
    gradient = (
        features.T @ (sigmoid(intercept + features @ weights) - labels) / len(labels)
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([-0.02, 0.02], abs=1e-3)
    assert np.abs(gradient[2:]).max() < 0.02
