"""Tests for length bucketing against brute force and for packed batches against input texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from afterclinic.llm.packing import batch_sequences, optimal_buckets, pack_batches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

SETTINGS = {"max_length": 32, "buckets": 3, "batch_tokens": 100}


def padded_token_count(histogram: dict[int, int], widths) -> int:
    return sum(
        n * min(w for w in widths if w >= length) for length, n in histogram.items()
    )


def min_padded_token_count(histogram: dict[int, int], buckets: int) -> int:
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(buckets - 1, len(shorter)))
    return min(
        padded_token_count(histogram, [*boundaries, longest])
        for boundaries in candidates
    )


@pytest.mark.parametrize("buckets", [1, 2, 4, 20])
def test_optimal_buckets_minimise_padding(buckets):
    rng = random.Random(buckets)
    for _ in range(50):
        histogram = {rng.randint(1, 60): rng.choice([1, 2, 50]) for _ in range(12)}
        widths = optimal_buckets(histogram, buckets)
        assert len(set(widths)) == len(widths) <= buckets
        assert padded_token_count(histogram, widths) == min_padded_token_count(
            histogram, buckets
        )


def test_batches_preserve_all_text_and_respect_token_budget(spark, cluster_like):
    texts = [
        generate_text(n, n) + " \n" * (n % 2) for n in [*range(100), 64, 20_000]
    ] + EDGE_CASE_TEXTS
    rows = (
        pack_batches(make_documents(spark, texts), **SETTINGS)
        .orderBy("doc_id", "piece")
        .collect()
    )
    chunks_by_doc = defaultdict(list)
    batches = defaultdict(list)
    for row in rows:
        chunks_by_doc[row.doc_id].append(row)
        batches[row.batch_id].append(row)
    for doc_id, text in enumerate(texts):
        assert "".join(row.text for row in chunks_by_doc[doc_id]) == (text or "")
        eos_counts = [
            row.n_tokens - len(split_words(row.text)) for row in chunks_by_doc[doc_id]
        ]
        assert eos_counts == [0] * (len(eos_counts) - 1) + [1]

    histogram = Counter(row.n_tokens for row in rows)
    assert sum(row.padded_length for row in rows) == min_padded_token_count(
        histogram, 3
    )
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_widths = []
    for batch in batches.values():
        (width,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert max(row.n_tokens for row in batch) <= width <= 100 // len(batch)
        partial_batch_widths += [width] * (len(batch) < 100 // width)
    assert len(partial_batch_widths) == len(set(partial_batch_widths))

    repacked = pack_batches(
        make_documents(cluster_like, texts).repartition(5), **SETTINGS
    )
    assert repacked.orderBy("doc_id", "piece").collect() == rows


def test_null_ids_and_duplicate_rows_get_distinct_slots(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["a"] * 4, ids=[None, None, 1, 1])
    )
    assert sorted(row.slot for row in pack_batches(docs).collect()) == [0, 1, 2, 3]
    assert pack_batches(make_documents(spark, [])).collect() == []


def test_duplicate_sequences_are_assigned_to_different_batches(spark):
    texts = [generate_text(n, 10 + n % 15) for n in range(101)]
    rows = pack_batches(
        make_documents(spark, texts * 3, [*range(101)] * 3), **SETTINGS
    ).collect()
    assert len({(row.doc_id, row.batch_id) for row in rows}) == len(rows) == 303


def test_slot_assignment_with_many_duplicates_is_independent_of_partitioning(
    spark, cluster_like
):
    def get_assignments(session) -> dict:
        docs = make_documents(
            session, ["a b c"] * 3000, ids=[None] * 2000 + [*range(1000)]
        )
        rows = pack_batches(docs.repartition(5), **SETTINGS).collect()
        return {(row.batch_id, row.slot): row.doc_id for row in rows}

    assignments = get_assignments(spark)
    assert sorted(assignments) == [divmod(n, 25) for n in range(3000)]
    assert assignments == get_assignments(cluster_like)


def test_slot_assignment_with_null_ids_is_independent_of_input_order(spark):
    texts = [generate_text(n, 20) for n in range(60)]

    def get_assignments(input_texts: list[str]) -> dict:
        rows = pack_batches(
            make_documents(spark, input_texts, [None] * 60), **SETTINGS
        ).collect()
        return {row.text: (row.batch_id, row.slot) for row in rows}

    assert get_assignments(texts) == get_assignments(texts[::-1])


def test_batch_sequences_preserves_columns_and_rejects_oversized_sequences(spark):
    sequences = spark.createDataFrame(
        [(1, 0, 9)], "doc_id long, piece int, n_tokens int"
    )
    (row,) = batch_sequences(
        with_conflicting_columns(sequences), batch_tokens=9
    ).collect()
    assert (row.bucket, row.padded_length, row.stripe) == (0, 9, "own")
    with pytest.raises(ValueError, match="between 1 and batch_tokens"):
        batch_sequences(sequences, batch_tokens=8)
