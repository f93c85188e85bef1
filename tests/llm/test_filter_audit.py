"""Test the filter audit against a reference that applies the filters in every possible order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import size

from afterclinic.llm.filter_audit import TEXT_FILTERS, audit_filters, failure_masks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)


def make_labels(spark, rows: list[tuple]):
    columns = ["doc_id", "quality", "toxic"]
    schema = pa.schema([(name, pa.int64()) for name in columns])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, r)) for r in rows], schema)
    )


def failed_filters(doc_id: int, text: str | None, corpus: list[tuple]) -> set[str]:
    text, words = text or "", split_words(text)
    failures = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(
            other_id < doc_id and (other_text or "") == text
            for other_id, other_text, _ in corpus
        ),
    }
    return {filter_id for filter_id, failed in failures.items() if failed}


def brute_force(corpus: list[tuple], labels: list[tuple]) -> list[tuple]:
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} for column in (1, 2)
    )
    rows, shapley = [], Counter()
    for group in {lang or "" for _, _, lang in corpus}:
        docs = [
            (i, failed_filters(i, text, corpus))
            for i, text, lang in corpus
            if (lang or "") == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = docs, []
            for step, filter_id in enumerate(order, start=1):
                removed = [doc for doc in remaining if filter_id in doc[1]]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                redundant = sum(filter_id in failed for _, failed in already_removed)
                unique = sum(failed == {filter_id} for _, failed in docs)
                removed_by_label = [
                    sum(i in ids for i, _ in removed)
                    for ids in (quality_ids, toxic_ids)
                ]
                rows.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *removed_by_label,
                    )
                )
                shapley[group, filter_id] += len(removed)
                already_removed += removed
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows)


def test_all_failure_masks_and_edge_cases_match_brute_force(cluster_like):
    rng, texts = random.Random(0), list(EDGE_CASE_TEXTS)
    for length, vocab_size, prefix, suffix in product(
        [150, 250], [20, 250], "wW", ["", " |"]
    ):
        texts.append(
            " ".join(f"{prefix}{n % vocab_size}" for n in range(length)) + suffix
        )
    texts = rng.sample(texts * 4, 4 * len(texts))
    corpus = [
        (i, text, rng.choice(["en", "é", "", None])) for i, text in enumerate(texts)
    ]
    corpus += corpus[:9]
    labels = [
        (i, *rng.choices([0, 1, None], k=2)) for i in rng.choices(range(120), k=150)
    ]
    assert (
        len({frozenset(failed_filters(i, text, corpus)) for i, text, _ in corpus}) == 32
    )

    ids, texts, langs = zip(*corpus)
    docs = with_conflicting_columns(
        make_documents(cluster_like, texts, ids, langs=langs)
    )
    audit = audit_filters(
        docs,
        with_conflicting_columns(make_labels(cluster_like, [*labels, (None, 1, 1)])),
    )
    assert sorted(map(tuple, audit.collect())) == brute_force(corpus, labels)
    assert not uses_python_udf(audit)


def test_thresholds_are_exact_and_long_texts_are_not_truncated(spark):
    long_text = " ".join(f"w{n}" for n in range(200_000))
    cases = [
        (" ".join(f"w{n % 100}" for n in range(200)), 0),
        (" ".join(f"w{n % 100}" for n in range(201)), 0b10),
        ("ABC" + "😀" * 97, 0b1),
        ("ABC" + "😀" * 96, 0b101),
        (long_text, 0),
        (long_text + "*", 0b1000),
        (long_text, 0b10000),
    ]
    texts, expected = zip(*cases)
    masks = failure_masks(make_documents(spark, texts), list(TEXT_FILTERS.values()))
    assert tuple(row.mask for row in masks.orderBy("doc_id").collect()) == expected


def test_null_ids_sort_last_and_are_not_duplicates_of_each_other(spark):
    docs = make_documents(
        spark, ["a", "a", "b", "b"], [None, 9, None, None], langs="wxyz"
    )
    masks = failure_masks(docs, []).orderBy("part").collect()
    assert [row.mask for row in masks] == [1, 0, 0, 0]


def test_supports_custom_filters_and_grouping_column(spark):
    docs = make_documents(spark, ["a", "a", "a b", "a b"], sources=["web"] * 4)
    filters = {"S": lambda text, words: size(words) == 1}
    audit = audit_filters(
        docs, make_labels(spark, []), filters, copy_filter="X", part="source"
    )
    rows = audit.select("part", "filter_order", "step", "removed", "shapley").collect()
    assert sorted(map(tuple, rows)) == [
        ("web", order, step, 3 - step, 3) for order in ("SX", "XS") for step in (1, 2)
    ]
    with pytest.raises(ValueError, match="each a letter of its own"):
        audit_filters(docs, make_labels(spark, []), filters, copy_filter="S")


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_filters(
            make_documents(spark, []), make_labels(spark, [(1, 1, 1)])
        ).collect()
        == []
    )
