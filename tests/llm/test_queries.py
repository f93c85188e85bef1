"""Tests for the queries and the pipeline on the sample corpus."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from afterclinic.llm import queries
from afterclinic.llm.pii.spans import KINDS
from afterclinic.llm.support.tables import store
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_jaccard import brute_force
from tests.llm.test_neighbours import exact_neighbours
from tests.llm.test_pii import plain_spans


def table(data_dir: str, table_name: str) -> pa.Table:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0])


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    arrow_table = table(data_dir, table_name)
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))


def run_duckdb_query(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, arrow_table in tables.items():
            connection.from_arrow(arrow_table).create(name)
        return connection.sql(sql).to_arrow_table()


def test_archived_pages_match_reference_sql(spark, sample):
    expected = run_duckdb_query(
        queries.ARCHIVED_PAGES_SQL, pages=table(sample, "pages")
    )
    assert_same_rows(queries.archived_pages(spark, sample), expected)


def test_add_one_scores_match_reference_sql(spark, sample):
    docs = table(sample, "documents")
    is_held_out = [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in docs["doc_id"].to_pylist()
    ]
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": is_held_out})
    expected = run_duckdb_query(queries.ADD_ONE_SCORES_SQL, documents=docs, folds=folds)
    actual = queries.language_model_scores(spark, sample).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    holdout = actual.filter(actual["held_out"])
    assert np.sum(holdout["base_score"]) < np.sum(holdout["score"]) < 0


def test_deduplicated_lines_match_reference_sql(spark, sample):
    expected = run_duckdb_query(
        queries.DEDUPLICATED_LINES_SQL, documents=table(sample, "documents")
    )
    actual = queries.deduplicated_lines(spark, sample).toArrow()
    assert np.sum(expected["n_removed"]) > 0
    assert (
        actual.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()
    )


def test_near_duplicates_match_reference_sql(spark, sample):
    expected = run_duckdb_query(
        queries.NEAR_DUPLICATES_SQL, documents=table(sample, "documents")
    )
    assert len(expected["component_id"].unique()) < len(expected)
    assert_same_rows(queries.near_duplicates(spark, sample), expected)


def test_filter_interactions_match_reference_sql(spark, sample):
    tables = {name: table(sample, name) for name in ("documents", "labels")}
    expected = run_duckdb_query(queries.FILTER_INTERACTIONS_SQL, **tables)
    assert_same_rows(queries.filter_interactions(spark, sample), expected)


def test_license_phrases_match_reference_sql(spark, sample):
    expected = run_duckdb_query(
        queries.LICENSE_PHRASES_SQL, documents=table(sample, "documents")
    )
    actual = queries.license_labels(spark, sample).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    assert (
        np.sum(actual["n_base"]) > 0
        and "all-rights-reserved" in actual["labels"].to_pylist()
    )


def test_source_divergences_match_reference_sql(spark, sample):
    expected = run_duckdb_query(
        queries.SOURCE_DIVERGENCES_SQL, documents=table(sample, "documents")
    )
    assert_same_rows(queries.source_divergences(spark, sample), expected)


def test_pii_digests_match_python_reference(spark, sample):
    texts = column(sample, "documents", "text")
    rows = queries.personal_data(spark, sample).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        formatted_spans = [f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in range(4)
        ]
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_nearest_neighbours_meet_recall_target(spark, sample):
    embeddings = np.array(list(column(sample, "embeddings", "embedding").values()))
    expected = exact_neighbours(
        embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True), 50
    )
    rows = queries.nearest_neighbours(spark, sample).collect()
    actual = [(row.query_id, row.vec_id) for row in rows]
    assert len(actual) == len(expected) and len({*actual} & {*expected}) >= 0.9 * len(
        expected
    )


def test_near_duplicates_match_brute_force(spark, tiny):
    expected = brute_force(list(column(tiny, "documents", "text").values()))
    assert (
        sorted(map(tuple, queries.near_duplicates(spark, tiny).collect())) == expected
    )


def test_both_quality_filters_are_accurate_on_held_out_labels(spark, sample):
    labels = column(sample, "labels", "quality")
    classifier_predictions = (
        queries.quality_scores(spark, sample)
        .filter("held_out")
        .select("doc_id", "predicted")
    )
    rule_predictions = queries.quality_decisions(spark, sample).filter("n_words >= 10")
    for predictions in (
        classifier_predictions,
        rule_predictions.select("doc_id", "kept"),
    ):
        is_correct = [
            labels[doc_id] == predicted
            for doc_id, predicted in predictions.collect()
            if doc_id in labels
        ]
        assert np.mean(is_correct) >= 0.97


def test_source_mix_meets_targets(spark, sample):
    sources = column(sample, "documents", "source")
    rows = queries.source_mix(spark, sample).collect()
    targets = {sources[row.doc_id]: row.target for row in rows}
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[sources[row.doc_id]] += row.taken
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert sampled_sizes == pytest.approx(targets, abs=0.5)
    assert {row.copies for row in rows} == {0, 1, 2}


def test_deduplicated_line_counts_and_packed_token_counts_reconcile_with_input(
    spark, tiny
):
    texts = column(tiny, "documents", "text").values()
    rows = queries.deduplicated_lines(spark, tiny).collect()
    output_lines = [
        line for row in rows for line in row.text.split("\n") if split_words(line)
    ]
    n_input_lines = sum(
        bool(split_words(line)) for text in texts for line in text.split("\n")
    )
    assert (
        len(set(output_lines))
        == len(output_lines)
        == n_input_lines - sum(row.n_removed for row in rows)
    )
    n_packed_tokens = sum(
        row.n_tokens for row in queries.packed_batches(spark, tiny).collect()
    )
    assert n_packed_tokens == sum(len(split_words(text)) + 1 for text in texts)


def test_pipeline_applies_every_stage_with_edge_case_rows(spark, tmp_path):
    clean_texts = [generate_text(seed, 150) for seed in range(40)]
    # Add corrupted texts, a duplicate line, a re-wrapped near duplicate and an exact duplicate.
    texts = clean_texts + [text.replace(" ", "### ") for text in clean_texts[:20]]
    texts += [
        f"{clean_texts[0]}\n{generate_text(99, 150)}",
        clean_texts[1].replace(". ", ".\n", 3),
        clean_texts[2],
    ]
    ids = [*range(len(texts)), 3, *[None] * len(EDGE_CASE_TEXTS)]
    labels = pa.table({"doc_id": range(60), "quality": [1] * 40 + [0] * 20})
    pq.write_table(labels, tmp_path / "labels.parquet")
    docs = make_documents(spark, [*texts, clean_texts[3], *EDGE_CASE_TEXTS], ids)
    stage_outputs = []
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_documents(spark, []).dtypes
        docs = store(stage(spark, with_conflicting_columns(docs), str(tmp_path)))
        stage_outputs.append(
            docs.filter("doc_id IS NOT NULL").orderBy("doc_id").collect()
        )

    classified_ids, line_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = (
        [r.doc_id for r in rows] for rows in stage_outputs
    )
    assert classified_ids == sorted([*range(40), 3, 60, 61, 62])
    assert line_dedup_ids == [*range(40), 60, 61] and near_dedup_ids == [*range(40), 60]
    assert (stage_outputs[1][40].text, stage_outputs[1][40].n_chars) == (
        generate_text(99, 150),
        len(generate_text(99, 150)),
    )
    assert (
        set(Counter(mixed_ids).values()) == {1, 2}
        and sorted(set(mixed_ids)) == near_dedup_ids
    )
    assert packed_ids == mixed_ids


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_null_empty_and_very_long_texts(spark, tmp_path, name):
    long_text = generate_text(0, 60_000, vocabulary=10**9)
    clean_texts = [generate_text(seed, 150) for seed in range(1, 31)]
    # The last 30 texts are deliberately corrupted.
    texts = [
        None,
        "",
        None,
        "",
        long_text,
        long_text,
        *clean_texts,
        *[text.replace(" ", "### ") for text in clean_texts],
    ]
    docs = make_documents(spark, texts)
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    labels = pa.table({"doc_id": range(66), "quality": [1] * 36 + [0] * 30})
    pq.write_table(labels, tmp_path / "labels.parquet")
    rows = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(docs), str(tmp_path)
    ).collect()

    if name == "packing":
        token_counts = [
            sum(row.n_tokens for row in rows if row.doc_id == i) for i in range(6)
        ]
        assert token_counts == [1, 1, 1, 1, 60_001, 60_001]
        return
    row_counts = Counter(row.doc_id for row in rows)
    expected = {
        "quality_classifier": [[1, 1, 1, 1, 1, 1]],
        "line_dedup": [[1, 1, 1, 1, 1, 0]],
        "jaccard_join": [[1, 1, 1, 1, 1, 0]],
        "source_mixing": [[0, 0, 0, 0, 1, 2], [0, 0, 0, 0, 2, 1]],
    }
    assert [row_counts[i] for i in range(6)] in expected[name]
    assert all(row.text == texts[row.doc_id] for row in rows)


def test_near_dedup_keeps_one_document_per_component_and_drops_fragments(spark, sample):
    docs = queries.read_table(spark, sample, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = store(stage(spark, docs, sample))
        stage_outputs.append(docs.toArrow())
    components_before, components_after = (
        set(
            run_duckdb_query(queries.NEAR_DUPLICATES_SQL, documents=output)[
                "component_id"
            ].to_pylist()
        )
        for output in stage_outputs[:2]
    )
    line_dedup_ids, near_dedup_ids = (
        set(output["doc_id"].to_pylist()) for output in stage_outputs[1:]
    )
    assert (
        near_dedup_ids == components_before & components_after
        and len(line_dedup_ids - near_dedup_ids) > 5
    )


def test_near_dedup_ignores_stored_texts_unrelated_to_input(spark, tmp_path):
    pq.write_table(
        make_documents(spark, ["same"] * 2).toArrow(), tmp_path / "documents.parquet"
    )
    docs = make_documents(spark, ["one text", "another text"])
    assert (
        corpus_pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path)).count() == 2
    )


def test_pipeline_handles_empty_corpus(spark, tiny, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(table(tiny, name)[:0], tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
