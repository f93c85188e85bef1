"""Tests for saving and loading fitted models and applying them to batch and streaming data."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from afterclinic.llm.neighbours import PartitionIndex, build_index
from afterclinic.llm.pii.detector import Detector, fit_detector
from afterclinic.llm.pii.examples import template_examples
from afterclinic.llm.quality_classifier import RuleEnsemble, fit_rule_ensemble
from afterclinic.llm.queries import read_table


def run_as_stream(docs, transform, work_dir) -> list:
    """Stream `docs` through `transform`, one file per micro-batch, and return the output rows."""
    spark = docs.sparkSession
    docs.repartition(2).write.parquet(f"{work_dir}/in")
    reader = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", 1)
    writer = transform(reader.parquet(f"{work_dir}/in")).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{work_dir}/out", checkpointLocation=f"{work_dir}/progress"
    ).awaitTermination()
    return spark.read.parquet(f"{work_dir}/out").orderBy("doc_id").collect()


def test_loaded_rule_ensemble_streaming_scores_match_batch_scores(
    spark, tiny, tmp_path
):
    docs = read_table(spark, tiny, "documents")
    fitted = fit_rule_ensemble(docs, read_table(spark, tiny, "labels"))
    fitted.save(spark, f"{tmp_path}/rules")
    loaded = RuleEnsemble.load(spark, f"{tmp_path}/rules")
    assert loaded == fitted and loaded.weights
    assert (
        run_as_stream(docs, loaded.score, tmp_path)
        == fitted.score(docs).orderBy("doc_id").collect()
    )


def test_loaded_detector_redacts_streaming_input(spark, tiny, tmp_path):
    docs = read_table(spark, tiny, "documents")
    fitted = fit_detector(template_examples(spark), max_candidates=1000, trees=4)
    fitted = replace(fitted, thresholds=[math.inf, *fitted.thresholds[1:]])
    fitted.save(spark, f"{tmp_path}/detector")
    loaded = Detector.load(spark, f"{tmp_path}/detector")
    assert loaded == fitted
    rows = run_as_stream(docs, loaded.detect, tmp_path)
    assert rows == fitted.detect(docs).orderBy("doc_id").collect()
    assert any(row.redacted != row.text for row in rows)


def test_loaded_index_returns_same_neighbours(spark, cluster_like, tiny, tmp_path):
    def search_neighbours(index: PartitionIndex) -> list:
        vectors = read_table(index.vectors.sparkSession, tiny, "embeddings")
        return sorted(index.search(vectors.filter("vec_id % 10 = 0")).collect())

    built = build_index(read_table(spark, tiny, "embeddings"))
    built.save(f"{tmp_path}/index")
    loaded = PartitionIndex.load(cluster_like, f"{tmp_path}/index")
    assert (
        sorted(loaded.tree.routers.collect())
        == sorted(built.tree.routers.collect())
        != []
    )
    assert (loaded.beam, loaded.probes, loaded.recall) == (
        built.beam,
        built.probes,
        built.recall,
    )
    assert search_neighbours(loaded) == search_neighbours(built) != []


def test_save_does_not_overwrite_existing_model(spark, tmp_path):
    RuleEnsemble(1.0, {}).save(spark, f"{tmp_path}/rules")
    with pytest.raises(AnalysisException, match="already exists"):
        RuleEnsemble(2.0, {}).save(spark, f"{tmp_path}/rules")
    assert RuleEnsemble.load(spark, f"{tmp_path}/rules") == RuleEnsemble(1.0, {})
