"""Build training batches from raw documents: filter, deduplicate lines and texts, mix and pack.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last return only `COLUMNS`. Null IDs, languages and sources are treated like any other
value, texts are processed in full, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    length,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from afterclinic.llm.jaccard import JaccardJoin
from afterclinic.llm.line_dedup import dedup_lines
from afterclinic.llm.mixing import apply_mix
from afterclinic.llm.packing import pack_batches
from afterclinic.llm.queries import plan_production_mix, fit_quality_model, read_table
from afterclinic.llm.support.columns import WORD_PATTERN
from afterclinic.llm.support.tables import store
from afterclinic.sources.stored import StoredTable

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus labels.

    Null texts are scored as empty strings, and duplicate rows get the same prediction. If there are
    no labels, all documents are kept.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        model.score(docs.select(COLUMNS)).filter(col("predicted") == 1).select(COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that duplicate earlier ones and update `n_chars` for modified documents.

    Documents that lose all their words, such as duplicate rows, are dropped. Null and empty texts
    are kept.
    """
    is_modified = size("removed_lines") > 0
    deduped_df = dedup_lines(docs.select(COLUMNS)).filter(
        ~is_modified | col("text").rlike(WORD_PATTERN)
    )
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate cluster, plus all null and empty texts.

    Line deduplication reduces a near-duplicate to its differing lines, which hides the similarity.
    Documents are therefore compared on both their current text and their original corpus text.
    """
    jaccard_join = JaccardJoin()
    components_df = jaccard_join.components(
        _restore_original_rows(docs, read_table(spark, sf_dir, "documents"))
    )
    duplicate_ids_df = store(
        components_df.filter(col("doc_id") > col("component_id")).select("doc_id")
    )
    return jaccard_join.deduplicate(docs.select(COLUMNS)).join(
        duplicate_ids_df, "doc_id", "left_anti"
    )


def _restore_original_rows(docs: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Return the corpus rows that match a document's ID and contain all of its lines."""
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    doc_lines_df = docs.select(
        col("doc_id").alias("own_id"), line_hashes.alias("own_lines")
    ).distinct()
    has_all_lines = size(array_except("own_lines", line_hashes)) == 0
    is_original = (col("doc_id") == col("own_id")) & has_all_lines
    return corpus_df.select("doc_id", "text").join(
        doc_lines_df, is_original, "left_semi"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to the source mix, keeping their IDs. Drop null and empty texts."""
    return apply_mix(plan_production_mix(docs.select(COLUMNS))).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequence batches. Null text yields one end token."""
    return pack_batches(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Like `run`, but write each result to `<output>/<stage>` and return them keyed by stage name.

    Completed stages are skipped, so an interrupted run can simply be rerun. An output is tied to
    one snapshot of one corpus: a different corpus directory is rejected, and changed input tables
    require a new output directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    corpus_dir = sf_dir.rstrip("/")
    for name, stage in STAGES:
        table = StoredTable(spark, f"{output}/{name}")
        if not table.exists:
            table.replace(stage(spark, docs, sf_dir), corpus=corpus_dir)
        elif table.progress.get("corpus") != corpus_dir:
            raise ValueError(f"{table.path} was not made from {corpus_dir}")
        docs = results[name] = table.read()
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Publish a corpus from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the stages' results; a rerun resumes there"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", False).getOrCreate()
    for name, df in publish(spark, args.corpus, args.output).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
