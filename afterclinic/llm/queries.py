"""Queries that run each operator on the full tables of a corpus with production settings.

The corpus directory contains `documents`, `labels`, `pages` and `embeddings` as `NAME.parquet`. The
SQL constants are DuckDB reference queries for the outputs that do not depend on a fitted model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, size

from afterclinic.llm import archive, katz, warc
from afterclinic.llm.divergence import profile_sources
from afterclinic.llm.filter_audit import audit_filters
from afterclinic.llm.jaccard import JaccardJoin
from afterclinic.llm.licenses import LicenseScanner
from afterclinic.llm.line_dedup import dedup_lines
from afterclinic.llm.mixing import plan_mix
from afterclinic.llm.neighbours import build_index
from afterclinic.llm.packing import pack_batches
from afterclinic.llm.pii.detector import fit_detector
from afterclinic.llm.pii.examples import template_examples
from afterclinic.llm.pii.spans import KINDS, format_spans
from afterclinic.llm.quality_classifier import RuleEnsemble, fit_rule_ensemble
from afterclinic.llm.quality_rules import evaluate_quality
from afterclinic.sources.workspace import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_MAX_REPEATS = 2
QUERY_ID_STEP = 50

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS html,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
), digests AS (
    SELECT *, unhex(sha1(html))::BIT::VARCHAR AS bits FROM payloads
)
SELECT page_id,
       strlen(html) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::INT + 1]
           FOR i IN range(32)], '') AS payload_digest,
       CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response, page_id) AS refers_to
FROM digests
"""

ADD_ONE_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT sum(n) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

DEDUPLICATED_LINES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id) AS doc, doc_id, text,
           string_split(coalesce(text, ''), chr(10)) AS split
    FROM documents
), lines AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY doc, number) AS place,
           regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc, unnest(split) AS line, unnest(range(len(split))) AS number FROM texts)
), variants AS MATERIALIZED (
    SELECT place, gap,
           md5(array_to_string(words[1:greatest(gap - 1, 0)] || words[gap + 1:], ' ')) AS variant
    FROM (SELECT *, unnest(range(len(words) + 1)) AS gap FROM lines)
    WHERE len(words) >= if(gap = 0, 1, 5)
), repeats AS (
    SELECT DISTINCT own.place, true AS removed
    FROM variants own
    JOIN (SELECT variant, gap, min(place) AS place FROM variants GROUP BY ALL) other USING (variant)
    WHERE other.place < own.place AND (own.gap = other.gap OR 0 IN (own.gap, other.gap))
), rewritten AS (
    SELECT doc,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS rest,
           coalesce(list(number::INT ORDER BY number) FILTER (removed), []) AS removed_lines
    FROM lines LEFT JOIN repeats USING (place)
    GROUP BY doc
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN rest END AS text, removed_lines,
       len(removed_lines) AS n_removed
FROM texts JOIN rewritten USING (doc)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS place FROM texts)
    QUALIFY place <= greatest(n - 5, 0)
), sizes AS MATERIALIZED (
    SELECT doc, doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT near, far
    FROM (SELECT a.doc AS near, b.doc AS far, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc = near JOIN sizes b ON b.doc = far
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reach(doc, reached) AS (
    SELECT doc, doc_id FROM sizes UNION SELECT far, reached FROM reach JOIN links ON doc = near
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc)
GROUP BY doc, doc_id, n_shingles
"""

FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), verdicts AS (
    SELECT doc_id, part, concat(
        CASE WHEN len(words) < 200 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS failed
    FROM texts
), alike AS (
    SELECT part, failed, quality, toxic, count(*) AS n
    FROM verdicts LEFT JOIN labels USING (doc_id)
    GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           regexp_matches(failed, '[_' || left(filter_order, step - 1) || ']') AS gone
    FROM alike, orders, range(1, 6) AS steps(step)
), counts AS (
    SELECT part, filter_order, step::INT AS step, letter,
           sum(if(NOT gone AND NOT fails, n, 0))::BIGINT AS kept,
           sum(if(NOT gone AND fails, n, 0))::BIGINT AS removed,
           sum(if(gone AND fails, n, 0))::BIGINT AS redundant,
           sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(NOT gone AND fails AND quality = 1, n, 0))::BIGINT AS good_lost,
           sum(if(NOT gone AND fails AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counts
"""

LICENSE_PHRASES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), stretches AS (
    SELECT doc, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS stretch
    FROM (SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), phrases(phrase, name) AS (
    VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'),
           ('cc by ', 'cc-by'), ('mit license ', 'mit')
), places AS (
    SELECT doc, place, name FROM stretches JOIN phrases ON starts_with(stretch, phrase)
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '') AS base_labels
FROM (SELECT doc, doc_id, len(words) AS n_words FROM texts) LEFT JOIN places USING (doc)
GROUP BY doc, doc_id, n_words
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
), uses AS MATERIALIZED (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), vocabulary AS (
    SELECT lang, term,
           1 + 1000000000 * (count(*) + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 10
), counts AS (
    SELECT lang, source, term, q, count(doc) AS n
    FROM (SELECT DISTINCT lang, source FROM texts)
    LEFT JOIN vocabulary USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
), gaps AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p))::BIGINT AS value
    FROM shares a JOIN shares b
    ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT
    FROM shares WHERE n > 0 AND p > q
)
SELECT *,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM gaps
QUALIFY part = 'pair' OR rank <= 10
"""


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Archive all pages, read them back, and return each record's payload metadata and type."""
    path = new_scratch_path(spark, "archive")
    archive.archive_pages(read_table(spark, corpus_dir, "pages"), path)
    header = col("header")
    content = col("content")
    return archive.read_archive(spark, path).select(
        "page_id",
        octet_length(content).cast("long").alias("payload_bytes"),
        warc.sha1_base32(content).alias("payload_digest"),
        warc.header_field(header, "WARC-Type").alias("record_type"),
        warc.header_field(header, "Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones, returning each text and its removed line numbers."""
    deduped_df = dedup_lines(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.withColumn("n_removed", size("removed_lines").cast("long"))


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""
    detections_df = fit_detector(template_examples(spark)).detect(
        read_table(spark, corpus_dir, "documents")
    )
    certain_spans = col("certain_spans")

    def count_spans(kind: str) -> Column:
        kind_spans = F.filter(
            certain_spans, lambda span: span["kind"] == KINDS.index(kind)
        )
        return size(kind_spans).cast("long").alias(f"n_{kind}")

    digest = sha2(format_spans(certain_spans), 256).alias("base_sha256")
    all_spans = format_spans(col("spans")).alias("spans")
    return detections_df.select("doc_id", *map(count_spans, KINDS), digest, all_spans)


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """For each vector whose ID is a multiple of 50, return the five nearest other vectors."""
    vectors_df = read_table(spark, corpus_dir, "embeddings")
    queries_df = vectors_df.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return build_index(vectors_df).search(queries_df).orderBy("query_id", "rank")


def packed_batches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents as sequences into batches with a fixed token budget."""
    return pack_batches(read_table(spark, corpus_dir, "documents"))


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on six of seven folds."""
    tokenized = katz.tokenize(
        read_table(spark, corpus_dir, "documents"), _in_fold(2, of=7)
    )
    model = katz.fit_katz(tokenized)
    return model.score(tokenized).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.summary.train_tokens).cast("long").alias("train_tokens"),
        col("add_one_score").alias("base_score"),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix."""
    plan_df = plan_production_mix(read_table(spark, corpus_dir, "documents"))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "copies")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, corpus_dir, "documents")
    scored_df = fit_quality_model(docs, read_table(spark, corpus_dir, "labels")).score(
        docs
    )
    return scored_df.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shingle count and connected component of exact and near duplicates."""
    return JaccardJoin().components(read_table(spark, corpus_dir, "documents"))


def quality_decisions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the per-group outlier filter."""
    return evaluate_quality(read_table(spark, corpus_dir, "documents"))


def filter_interactions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-language removal counts for the five standard filters in every ordering."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(docs, labels)


def license_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return LicenseScanner().scan(read_table(spark, corpus_dir, "documents"))


def source_divergences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return pairwise divergences and the ten most distinctive terms per language and source."""
    profiles = profile_sources(read_table(spark, corpus_dir, "documents"))

    def to_output_schema(df: DataFrame, part: str, item_col: str) -> DataFrame:
        label_cols = lit(part).alias("part"), col(item_col).alias("item")
        return df.select("lang", "source", *label_cols, "value", "rank")

    pairs_df = to_output_schema(profiles.pair_divergences(), "pair", "other")
    return pairs_df.union(to_output_schema(profiles.telling_terms(), "term", "term"))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fit the quality classifier, holding out a third of the labels for evaluation."""
    return fit_rule_ensemble(docs, labels.filter(~_in_fold(1, of=3)))


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix 1.5 times the corpus size that uses each document at most twice."""
    return plan_mix(docs, SOURCE_WEIGHTS, MIX_SHARE, MIX_MAX_REPEATS)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
