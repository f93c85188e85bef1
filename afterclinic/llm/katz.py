"""An n-gram language model with Good-Turing discounting and Katz backoff (Katz, 1987).

    P(w | h) = discounted count(h w) / total(h)     if h w was seen,
               backoff(h) * P(w | h without its first word)     otherwise.

The backoff weight redistributes exactly the discounted probability mass to unseen words. For
unigrams, that mass goes to the unknown word. If a context has no discounted mass, its total is
incremented by one so that no text has zero probability. N-grams are not pruned.

The vocabulary, and the n-grams and contexts of each order, are stored in tables hash-partitioned
on the full key, so n-grams that start with a frequent word are spread across all shards. N-grams
are stored as word ids in reverse order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import StructType

from afterclinic.llm.support import count_tables
from afterclinic.llm.support.chunks import CHUNK_BYTES, split_into_chunks
from afterclinic.llm.support.count_tables import (
    RecordLayout,
    distinct_keys,
    map_rows,
    sum_by_key,
)
from afterclinic.llm.support.hashing import expand_ranges, word_hashes
from afterclinic.llm.support.parcels import (
    MESSAGE_SCHEMA,
    ShuffleRoute,
    compress_records,
    make_route,
    decompress_records,
)
from afterclinic.llm.support.tables import (
    bucket_count,
    open_bucketed,
    read_json,
    shuffle_partitions,
    store_bucketed,
    write_json,
)
from afterclinic.sources.workspace import new_scratch_path

# Hash of the end-of-text token, which also pads the context before the first word.
_BOUNDARY_TOKEN = 0

_TOKENIZED_SCHEMA = (
    "chunk long, doc_ids array<long>, held_out array<boolean>, lengths array<long>,"
    " words binary, tokens binary"
)
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, add_one_score double, score double"


def tokenize(
    docs: DataFrame, held_out: Column | None = None, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Tokenize documents and store them as input for `fit_katz` and `KatzModel.score`.

    Each text yields its ASCII-lowercased words followed by an end-of-text token; a null or empty
    text yields only that token. Words are identified by their 64-bit hashes. All rows are included,
    even those with a null or duplicate `doc_id`, and other columns are ignored.

    Args:
        held_out: True for documents to exclude from training. Null is treated as false.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    sized_docs = docs.select(
        col("doc_id").cast("long"),
        "text",
        is_held_out.alias("held_out"),
        octet_length("text").alias("bytes"),
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, rows in split_into_chunks(batches, chunk_bytes):
            hashes, offsets = word_hashes(pc.ascii_lower(rows["text"]))
            hashes = np.insert(hashes, offsets[1:], _BOUNDARY_TOKEN).view(np.int64)[
                None
            ]
            unique_idx, inverse = distinct_keys(hashes)
            doc_columns = rows["doc_id"], rows["held_out"], np.diff(offsets) + 1
            lists = [
                pa.ListArray.from_arrays([0, len(rows)], values)
                for values in doc_columns
            ]
            yield pa.record_batch(
                [
                    [chunk_id],
                    *lists,
                    [compress_records(hashes[:, unique_idx])],
                    [compress_records(inverse[None])],
                ],
                ["chunk", "doc_ids", "held_out", "lengths", "words", "tokens"],
            )

    encoded = sized_docs.mapInArrow(encode, _TOKENIZED_SCHEMA)
    return store_bucketed(encoded, "chunk", bucket_count(docs.sparkSession))


def good_turing_discounts(
    count_of_counts: Sequence[int], reliable_above: int
) -> list[float]:
    """Return the discount ratio (fraction retained) for each count from 0 to `reliable_above + 1`.

    If the counts of counts are too irregular to give ratios in (0, 1], the cutoff is lowered until
    they do. If no cutoff works, nothing is discounted.
    """
    n = count_of_counts
    discounts = [1.0] * (reliable_above + 2)
    for k in range(reliable_above, 1, -1):
        if min(n[1 : k + 2]) == 0 or (correction := (k + 1) * n[k + 1] / n[1]) >= 1:
            continue
        ratios = [
            ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
            for r in range(1, k + 1)
        ]
        if all(0 < ratio <= 1 for ratio in ratios):
            discounts[1 : k + 1] = ratios
            break
    return discounts


@dataclass(frozen=True)
class ModelSummary:
    """Lightweight model metadata needed by every task."""

    shards: int
    buckets: int
    train_tokens: int
    vocabulary_size: int
    unknown_mass: float
    word_total: int
    discounts: list[list[float]]

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts for n-grams of the given order."""
        return counts * np.take(self.discounts[order - 1], counts, mode="clip")


@dataclass(frozen=True)
class _ModelTable:
    """A model table, keyed by the `length` tokens ending `back` tokens before a position.

    The vocabulary stores a count and an id. N-gram tables store a count, the suffix count and the
    suffix context's total. Context tables store a total and a backoff weight bit-cast to int64.
    """

    length: int
    back: int = 0

    @property
    def name(self) -> str:
        return f"{'contexts' if self.back else 'ngrams'}_{self.length}"

    def layout(self, route: ShuffleRoute) -> RecordLayout:
        return RecordLayout(
            self.length, 2 if self.back or self.length == 1 else 1, route
        )


_VOCABULARY = _ModelTable(1)


class _TokenizedChunk:
    """Executor-side view of one row of tokenized documents and its table lookup responses."""

    def __init__(self, row: pa.Table, responses: pa.Table, route: ShuffleRoute) -> None:
        self.row = row
        self.number = row["chunk"][0].as_py()
        self._answers, self._route = responses, route
        self.lengths = row["lengths"][0].values.to_numpy()
        self.document, self._position = expand_ranges(
            np.zeros_like(self.lengths), self.lengths
        )
        (words,), (self._tokens,) = (
            decompress_records(row[name][0].as_py()) for name in ("words", "tokens")
        )
        self._counts, ids = self._read(_VOCABULARY, words[None])
        unique_idx, rank = distinct_keys(ids[None])
        self._ids, self._ranks = ids[unique_idx], rank[self._tokens]
        self._boundary = rank[words.searchsorted(_BOUNDARY_TOKEN)]

    def distinct(self, table: _ModelTable) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct lookup keys for a table and each position's index into them."""
        ranks = [
            np.where(self._position < lag, self._boundary, np.roll(self._ranks, lag))
            for lag in range(table.back, table.back + table.length)
        ]
        if table.length == 1:
            return self._ids[None], ranks[0]
        unique_idx, inverse = distinct_keys(np.stack(ranks))
        return np.stack([self._ids[lagged[unique_idx]] for lagged in ranks]), inverse

    def values(self, table: _ModelTable) -> np.ndarray:
        """Return the table's values for each position, with the count first."""
        if table == _VOCABULARY:
            return self._counts[self._tokens][None]
        keys, inverse = self.distinct(table)
        return self._read(table, keys).take(inverse, axis=1)

    def probabilities(self, order: int, summary: ModelSummary) -> np.ndarray:
        """Return each token's probability given the preceding `order - 1` tokens."""
        counts = self.values(_ModelTable(order))[0]
        discounted = summary.discounted(order, counts)
        if order == 1:
            return (
                np.where(counts > 0, discounted, summary.unknown_mass)
                / summary.word_total
            )
        total, backoff = self.values(_ModelTable(order - 1, back=1))
        weight = np.where(total > 0, backoff.view(np.float64), 1.0)
        lower_order_probs = self.probabilities(order - 1, summary)
        return np.where(
            counts > 0, discounted / np.maximum(total, 1), weight * lower_order_probs
        )

    def _read(self, table: _ModelTable, keys: np.ndarray) -> np.ndarray:
        responses = self._answers.filter(pc.equal(self._answers["table"], table.name))
        return table.layout(self._route).read(keys, responses)


@dataclass(frozen=True)
class KatzModel:
    """A fitted model whose tables are stored under `path`."""

    spark: SparkSession
    path: str
    summary: ModelSummary

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load a model saved by `fit_katz`."""
        return cls(spark, path, ModelSummary(**read_json(spark, f"{path}/summary")))

    def score(self, tokenized: DataFrame) -> DataFrame:
        """Score every document, including held-out ones. Empty input produces no rows.

        Returns:
            One row per document with `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in
            training), and the text's log10 probability under the model (`score`) and under a
            unigram baseline with add-one smoothing (`add_one_score`).
        """
        summary = self.summary
        order = len(self.summary.discounts)
        add_one_total = summary.train_tokens + summary.vocabulary_size + 1

        def score_chunk(chunk: _TokenizedChunk) -> pa.Table:
            (counts,) = chunk.values(_VOCABULARY)
            per_token = {
                "n_tokens": np.ones_like(counts),
                "n_known": np.sign(counts),
                "add_one_score": np.log10((counts + 1) / add_one_total),
                "score": np.log10(chunk.probabilities(order, summary)),
            }
            ids, held_out = (
                chunk.row[name][0].values for name in ("doc_ids", "held_out")
            )
            sums = {
                name: sum_by_key(chunk.document, values)
                for name, values in per_token.items()
            }
            return pa.table({"doc_id": ids, "held_out": held_out} | sums)

        tables = [
            t
            for n in range(2, order + 1)
            for t in (_ModelTable(n), _ModelTable(n - 1, back=1))
        ]
        return _EncodedCorpus(self, tokenized).map(tables, score_chunk, _SCORE_SCHEMA)

    def table(self, table: _ModelTable) -> DataFrame:
        """Read the shards of a model table."""
        path = f"{self.path}/{table.name}"
        schema = StructType.fromDDL(count_tables.SHARD_SCHEMA)
        return open_bucketed(self.spark, path, schema, "shard", self.summary.buckets)


class _EncodedCorpus:
    """Tokenized documents whose words have been looked up in a model's vocabulary."""

    def __init__(self, model: KatzModel, tokenized: DataFrame) -> None:
        self._model, self._tokenized = model, tokenized
        self._route = make_route(model.summary.shards, tokenized.count())
        layout = _VOCABULARY.layout(self._route)

        def build_requests(row: pa.RecordBatch) -> pa.Table:
            return layout.send(
                row["chunk"][0].as_py(), decompress_records(row["words"][0].as_py())
            )

        requests = map_rows(tokenized.select("chunk", "words"), build_requests)
        num_buckets = bucket_count(model.spark)
        responses = self._answers(_VOCABULARY, requests).repartition(num_buckets, "to")
        self._words = store_bucketed(responses, "to", num_buckets)

    def map(
        self,
        tables: Sequence[_ModelTable],
        func: Callable[[_TokenizedChunk], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Look up each chunk's values in `tables`, then apply `func` to the chunk."""
        route = self._route
        responses = [self._answers(table, self._questions(table)) for table in tables]
        by_chunk = reduce(DataFrame.union, responses, self._words).groupBy("to")
        cogrouped = self._tokenized.groupBy("chunk").cogroup(by_chunk)
        return cogrouped.applyInArrow(
            lambda row, chunk_responses: func(
                _TokenizedChunk(row, chunk_responses, route)
            ),
            schema,
        )

    def _questions(self, table: _ModelTable) -> DataFrame:
        layout = table.layout(self._route)

        def build_requests(chunk: _TokenizedChunk) -> pa.Table:
            return layout.send(chunk.number, chunk.distinct(table)[0])

        return self.map([], build_requests, MESSAGE_SCHEMA)

    def _answers(self, table: _ModelTable, requests: DataFrame) -> DataFrame:
        responses = count_tables.lookup_values(
            self._model.table(table), table.layout(self._route), requests
        )
        return responses.withColumn("table", lit(table.name))


def fit_katz(
    tokenized: DataFrame,
    order: int = 2,
    reliable_above: int = 5,
    path: str | None = None,
) -> KatzModel:
    """Fit a model on all documents that are not held out.

    Without training documents, every token maps to the unknown word and has probability 1.

    Args:
        order: Maximum n-gram length.
        reliable_above: Counts above this threshold are not discounted.
        path: A new directory for the model's tables. Defaults to a shared scratch path.
    """
    if order < 1 or not 0 <= reliable_above < count_tables.COUNT_HISTOGRAM_SIZE - 1:
        raise ValueError("order must be positive and reliable_above between 0 and 14")
    spark = tokenized.sparkSession
    path = path or new_scratch_path(spark, "katz")
    route = make_route(max(tokenized.count(), shuffle_partitions(spark)))
    num_buckets = bucket_count(spark)

    def store_table(shards: DataFrame, table: _ModelTable) -> DataFrame:
        return store_bucketed(shards, "shard", num_buckets, f"{path}/{table.name}")

    vocabulary = store_table(_count_words(tokenized, route), _VOCABULARY)
    vocab_size, num_tokens, histogram = count_tables.table_statistics(vocabulary)
    discounts = good_turing_discounts(histogram, reliable_above)
    leftover_mass = sum(
        count * histogram[count] * (1 - ratio) for count, ratio in enumerate(discounts)
    )
    total = num_tokens + (not leftover_mass)
    summary = ModelSummary(
        route.groups,
        num_buckets,
        num_tokens,
        vocab_size,
        leftover_mass or 1.0,
        total,
        [discounts],
    )

    corpus = _EncodedCorpus(KatzModel(spark, path, summary), tokenized)
    for n in range(2, order + 1):
        ngrams = store_table(_count_ngrams(corpus, n, summary, route), _ModelTable(n))
        discounts = good_turing_discounts(
            count_tables.table_statistics(ngrams)[2], reliable_above
        )
        summary = replace(summary, discounts=[*summary.discounts, discounts])
        store_table(
            _compute_backoff_weights(ngrams, n, summary, route),
            _ModelTable(n - 1, back=1),
        )

    write_json(spark, f"{path}/summary", asdict(summary))
    return KatzModel(spark, path, summary)


def _training_mask(row: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask selecting a chunk's training tokens."""
    held_out = row["held_out"][0].values.to_numpy(zero_copy_only=False)
    return np.repeat(~held_out, row["lengths"][0].values.to_numpy())


def _count_words(tokenized: DataFrame, route: ShuffleRoute) -> DataFrame:
    layout = _VOCABULARY.layout(route)

    def count_chunk_words(row: pa.RecordBatch) -> pa.Table:
        (words,), (tokens,) = (
            decompress_records(row[name][0].as_py()) for name in ("words", "tokens")
        )
        counts = np.bincount(tokens[_training_mask(row)], minlength=len(words))
        return layout.send(
            row["chunk"][0].as_py(), [words[counts > 0], counts[counts > 0]]
        )

    def assign_ids(shard: int, records: np.ndarray) -> np.ndarray:
        # Frequent words get small ids, which compress well. Id 0 is reserved for the unknown word.
        ranks = np.argsort(np.argsort(-records[1], kind="stable"))
        return np.vstack([records, 1 + shard + ranks * route.groups])

    return count_tables.build_shards(
        map_rows(tokenized, count_chunk_words), layout, [1], assign_ids
    )


def _count_ngrams(
    corpus: _EncodedCorpus, n: int, summary: ModelSummary, route: ShuffleRoute
) -> DataFrame:
    table = _ModelTable(n)
    suffixes = _ModelTable(n - 1)
    suffix_contexts = _ModelTable(n - 2, back=1)
    layout = table.layout(route)

    def count_chunk_ngrams(chunk: _TokenizedChunk) -> pa.Table:
        keys, inverse = chunk.distinct(table)
        values = np.empty((3, keys.shape[1]), np.int64)
        values[0] = np.bincount(
            inverse[_training_mask(chunk.row)], minlength=keys.shape[1]
        )
        values[1][inverse] = chunk.values(suffixes)[0]
        values[2][inverse] = (
            chunk.values(suffix_contexts)[0] if n > 2 else summary.word_total
        )
        return layout.send(
            chunk.number, np.vstack([keys, values]).compress(values[0] > 0, axis=1)
        )

    messages = corpus.map(
        [suffixes, suffix_contexts] if n > 2 else [], count_chunk_ngrams, MESSAGE_SCHEMA
    )
    return count_tables.build_shards(messages, layout, [n])


def _compute_backoff_weights(
    ngrams: DataFrame, n: int, summary: ModelSummary, route: ShuffleRoute
) -> DataFrame:
    """Compute each context's total and backoff weight by aggregating over its n-grams.

    The aggregates are integers, so the weights do not depend on summation order. They consist of
    the number of n-grams at each count subject to discounting and the sum of all larger counts,
    plus the same statistics for the n-grams' suffixes.
    """
    layout = _ModelTable(n - 1, back=1).layout(route)
    num_bins = len(summary.discounts[0]) - 1
    low_counts = np.arange(1, num_bins)

    def bin_counts(context_idx: np.ndarray, counts: np.ndarray) -> np.ndarray:
        sums = np.zeros((num_bins, context_idx.max() + 1), np.int64)
        flat_idx = (np.minimum(counts, num_bins) - 1) * sums.shape[1] + context_idx
        np.add.at(sums.reshape(-1), flat_idx, np.where(counts < num_bins, 1, counts))
        return sums

    def aggregate_by_context(row: pa.RecordBatch) -> pa.Table:
        records = decompress_records(row["records"][0].as_py())
        unique_idx, inverse = distinct_keys(records[1:n])
        ngram_bins, suffix_bins = (
            bin_counts(inverse, counts) for counts in records[n : n + 2]
        )
        contexts = [
            *records[1:n].take(unique_idx, axis=1),
            records[-1, unique_idx],
            *ngram_bins,
            *suffix_bins,
        ]
        return layout.send(row["shard"][0].as_py(), contexts)

    def compute_shard_weights(_: int, records: np.ndarray) -> np.ndarray:
        ngram_bins, suffix_bins = np.split(records[n:], 2)
        leftover_mass = (low_counts - summary.discounted(n, low_counts)) @ ngram_bins[
            :-1
        ]
        total = low_counts @ ngram_bins[:-1] + ngram_bins[-1] + (leftover_mass == 0)
        suffix_total = records[n - 1]
        suffix_leftover = (
            suffix_total
            - suffix_bins[-1]
            - summary.discounted(n - 1, low_counts) @ suffix_bins[:-1]
        )
        backoff = (np.where(leftover_mass == 0, 1, leftover_mass) / total) / (
            suffix_leftover / suffix_total
        )
        return np.vstack([records[: n - 1], total, backoff.view(np.int64)])

    messages = map_rows(ngrams.select("shard", "records"), aggregate_by_context)
    return count_tables.build_shards(
        messages, layout, range(n, n + 2 * num_bins), compute_shard_weights
    )
