"""Tokenize texts with a pretrained tokenizer and pack the token ids into padded training batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from afterclinic.llm.packing import batch_sequences
from afterclinic.llm.support.chunks import CHUNK_BYTES, split_into_chunks
from afterclinic.llm.support.columns import empty_if_null
from afterclinic.llm.support.hashing import expand_ranges
from afterclinic.llm.support.tables import store

MAX_VOCABULARY_BYTES = 2**26
_SEQUENCES_SCHEMA = "doc_id long, piece int, token_ids array<int>"


@dataclass(frozen=True)
class Vocabulary:
    """A pretrained tokenizer's JSON `definition` and its end-of-text token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_token: str = "<|endoftext|>") -> Vocabulary:
        """Load a `tokenizers` JSON file. Executors do not need access to the file."""
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        definition = Path(path).read_text("utf-8")
        end_id = Tokenizer.from_str(definition).token_to_id(end_token)
        if end_id is None:
            raise ValueError(f"{path} has no token {end_token}")
        return cls(definition, end_id)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with no truncation or padding that treats special tokens as text."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


def pack_token_batches(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Like `pack_batches`, but return each sequence's `token_ids` instead of its text.

    Each text is encoded once, in full, and the end token is appended. A null or empty text yields
    only the end token. All input rows are packed, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < max_length <= batch_tokens:
        raise ValueError("max_length must be between 1 and batch_tokens")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = vocabulary.tokenizer()
        for _, chunk in split_into_chunks(batches, CHUNK_BYTES):
            texts = chunk["text"].to_pylist()
            encodings = (
                tokenizer.encode(text, add_special_tokens=False) for text in texts
            )
            ids = [
                np.array([*encoding.ids, vocabulary.end_id], np.int32)
                for encoding in encodings
            ]
            yield _split_sequences(chunk["doc_id"], ids, max_length)

    texts = docs.select(col("doc_id").cast("long"), empty_if_null("text").alias("text"))
    sequences = texts.withColumn("bytes", octet_length("text")).mapInArrow(
        encode, _SEQUENCES_SCHEMA
    )
    sequences = store(sequences.withColumn("n_tokens", size("token_ids").cast("long")))
    return batch_sequences(sequences, buckets, batch_tokens, seed)


def collate(sequences: DataFrame, pad_id: int) -> DataFrame:
    """Collate `pack_token_batches` output into one row per batch. The token budget bounds row size.

    Returns:
        `batch_id`, `padded_length`, and these arrays ordered by slot: `doc_ids`, `pieces`, the
        unpadded `lengths`, and `input_ids`, each right-padded with `pad_id`.
    """
    pad_length = (col("padded_length") - col("n_tokens")).cast("int")
    padded = concat("token_ids", array_repeat(lit(pad_id), pad_length)).alias("padded")
    member = struct("slot", "doc_id", "piece", "n_tokens", padded)
    members = sort_array(collect_list(member)).alias("members")
    # A batch's sequences are spread across partitions, so map-side aggregation would not help.
    batches = (
        sequences.repartition("batch_id")
        .groupBy("batch_id", "padded_length")
        .agg(members)
    )
    return batches.select(
        "batch_id",
        "padded_length",
        col("members.doc_id").alias("doc_ids"),
        col("members.piece").alias("pieces"),
        col("members.n_tokens").alias("lengths"),
        col("members.padded").alias("input_ids"),
    )


def _split_sequences(
    doc_ids: pa.Array, ids: list[np.ndarray], max_length: int
) -> pa.RecordBatch:
    lengths = np.array([len(doc_tokens) for doc_tokens in ids])
    doc_idx, piece_idx = expand_ranges(
        np.zeros_like(lengths), -(-lengths // max_length)
    )
    starts = (np.cumsum(lengths) - lengths)[doc_idx] + piece_idx * max_length
    token_ids = pa.ListArray.from_arrays(
        np.append(starts, lengths.sum()), np.concatenate(ids)
    )
    columns = [doc_ids.take(doc_idx), pa.array(piece_idx, pa.int32()), token_ids]
    return pa.record_batch(columns, ["doc_id", "piece", "token_ids"])
