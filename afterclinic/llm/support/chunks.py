"""Store documents once in size-bounded chunks so that their text is never shuffled.

Operators that make several passes over the text compute their results on narrow rows, then join
those results back to the chunks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    octet_length,
    shiftright,
    struct,
    try_element_at,
)
from pyspark.sql.types import LongType, StructType

from afterclinic.llm.support.columns import prefix_input_columns
from afterclinic.llm.support.tables import bucket_count, store_bucketed

CHUNK_BYTES = 4 * 2**20
_ROW_BITS = 22
_CHUNK_BITS = 18
# Shorter texts are counted as this size, which caps the number of rows per chunk.
_MIN_BYTES = 256


def split_into_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition by cumulative `bytes` into chunks with unique IDs. Texts are never split."""
    if not 0 < chunk_bytes <= _MIN_BYTES << _ROW_BITS:
        raise ValueError("chunk_bytes must be positive and at most 1 GiB")
    chunk_ids = count(TaskContext.get().partitionId() << _CHUNK_BITS)
    buffer = []
    remaining_bytes = chunk_bytes
    for batch in batches:
        sizes = np.maximum(pc.fill_null(batch["bytes"], 0).to_numpy(), _MIN_BYTES)
        offsets, start = np.append(0, np.cumsum(sizes)), 0
        while start < len(batch):
            end = min(
                offsets.searchsorted(offsets[start] + remaining_bytes), len(batch)
            )
            buffer.append(batch[start:end])
            start, remaining_bytes = end, remaining_bytes - (
                offsets[end] - offsets[start]
            )
            if remaining_bytes <= 0:
                yield next(chunk_ids), pa.concat_batches(buffer)
                buffer, remaining_bytes = [], chunk_bytes
    if buffer:
        yield next(chunk_ids), pa.concat_batches(buffer)


def store_in_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Apply `prefix_input_columns`, add `chunk` and unique `row` IDs, and store bucketed by chunk."""
    # Wrap the columns in a struct so that arbitrary names survive the round trip through Python.
    text_bytes = octet_length("given_text").alias("bytes")
    sized_df = prefix_input_columns(docs).select(struct("*").alias("doc"), text_bytes)

    def assign_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, batch in split_into_chunks(batches, chunk_bytes):
            batch = batch.append_column("chunk", pa.repeat(chunk_id, len(batch)))
            yield batch.append_column(
                "row", pa.array((chunk_id << _ROW_BITS) + np.arange(len(batch)))
            )

    schema = (
        StructType(list(sized_df.schema))
        .add("chunk", LongType())
        .add("row", LongType())
    )
    chunked_df = sized_df.mapInArrow(assign_ids, schema).select("doc.*", "chunk", "row")
    return store_bucketed(chunked_df, "chunk", bucket_count(docs.sparkSession))


def select_texts(chunks: DataFrame) -> DataFrame:
    """Select each document's `chunk`, `row`, `doc_id` and `text`."""
    doc_id = col("given_doc_id").cast("long").alias("doc_id")
    return chunks.select("chunk", "row", doc_id, col("given_text").alias("text"))


def chunk_count(chunks: DataFrame) -> int:
    """Return the number of chunks created by `store_in_chunks`."""
    return chunks.filter(col("row") % 2**_ROW_BITS == 0).count()


def join_annotations(
    chunks: DataFrame, annotations_df: DataFrame, col_name: str
) -> DataFrame:
    """Left join `col_name` from `annotations_df`, which must be unique on `row`, to the chunks."""
    annotation_map = map_from_entries(collect_list(struct("row", col_name))).alias(
        col_name
    )
    chunk_annotations_df = annotations_df.groupBy(
        shiftright("row", _ROW_BITS).alias("chunk")
    ).agg(annotation_map)
    row_annotation = try_element_at(col_name, col("row"))
    return chunks.join(chunk_annotations_df.hint("merge"), "chunk", "left").withColumn(
        col_name, row_annotation
    )
