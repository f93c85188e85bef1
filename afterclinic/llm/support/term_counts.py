"""Term frequency and document frequency for each group of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterclinic.llm.support.hashing import run_starts

CHUNK_BYTES = 16 * 2**20

_TOTALS = ["count", "documents"]


def count_terms(
    texts: DataFrame, group: list[str], piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the term frequency (`count`) and document frequency (`documents`) per group and `term`.

    Terms are runs of letters and non-ASCII characters, with A-Z lowercased. Counts are
    pre-aggregated in each task before the shuffle.

    Args:
        texts: The `group` columns and `text`, all non-null strings.
        piece_bytes: Approximate amount of text that a task processes at once. Longer texts are
            not split. This bounds task memory and does not affect the counts.
    """
    fields = [f"{name} string" for name in (*group, "term")] + [
        f"{n} long" for n in _TOTALS
    ]
    count_fn = partial(_count_batches, group, piece_bytes)
    partial_counts = texts.select(*group, "text").mapInArrow(
        count_fn, ", ".join(fields)
    )
    return partial_counts.groupBy(*group, "term").agg(
        *[F.sum(name).alias(name) for name in _TOTALS]
    )


def _count_batches(
    group: list[str], piece_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = run_starts((np.cumsum(sizes, dtype=np.int64) - sizes) // piece_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield _count_chunk_terms(group, batch[start:end])


def _count_chunk_terms(group: list[str], texts: pa.RecordBatch) -> pa.RecordBatch:
    texts = texts.sort_by([(name, "ascending") for name in group])
    starts = run_starts(
        *[texts[name].dictionary_encode().indices.to_numpy() for name in group]
    )
    group_ids = np.repeat(starts, np.diff(starts, append=len(texts)))

    # A single sort orders the occurrences by term, then group, then text.
    terms, row_indices = _tokenize(texts["text"])
    tokens = np.sort(
        terms.indices.to_numpy().astype(np.int64) * len(texts) + row_indices
    )
    by_text = run_starts(tokens)
    term, row = np.divmod(tokens[by_text], len(texts))
    by_group = run_starts(term, group_ids[row])

    keys = [
        *texts.select(group).take(row[by_group]).columns,
        terms.dictionary.take(term[by_group]),
    ]
    totals = np.diff(by_text[by_group], append=len(tokens)), np.diff(
        by_group, append=len(by_text)
    )
    return pa.record_batch([*keys, *totals], [*group, "term", *_TOTALS])


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return every term occurrence and the row index of its text.

    All delimiters are ASCII, so it is safe to split the raw bytes.
    """
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(terminated) + 1)
    data = np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1])
    in_term = (data > 0x7F) | ((data >= ord("a")) & (data <= ord("z")))
    starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
    bounds = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    terms = pa.StringArray.from_buffers(
        len(starts), *map(pa.py_buffer, (bounds, data[in_term]))
    )
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return terms.dictionary_encode(), row_indices
