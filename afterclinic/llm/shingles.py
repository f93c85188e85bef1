"""Per-chunk shingling and signature computation for the Jaccard join's tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from afterclinic.llm.support.hashing import (
    SpanHasher,
    mix64,
    expand_ranges,
    run_starts,
    word_hashes,
)
from afterclinic.llm.support.parcels import ShuffleRoute
from afterclinic.llm.support.repeats import read_duplicate_keys
from afterclinic.llm.tiles import bitmap_of

SIGNATURE_SCHEMA = (
    "doc_id long, row long, n_shingles long, fingerprint binary,"
    " blocks array<long>, probed array<long>, bitmap binary"
)

_TEXT_BATCH_SIZE = 256


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and their text indices."""
    hashes, offsets = word_hashes(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_indices, starts = expand_ranges(offsets[:-1], shingle_counts)
    shingles = mix64(
        SpanHasher(hashes).span(
            starts, starts + np.minimum(word_counts, width)[text_indices]
        )
    )
    for text_shingles in np.split(shingles, np.cumsum(shingle_counts)):
        text_shingles.sort()
    distinct = run_starts(text_indices, shingles)
    return shingles[distinct], text_indices[distinct]


def owned_shingles(width: int, chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's shingle hashes and the `row` ID of the document each belongs to."""
    shingles, text_indices = shingle_sets(chunk["text"], width)
    return shingles, chunk["row"].to_numpy()[text_indices]


def compute_signatures(
    chunk: pa.Table,
    duplicate_report: pa.Table,
    route: ShuffleRoute,
    width: int,
    threshold_pct: int,
) -> pa.Table:
    """Compute each document's set size, fingerprint, bitmap and prefix-filter blocks.

    Shingles are sorted by rounded frequency (rarest first), then by block, so that a prefix spans
    few blocks. Shingles unique to one document sort first and need no block. The overlap of a
    matching pair is a larger fraction of the smaller set, so that set only needs a shorter prefix:
    the `probed` blocks.
    """
    shingles, text_indices = shingle_sets(chunk["text"], width)
    set_sizes = np.bincount(text_indices, minlength=len(chunk))
    shared_indices, frequencies, block_ids = read_duplicate_keys(
        shingles, duplicate_report, route
    )
    order = np.lexsort(
        (
            block_ids,
            np.ceil(4 * np.log2(frequencies)).astype(np.uint8),
            text_indices[shared_indices],
        )
    )
    doc_indices, block_ids = text_indices[shared_indices][order], block_ids[order]

    # The suffix starting at two sets' first common shingle is at least as long as their overlap.
    suffix_lengths = np.cumsum(np.bincount(doc_indices, minlength=len(chunk)))[
        doc_indices
    ] - np.arange(len(doc_indices))

    def get_prefix_blocks(min_overlap: np.ndarray) -> pa.ListArray:
        doc_block_pairs = np.stack([doc_indices, block_ids])[
            :, suffix_lengths >= min_overlap[doc_indices]
        ]
        prefix_doc_indices, blocks = np.unique(
            doc_block_pairs[:, run_starts(*doc_block_pairs)], axis=1
        )
        return pa.ListArray.from_arrays(
            prefix_doc_indices.searchsorted(range(len(chunk) + 1)), blocks
        )

    sets = _split_by_text(shingles, text_indices, len(chunk))
    blocks = get_prefix_blocks(-(-set_sizes * threshold_pct // 100))
    bitmaps = [
        bitmap_of(shingle_set) if n_blocks else None
        for shingle_set, n_blocks in zip(sets, np.diff(blocks.offsets))
    ]
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "row": chunk["row"],
            "n_shingles": set_sizes,
            "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "blocks": blocks,
            "probed": get_prefix_blocks(
                -(-set_sizes * 2 * threshold_pct // (100 + threshold_pct))
            ),
            "bitmap": pa.array(bitmaps, pa.binary()),
        }
    )


def with_sets(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the `text` column with a binary `shingles` column of sorted shingle hashes."""
    for batch in batches:
        for start in range(0, len(batch), _TEXT_BATCH_SIZE):
            sub_batch = batch.slice(start, _TEXT_BATCH_SIZE)
            sets = _split_by_text(
                *shingle_sets(sub_batch["text"], width), len(sub_batch)
            )
            serialized_sets = pa.array(
                [shingle_set.tobytes() for shingle_set in sets], pa.binary()
            )
            yield sub_batch.drop_columns("text").append_column(
                "shingles", serialized_sets
            )


def _split_by_text(
    shingles: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> list[np.ndarray]:
    return [
        shingles[start:end]
        for start, end in pairwise(text_indices.searchsorted(range(n_texts + 1)))
    ]
