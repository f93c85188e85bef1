"""Find duplicate hashed keys in a corpus.

Nearly all shingles and line variants are unique and cannot match anything. Keys are counted per
chunk, the counts are aggregated by shard, and only duplicates are reported back. Keys are truncated
to 32 bits within a shard for the shuffle, so collisions cause a few false positives, but there are
no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from afterclinic.llm.support.chunks import chunk_count
from afterclinic.llm.support.hashing import run_starts
from afterclinic.llm.support.parcels import (
    MESSAGE_SCHEMA,
    ShuffleRoute,
    received,
    read_replies,
    build_replies,
    make_route,
)
from afterclinic.llm.support.tables import shuffle_partitions

_PREFILTER_SIZE = 2**22


def shard_route(chunks: DataFrame) -> ShuffleRoute:
    """Create a route with one shard per chunk, and at least one per shuffle partition.

    This keeps shards about the same size as chunks without leaving tasks idle.
    """
    return make_route(max(chunk_count(chunks), shuffle_partitions(chunks.sparkSession)))


def report_duplicate_keys(
    chunks: DataFrame,
    extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]],
    route: ShuffleRoute,
) -> DataFrame:
    """Return messages listing each chunk's duplicate keys, to be read by `read_duplicate_keys`.

    Args:
        extract_keys: Returns a chunk's uniformly hashed keys and, optionally, a non-negative owner
            ID for each.
    """

    def count_chunk_keys(chunk: pa.Table) -> pa.Table:
        keys, owners = extract_keys(chunk)
        slots = _hash_slots(keys, route)
        sorted_slots = np.sort(slots)
        starts = run_starts(sorted_slots)
        min_owners = (
            0
            if owners is None
            else np.minimum.reduceat(owners[np.argsort(slots)], starts)
        )
        slots = sorted_slots[starts]
        counts = np.diff(starts, append=len(sorted_slots))
        return route.address(
            chunk["chunk"][0].as_py(), slots >> 32, [slots, counts, min_owners]
        )

    def find_shard_duplicates(messages: pa.Table) -> pa.Table:
        records, _, senders = received(messages)
        sorted_slots = np.sort(records[0])
        duplicate_slots = sorted_slots[1:][sorted_slots[1:] == sorted_slots[:-1]]
        is_duplicate = records[1] > 1
        is_duplicate[_find_in_sorted(records[0], duplicate_slots)[0]] = True
        return _reply_with_duplicates(
            senders[is_duplicate],
            records[0, is_duplicate],
            _reduce_by_slot(records[:, is_duplicate]),
        )

    def forward_replies(messages: pa.Table, replies: pa.Table) -> pa.Table:
        records, _, senders = received(messages)
        return _reply_with_duplicates(
            senders, records[0], _sort_by_slot(read_replies(replies, 3))
        )

    def query_shards(shards: GroupedData) -> DataFrame:
        return shards.applyInArrow(find_shard_duplicates, MESSAGE_SCHEMA)

    partial_counts = chunks.groupBy("chunk").applyInArrow(
        count_chunk_keys, MESSAGE_SCHEMA
    )
    return route.consult(partial_counts, _reduce_by_slot, query_shards, forward_replies)


def read_duplicate_keys(
    keys: np.ndarray, replies: pa.Table, route: ShuffleRoute
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions, counts and minimum owner IDs of a chunk's duplicate keys.

    Runs on executors.
    """
    slots, counts, min_owners = _sort_by_slot(read_replies(replies, 3))
    positions, matches = _find_in_sorted(_hash_slots(keys, route), slots)
    return positions, counts[matches], min_owners[matches]


def _reduce_by_slot(records: np.ndarray) -> np.ndarray:
    """Return one record per slot, in slot order, with the total count and minimum owner ID."""
    records = _sort_by_slot(records)
    starts = run_starts(records[0])
    merged = records.take(starts, axis=1)
    merged[1:3] = np.add.reduceat(records[1], starts), np.minimum.reduceat(
        records[2], starts
    )
    return merged


def _reply_with_duplicates(
    senders: np.ndarray, slots: np.ndarray, duplicates: np.ndarray
) -> pa.Table:
    """Reply to each sender with its matching `duplicates`, which must be sorted by slot."""
    positions, matches = _find_in_sorted(slots, duplicates[0])
    return build_replies(senders[positions], duplicates.take(matches, axis=1))


def _sort_by_slot(records: np.ndarray) -> np.ndarray:
    return records.take(np.argsort(records[0]), axis=1)


def _hash_slots(keys: np.ndarray, route: ShuffleRoute) -> np.ndarray:
    return (keys % np.uint64(route.groups << 32)).view(np.int64)


def _find_in_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Search for `values` in `sorted_values` and return the matching indices in each array."""
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[sorted_values & (_PREFILTER_SIZE - 1)] = True
    positions = np.flatnonzero(prefilter[values & (_PREFILTER_SIZE - 1)])
    matches = np.searchsorted(sorted_values, values[positions]).clip(
        max=len(sorted_values) - 1
    )
    is_match = sorted_values[matches] == values[positions]
    return positions[is_match], matches[is_match]
