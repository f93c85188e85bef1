"""Integer key-value tables, hash-partitioned into shards that each fit in one task.

A table has one row of compressed records per shard. It is bucketed, so lookups shuffle only the
requests and never the table. Callers pre-aggregate each chunk's records and deduplicate its lookup
keys before the shuffle. Relays do the same, so even a hot key cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from afterclinic.llm.support.hashing import mix64, run_starts, stable_argsort
from afterclinic.llm.support.parcels import (
    MESSAGE_SCHEMA,
    Fields,
    ShuffleRoute,
    compress_records,
    received,
    read_replies,
    build_replies,
    decompress_records,
)

SHARD_SCHEMA = "shard long, records binary, size long, total long, tally array<long>"

# Each shard stores a histogram of the counts below this value.
COUNT_HISTOGRAM_SIZE = 16


@dataclass(frozen=True)
class RecordLayout:
    """Record format: `keys` key fields, then `values` value fields starting with a count."""

    keys: int
    values: int
    route: ShuffleRoute

    def send(self, sender: int, records: Fields) -> pa.Table:
        """Build messages that route records or lookup keys to their shards. Runs on executors."""
        return self.route.address(sender, self._shards(records), records)

    def read(self, keys: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Return the values of a chunk's requested keys, or zeros if missing. Runs on executors.

        Each shard replies in request order, so replies do not need to include the keys.
        """
        records = read_replies(replies, self.values + 1)
        order = np.empty(keys.shape[1], np.int64)
        order[stable_argsort(self._shards(keys))] = stable_argsort(records[-1])
        return records[:-1].take(order, axis=1)

    def _shards(self, records: Fields) -> np.ndarray:
        digest = np.zeros(len(records[0]), np.uint64)
        for field in records[: self.keys]:
            digest = mix64(digest + field.view(np.uint64))
        return (digest % self.route.groups).view(np.int64)


def build_shards(
    messages: DataFrame,
    layout: RecordLayout,
    summed: Iterable[int],
    finalize: Callable[
        [int, np.ndarray], np.ndarray
    ] = lambda shard_id, records: records,
) -> DataFrame:
    """Build a sharded table by reducing records by key and applying `finalize` to each shard.

    `finalize` receives one record per key, in key order. Extra fields after the value fields are
    stored but never returned by lookups.

    Args:
        summed: Indices of the fields to sum per key. All others must be determined by the key.
    """
    combiner = partial(_reduce_by_key, layout.keys, list(summed))

    def build_shard(shard_messages: pa.Table) -> pa.Table:
        shard_id = shard_messages["to"][0].as_py()
        records = finalize(shard_id, combiner(received(shard_messages)[0]))
        counts = records[layout.keys]
        histogram = np.bincount(
            counts[counts < COUNT_HISTOGRAM_SIZE], minlength=COUNT_HISTOGRAM_SIZE
        )
        values = (
            shard_id,
            compress_records(records),
            len(counts),
            counts.sum(),
            histogram,
        )
        return pa.table(
            [[v] for v in values], ["shard", "records", "size", "total", "tally"]
        )

    return layout.route.deliver(messages, combiner).applyInArrow(
        build_shard, SHARD_SCHEMA
    )


def table_statistics(table: DataFrame) -> tuple[int, int, list[int]]:
    """Return the number of keys, the sum of their counts, and the histogram of small counts."""
    columns = [
        "size",
        "total",
        *[col("tally")[count] for count in range(COUNT_HISTOGRAM_SIZE)],
    ]
    num_keys, total, *histogram = (
        value or 0 for value in table.agg(*map(F.sum, columns)).first()
    )
    return num_keys, total, histogram


def lookup_values(
    table: DataFrame, layout: RecordLayout, requests: DataFrame
) -> DataFrame:
    """Look up the requested keys and return their values as reply messages to each chunk."""
    key_width = layout.keys

    def lookup_in_shard(
        shard_key: tuple[pa.Scalar], shard: pa.Table, shard_requests: pa.Table
    ) -> pa.Table:
        requested_keys, _, senders = received(shard_requests, key_width)
        values = np.zeros((layout.values, len(senders)), np.int64)
        if len(shard):
            stored = decompress_records(shard["records"][0].as_py())
            stored_codes, requested_codes = np.split(
                _encode_keys(np.hstack([stored[:key_width], requested_keys])),
                [stored.shape[1]],
            )
            indices = stored_codes.searchsorted(requested_codes).clip(
                max=len(stored_codes) - 1
            )
            values = stored[key_width : key_width + layout.values].take(
                indices, axis=1
            ) * (stored_codes[indices] == requested_codes)
        return build_replies(senders, [*values, shard_key[0].as_py()])

    def query_shards(grouped_requests: GroupedData) -> DataFrame:
        shards = table.select("shard", "records").groupBy("shard")
        return shards.cogroup(grouped_requests).applyInArrow(
            lookup_in_shard, MESSAGE_SCHEMA
        )

    def forward_replies(relay_requests: pa.Table, replies: pa.Table) -> pa.Table:
        requested_keys, shard_ids, senders = received(relay_requests)
        unique_indices, inverse = distinct_keys(requested_keys)
        values = layout.read(requested_keys.take(unique_indices, axis=1), replies)
        return build_replies(senders, [*values.take(inverse, axis=1), shard_ids])

    return layout.route.consult(
        requests, partial(_reduce_by_key, key_width, []), query_shards, forward_replies
    )


def map_rows(
    df: DataFrame, row_to_messages: Callable[[pa.RecordBatch], pa.Table]
) -> DataFrame:
    """Flat-map each row, which holds a whole chunk or shard, to messages."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from row_to_messages(batch.slice(row_index, 1)).to_batches()

    return df.mapInArrow(map_batches, MESSAGE_SCHEMA)


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in key order, and `np.unique`-style inverse indices."""
    codes = _encode_keys(keys)
    order = np.argsort(codes)
    starts = run_starts(codes[order])
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    return order[starts], inverse


def sum_by_key(key_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum `values` for each distinct key."""
    sums = np.zeros(key_indices.max(initial=-1) + 1, values.dtype)
    np.add.at(sums, key_indices, values)
    return sums


def _reduce_by_key(keys: int, summed: list[int], records: np.ndarray) -> np.ndarray:
    unique_indices, inverse = distinct_keys(records[:keys])
    merged = records.take(unique_indices, axis=1)
    for field in summed:
        merged[field] = sum_by_key(inverse, records[field])
    return merged


def _encode_keys(keys: np.ndarray) -> np.ndarray:
    """Encode each key as one order-preserving integer. Composite keys must be non-negative."""
    codes = keys[0]
    for field in keys[1:]:
        if (int(codes.max(initial=0)) + 1) * (int(field.max(initial=0)) + 1) >= 2**63:
            codes, field = (
                np.unique(part, return_inverse=True)[1] for part in (codes, field)
            )
        codes = codes * (field.max(initial=0) + 1) + field
    return codes
