"""Batch integer records into compressed messages, for shuffles with one record per word.

As a Spark row, such a record would be ten times the size of its word. Records are held in an int64
matrix with one column per record and one row per field. Each task packs the records for a
destination group into one message, with the group ID in `to` and the compressed payload in
`parcel`. Spark then shuffles and groups the messages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, xxhash64

from afterclinic.llm.support.hashing import run_starts, stable_argsort

MESSAGE_SCHEMA = "to long, sender long, parcel binary"
FAN_OUT = 4096

# The rows of a record matrix. A field that is constant across records may be given as a scalar.
Fields = np.ndarray | Sequence[np.ndarray | int]
# Reduces records to one per key. The last field is the destination group, determined by the key.
Combiner = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes records by key from `senders` chunks or shards to `groups` destination groups.

    If either number exceeds `fan_out`, messages would hold too few records to be worth batching,
    and a hot key would overload its group. Messages then pass through intermediate relays, as in a
    tree aggregation. Each relay serves a subset of the groups and about `fan_out` senders, combines
    records by key, and repartitions them. No task receives much more than `fan_out` records per key.
    """

    groups: int
    senders: int
    fan_out: int

    def address(
        self, sender: int, to: np.ndarray, records: Fields, hop: int = 1
    ) -> pa.Table:
        """Build messages for the groups `to`, preserving record order. Runs on executors."""
        num_buckets = self.fan_out**hop
        return _build_messages(
            sender,
            to if num_buckets >= self.groups else to % num_buckets,
            [*records, to, sender],
        )

    def deliver(self, parcels: DataFrame, combiner: Combiner) -> GroupedData:
        """Route messages through any relays and group them by destination."""
        return self._stations(parcels, combiner)[-1]

    def consult(
        self,
        requests: DataFrame,
        combiner: Combiner,
        handle_requests: Callable[[GroupedData], DataFrame],
        forward_replies: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        """Deliver requests and route the replies back to their senders along the same path.

        Args:
            handle_requests: Builds each destination group's replies with `build_replies`.
            forward_replies: Builds a relay's replies from the requests and replies it received.
        """
        *relay_stages, final_stage = self._stations(requests, combiner)
        replies = handle_requests(final_stage)
        for relay_requests in reversed(relay_stages):
            replies = relay_requests.cogroup(replies.groupBy("to")).applyInArrow(
                forward_replies, MESSAGE_SCHEMA
            )
        return replies

    def _stations(
        self, parcels: DataFrame, combiner: Combiner, hop: int = 1
    ) -> list[GroupedData]:
        """Return the messages grouped by relay for each hop, and finally by destination."""
        relays_per_bucket = -(-max(self.groups, self.senders) // self.fan_out**hop)
        if relays_per_bucket == 1:
            return [parcels.groupBy("to")]

        def combine_and_forward(messages: pa.Table) -> pa.Table:
            *records, to = combiner(_unpack_all(messages)[:-1])
            return self.address(messages["to"][0].as_py(), to, records, hop + 1)

        relay_id = col("to") * relays_per_bucket + pmod(
            xxhash64("sender"), lit(relays_per_bucket)
        )
        relays = parcels.withColumn("to", relay_id).groupBy("to")
        return [
            relays,
            *self._stations(
                relays.applyInArrow(combine_and_forward, MESSAGE_SCHEMA),
                combiner,
                hop + 1,
            ),
        ]


def make_route(num_groups: int, num_senders: int = 1) -> ShuffleRoute:
    """Create a route with the default fan-out. `num_senders` only matters above `num_groups`."""
    return ShuffleRoute(max(num_groups, 1), num_senders, FAN_OUT)


def received(
    parcels: pa.Table, width: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a group's or relay's messages into records, group IDs and senders. Runs on executors.

    Args:
        width: The number of fields per record. Required if `parcels` may be empty.
    """
    fields = _unpack_all(parcels, width + 2)
    return fields[:-2], fields[-2], fields[-1]


def build_replies(to: np.ndarray, records: Fields) -> pa.Table:
    """Build replies addressed directly to senders, preserving record order. Runs on executors."""
    return _build_messages(0, to, records)


def read_replies(parcels: pa.Table, width: int) -> np.ndarray:
    """Unpack reply messages into records of `width` fields each. Runs on executors."""
    return _unpack_all(parcels, width)


def compress_records(records: np.ndarray) -> bytes:
    """Compress one or more records."""
    return _compress_slices(records, np.zeros(1, np.int64), records.shape[1])[0]


def decompress_records(
    parcel: bytes, decompressor: zstandard.ZstdDecompressor | None = None
) -> np.ndarray:
    """Decompress a payload produced by `compress_records`."""
    data = (decompressor or zstandard.ZstdDecompressor()).decompress(parcel)
    width, num_records = np.frombuffer(data, np.int64, 2)
    is_delta, base, used_bits = np.frombuffer(data, np.int64, 3 * width, 16).reshape(
        3, width
    )
    records = np.zeros((width, num_records), np.int64)
    planes = np.frombuffer(data, np.uint8, offset=16 + 24 * width).reshape(
        -1, num_records
    )
    _byte_planes(records)[_nonzero_bytes(used_bits)] = planes
    for field in np.flatnonzero((is_delta != 0) & (used_bits != 0)):
        np.cumsum(records[field], out=records[field])
    records += base[:, None]
    return records


def _build_messages(sender: int, destinations: np.ndarray, fields: Fields) -> pa.Table:
    if (destinations[1:] < destinations[:-1]).any():
        order = stable_argsort(destinations)
        destinations, *fields = (
            field.take(order) if np.ndim(field) else field
            for field in (destinations, *fields)
        )
    starts = run_starts(destinations)
    payloads = pa.array(
        _compress_slices(fields, starts, len(destinations)), pa.binary()
    )
    return pa.table(
        {
            "to": destinations[starts],
            "sender": np.full(len(starts), sender),
            "parcel": payloads,
        }
    )


def _compress_slices(
    fields: Fields, starts: np.ndarray, num_records: int
) -> list[bytes]:
    """Compress each slice of records by byte plane, delta-encoding non-decreasing fields."""
    if not num_records:
        return []
    is_delta, base, used_bits = np.zeros((3, len(starts), len(fields)), np.int64)
    planes = []
    for i, field in enumerate(fields):
        if not np.ndim(field):
            base[:, i] = field
            continue
        values = np.empty(num_records, np.int64)
        np.subtract(field[1:], field[:-1], out=values[1:])
        values[starts] = 0
        if values.min() >= 0:
            is_delta[:, i], base[:, i] = True, field[starts]
        else:
            base[:, i] = field.min()
            np.subtract(field, base[0, i], out=values)
        used_bits[:, i] = np.bitwise_or.reduce(values)
        planes += list(
            _byte_planes(values[None])[_nonzero_bytes(used_bits[0, i : i + 1])]
        )

    sizes = np.diff(starts, append=num_records)
    compressor = zstandard.ZstdCompressor(level=1)
    headers = np.column_stack(
        [np.full_like(sizes, len(fields)), sizes, is_delta, base, used_bits]
    )
    payloads = []
    for header, start, size in zip(headers, starts.tolist(), sizes.tolist()):
        stream = compressor.compressobj(size=header.nbytes + size * len(planes))
        parts = []
        for part in (header, *(plane[start : start + size] for plane in planes)):
            parts += stream.compress(part), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        payloads.append(b"".join(parts) + stream.flush())
    return payloads


def _unpack_all(parcels: pa.Table, width: int = 0) -> np.ndarray:
    if not len(parcels):
        return np.zeros((width, 0), np.int64)
    decompressor = zstandard.ZstdDecompressor()
    return np.hstack(
        [
            decompress_records(payload, decompressor)
            for payload in parcels["parcel"].to_pylist()
        ]
    )


def _byte_planes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)


def _nonzero_bytes(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, 8) != 0
