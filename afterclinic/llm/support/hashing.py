"""Vectorised 64-bit hashing of words and word sequences over Arrow batches on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets that delimit each text within it."""
    if len(texts) == 0:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    # Padding terminates each text's last word and keeps eight-byte reads in bounds.
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " " * 8
    )
    padded = padded.combine_chunks() if isinstance(padded, pa.ChunkedArray) else padded
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix64(hashes ^ lengths.view(np.uint64) * _GOLDEN_GAMMA)
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - byte_offset
        blocks = uint64_view[starts[pending] + byte_offset] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ blocks)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes, np.searchsorted(starts, offsets)


class SpanHasher:
    """Position-independent polynomial hashing of short word spans, in constant time per span."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._inverses = _powers(pow(_GOLDEN_GAMMA, -1, 2**64), len(hashes) + 1)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_GOLDEN_GAMMA, len(hashes)), out=self._sums[1:])

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the hash of the words in each range `[start, end)`."""
        return (self._sums[end] - self._sums[start]) * self._inverses[start]


def placed_sums(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return prefix sums, starting at 0, of word hashes mixed with their positions (`places`).

    The difference of two sums hashes a span of any length: no word pattern makes the terms cancel.
    """
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix64(hashes + places.view(np.uint64) * _GOLDEN_GAMMA), out=sums[1:])
    return sums


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges `[starts[i], starts[i] + counts[i])` into range indices and values."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - (np.cumsum(counts) - counts))[range_indices],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative values, in linear time for small values."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, out=factors)
