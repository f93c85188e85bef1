"""Per-tile steps of the Jaccard join: prune pairs with bitmaps, then verify the rest exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TILE_KEY = ["block", "band", "tile"]
CANDIDATES_SCHEMA = (
    "block long, band long, tile long, node long, seat long, partners binary"
)
LINKS_SCHEMA = "node long, other long, jaccard double"

_MIN_BITS_PER_SHINGLE = 2


def bitmap_of(shingles: np.ndarray) -> bytes:
    """Return a set's hashed bitmap. The power-of-two width lets it fold to a smaller set's width."""
    width = max(64, 1 << (_MIN_BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[shingles & (width - 1)] = True
    return np.packbits(bits).tobytes()


class Bitmaps:
    """Sizes and bitmaps of shingle sets. Each pair is compared at the narrower bitmap's width."""

    def __init__(self, sizes: np.ndarray, bitmaps: list[bytes]) -> None:
        words = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
        self.sizes = sizes
        self._widths = np.array([len(bitmap) for bitmap in words])
        self._folded = {
            n: np.zeros((len(words), n), np.uint64) for n in set(self._widths.tolist())
        }
        for width, folded in self._folded.items():
            for i in np.flatnonzero(self._widths >= width):
                folded[i] = np.bitwise_or.reduce(words[i].reshape(-1, width))

    def overlap_bounds(self, idx: int, others: np.ndarray) -> np.ndarray:
        """Return an upper bound on the intersection size of set `idx` with each of `others`.

        Each differing bit implies at least one shingle that is in only one of the two sets.
        """
        widths = self._widths[others].clip(max=self._widths[idx])
        hamming = np.empty_like(others)
        for width, folded in self._folded.items():
            mask = widths == width
            hamming[mask] = np.bitwise_count(folded[others[mask]] ^ folded[idx]).sum(
                axis=1
            )
        sizes = self.sizes[idx], self.sizes[others]
        return np.minimum((sum(sizes) - hamming) // 2, np.minimum(*sizes))


class CandidateSets:
    """Sorted shingle arrays of the sets in a tile that passed `screen`."""

    def __init__(self, rows: pa.Table, percent: int) -> None:
        rows, self._percent = rows.sort_by("seat"), percent
        self.nodes = rows["node"].to_numpy()
        self._partners = rows["partners"].to_pylist()
        self._sets = [
            np.frombuffer(packed, np.uint64) for packed in rows["shingles"].to_pylist()
        ]
        self._sizes = np.array([len(shingles) for shingles in self._sets])

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, candidate indices) for each set that has candidate matches."""
        for idx, bits in enumerate(self._partners):
            if bits:
                yield idx, np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)))

    def links(self, idx: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the `others` that meet the Jaccard threshold with set `idx`, and their scores."""
        query = self._sets[idx]
        targets = np.concatenate([self._sets[other] for other in others])
        sizes = self._sizes[others]
        found = query.take(query.searchsorted(targets), mode="clip")
        overlap = np.add.reduceat(
            found == targets, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        is_match = _meets_jaccard_threshold(overlap, len(query) + sizes, self._percent)
        return others[is_match], (overlap / (len(query) + sizes - overlap))[is_match]


def screen(percent: int, rows: pa.Table) -> pa.Table:
    """Return the sets in a tile that pass the bitmap filter, each with a local index (`seat`).

    Each pair is compared in only one tile of the join, in the first block that the smaller set
    probes and the other belongs to. The comparison starts from the `lead` set, or the smaller one
    if both are leads. That set records the other's index in its `partners` bitmask.
    """
    rows = rows.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    sizes, is_probe, is_lead = (
        rows[name].to_numpy() for name in ("n_shingles", "probe", "lead")
    )
    left, right = (np.flatnonzero(rows[side].to_numpy()) for side in ("left", "right"))
    bitmaps = Bitmaps(sizes, rows["bitmap"].to_pylist())
    probed_blocks, member_blocks = _earlier_block_masks(rows)

    passed = np.zeros((len(rows), len(rows)), bool)
    is_non_lead_probe = (is_probe & ~is_lead)[right]
    for idx in left:
        others = right[np.where(right > idx, is_probe[idx], is_non_lead_probe)]
        smaller = np.minimum(idx, others)
        larger = np.maximum(idx, others)
        others = others[~(probed_blocks[smaller] & member_blocks[larger]).any(axis=1)]
        bounds = bitmaps.overlap_bounds(idx, others)
        passed[idx, others] = _meets_jaccard_threshold(
            bounds, sizes[idx] + sizes[others], percent
        )

    indices = np.flatnonzero(passed.any(axis=0) | passed.any(axis=1))
    partners = [
        np.packbits(mask).tobytes().rstrip(b"\0")
        for mask in passed[indices][:, indices]
    ]
    candidates = rows.select([*TILE_KEY, "node"]).take(indices)
    candidates = candidates.append_column("seat", pa.array(np.arange(len(indices))))
    return candidates.append_column("partners", pa.array(partners, pa.binary()))


def all_links(percent: int, rows: pa.Table) -> pa.Table:
    """Return all candidate pairs in a tile that meet the Jaccard threshold."""
    tile, edges = CandidateSets(rows, percent), []
    for idx, others in tile.candidates():
        matches, similarity = tile.links(idx, others)
        edges.append(
            (np.full(len(matches), tile.nodes[idx]), tile.nodes[matches], similarity)
        )
    return pa.table(
        list(map(np.concatenate, zip(*edges))), ["node", "other", "jaccard"]
    )


def spanning_links(percent: int, rows: pa.Table) -> pa.Table:
    """Label nodes with the smallest node of their connected component within a tile.

    Already connected pairs are not compared, and nodes that are their own label are omitted.
    """
    tile = CandidateSets(rows, percent)
    labels = tile.nodes.copy()
    for idx, others in tile.candidates():
        # Compare one set per component first, since a match lets us skip the rest of it.
        representatives = np.unique(labels[others], return_index=True)[1]
        for batch in (others[representatives], np.delete(others, representatives)):
            if len(unconnected := batch[labels[batch] != labels[idx]]):
                merged = np.append(labels[tile.links(idx, unconnected)[0]], labels[idx])
                labels[np.isin(labels, merged)] = merged.min()
    relabeled = labels != tile.nodes
    return pa.table({"node": tile.nodes[relabeled], "label": labels[relabeled]})


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlap >= percent * (size_sum - overlap)


def _earlier_block_masks(rows: pa.Table) -> Iterator[np.ndarray]:
    """Yield per-set bitmasks of earlier blocks, first for `probed` and then for `blocks`."""
    block_ids = np.unique(pc.list_flatten(rows["blocks"]).to_numpy())
    for block_lists in (rows["probed"], rows["blocks"]):
        row_indices = pc.list_parent_indices(block_lists)
        blocks = pc.list_flatten(block_lists)
        bits = np.zeros((len(rows), len(block_ids)), bool)
        bits[row_indices.to_numpy(), block_ids.searchsorted(blocks.to_numpy())] = True
        yield np.packbits(bits, axis=1)
