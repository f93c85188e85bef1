"""A frequent-pattern tree (Han, Pei and Yin, 2000) built from one batch of paths on an executor."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from afterclinic.llm.support.hashing import expand_ranges, stable_argsort


@dataclass(frozen=True)
class PatternTree:
    """An FP-tree. Each node has a row of `items`, a parent (-1 if none) and a total path weight."""

    items: np.ndarray
    parents: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, items: np.ndarray, lengths: np.ndarray, path_weights: np.ndarray
    ) -> PatternTree:
        """Build a tree from non-empty paths, concatenated along the rows of `items`.

        Each path shares the nodes of its common prefix with the previous path. Sorted paths give
        the smallest tree; unsorted paths give a larger one with the same weighted pairs.
        """
        path_ids, depth = expand_ranges(np.zeros_like(lengths), lengths)
        previous_lengths = lengths[path_ids - 1]
        previous_items = items[np.arange(len(items)) - previous_lengths]
        is_mismatch = (
            (path_ids == 0)
            | (depth >= previous_lengths)
            | (items != previous_items).any(axis=1)
        )
        cumulative_mismatches = np.cumsum(is_mismatch)
        has_diverged = (
            cumulative_mismatches
            > (cumulative_mismatches - is_mismatch)[depth == 0][path_ids]
        )

        depth_order = stable_argsort(depth)
        node_ids = np.empty(len(items), np.int64)
        is_new_node = has_diverged[depth_order]
        node_ids[depth_order] = np.cumsum(is_new_node) - 1
        first_indices = depth_order[is_new_node]
        parents = np.where(depth[first_indices] > 0, node_ids[first_indices - 1], -1)
        weights = np.add.reduceat(
            path_weights[path_ids[depth_order]], np.flatnonzero(is_new_node)
        )
        return cls(items[first_indices], parents, weights)

    def ancestor_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every (ancestor, descendant) pair once, batched by increasing distance."""
        nodes = np.arange(len(self.parents))
        ancestors = self.parents
        while (has_ancestor := ancestors >= 0).any():
            nodes = nodes[has_ancestor]
            ancestors = ancestors[has_ancestor]
            yield ancestors, nodes
            ancestors = self.parents[ancestors]
