"""Exact bounded subset-sum solver whose memory scales with the largest item, not the target.

The initial solution takes the same fraction of every size and is within one item of the target.
From there, any optimal solution can be reached by adding an item when the sum is at most the target
and removing one when it is above. The dynamic program therefore tracks only sums within one item of
the target (Pisinger, 1999), and stops as soon as it finds a sum that cannot be improved.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np


def find_nearest_subset_sum(
    sizes: np.ndarray, counts: np.ndarray, target: float, seed: int = 0
) -> np.ndarray:
    """Return how many items of each size, up to `counts`, give the sum nearest to `target`.

    Ties go to the smaller sum, and the seed breaks ties between selections with the same sum.
    Items of size 0 are never selected.
    """
    selected = counts * (sizes > 0)
    if target >= int(sizes @ selected):
        return selected
    order = np.random.default_rng(seed).permutation(np.flatnonzero(selected))
    gcd = int(np.gcd.reduce(sizes[order]))
    sizes = sizes[order] // gcd
    counts = counts[order]
    target = Fraction(float(target)) / gcd

    initial_counts = _allocate_proportionally(sizes, counts, math.floor(target))
    solver = _NearbySums(
        sizes, initial_counts, float(target - int(sizes @ initial_counts))
    )
    for item_type in np.flatnonzero(counts > initial_counts):
        if not solver.is_solved:
            solver.add(item_type, counts[item_type] - initial_counts[item_type])
    selected[order] = initial_counts + solver.best_changes()
    return selected


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, target: int
) -> np.ndarray:
    """Take the same fraction of each size, rounding down and carrying the rest to smaller sizes."""
    total = int(sizes @ counts)
    allocated = np.zeros_like(counts)
    remainder = 0
    for item_type in np.argsort(-sizes):
        size = int(sizes[item_type])
        count = int(counts[item_type])
        remainder += target * size * count
        allocated[item_type] = quantity = min(count, remainder // (size * total))
        remainder -= quantity * size * total
    return allocated


class _NearbySums:
    """Dynamic programming table with one state per sum within one item of the target.

    States from index `_above` onward exceed the target. Items in the initial solution are numbered
    from 1, grouped by type, and removed in descending order. A state's `_limit` is 0 until it is
    reached, and then the exclusive upper bound on the item numbers that can still be removed.
    A transition to a state is recorded only if it raises that limit.
    """

    def __init__(self, sizes: np.ndarray, counts: np.ndarray, shortfall: float) -> None:
        self._sizes, self._above = sizes, int(sizes.max())
        self._ends = 1 + np.cumsum(counts)
        self._starts = self._ends - counts
        self._returnable = np.flatnonzero(counts)[::-1]
        self._limit, self._tried, self._last_move = np.zeros(
            (3, 2 * self._above), np.int64
        )
        self._moves: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        self._goal = self._above - 1 + shortfall % 1
        self._limit[self._above - 1 - int(shortfall)] = self._ends[-1]

    @property
    def is_solved(self) -> bool:
        return self._limit[math.ceil(self._goal - 0.5)] > 0

    def add(self, item_type: int, remaining: int) -> None:
        """Try adding the remaining items of one type, stopping when no state improves."""
        states = np.flatnonzero(self._limit[: self._above])
        while remaining and len(states) and not self.is_solved:
            states = self._give_back(
                self._move(states, item_type, +1, self._limit[states])
            )
            remaining -= 1

    def best_changes(self) -> np.ndarray:
        """Backtrack from the nearest sum and return the net change in count per item type."""
        reached = np.flatnonzero(self._limit)
        deltas = np.zeros_like(self._sizes)
        state = reached[np.abs(reached - self._goal).argmin()]
        move = self._last_move[state]
        while move:
            item_type, delta, next_states, previous_moves = self._moves[move - 1]
            (move,) = previous_moves[next_states == state]
            deltas[item_type] += delta
            state -= delta * self._sizes[item_type]
        return deltas

    def _give_back(self, updated: np.ndarray) -> np.ndarray:
        """Remove items from updated states above the target; return updated ones at or below it."""
        for item_type in self._returnable:
            start = self._starts[item_type]
            end = self._ends[item_type]
            states = updated[(updated >= self._above) & (self._tried[updated] < end)]
            if self.is_solved or not len(states):
                break
            reached = [updated]
            while len(
                states := states[
                    (states >= self._above) & (self._limit[states] > start)
                ]
            ):
                states = self._move(
                    states, item_type, -1, np.minimum(self._limit[states], end) - 1
                )
                reached.append(states)
            updated = np.unique(np.concatenate(reached))
        self._tried[updated] = self._limit[updated]
        return updated[updated < self._above]

    def _move(
        self, states: np.ndarray, item_type: int, delta: int, limits: np.ndarray
    ) -> np.ndarray:
        """Add or remove one item at each state, and return the resulting states that improve."""
        next_states = states + delta * self._sizes[item_type]
        improved = limits > self._limit[next_states]
        if len(next_states := next_states[improved]):
            self._moves.append(
                (item_type, delta, next_states, self._last_move[states[improved]])
            )
            self._limit[next_states], self._last_move[next_states] = limits[
                improved
            ], len(self._moves)
        return next_states
