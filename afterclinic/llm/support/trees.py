"""Gradient-boosted binary classifier, fitted on a bounded sample and scored as Spark expressions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_L2_PENALTY = 1.0


@dataclass(frozen=True, order=True)
class SplitCondition:
    """A threshold test on the feature at a given index: `>` if `above`, otherwise `<=`."""

    feature: int
    threshold: float
    above: bool = True

    def holds(self, features: np.ndarray) -> np.ndarray:
        """Evaluate the condition for each row of a feature matrix."""
        return (features[:, self.feature] > self.threshold) == self.above

    def column(self, features: Sequence[Column]) -> Column:
        """Return the condition as a Spark expression."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Tree:
    """A decision tree node: a leaf with a `value`, or a `split` with `high` and `low` subtrees."""

    value: float = 0.0
    split: SplitCondition | None = None
    high: Tree | None = None
    low: Tree | None = None

    @classmethod
    def from_dict(cls, fields: dict) -> Tree:
        """Deserialize a tree from the output of `dataclasses.asdict`."""
        if fields["split"] is None:
            return cls(fields["value"])
        branches = cls.from_dict(fields["high"]), cls.from_dict(fields["low"])
        return cls(fields["value"], SplitCondition(**fields["split"]), *branches)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the tree's log-odds contribution for each row of a feature matrix."""
        if self.split is None:
            return np.full(len(features), self.value)
        branches = self.high.predict(features), self.low.predict(features)
        return np.where(self.split.holds(features), *branches)

    def column(self, features: Sequence[Column]) -> Column:
        """Return the tree's log-odds contribution as a Spark expression."""
        if self.split is None:
            return lit(self.value)
        high_branch = when(self.split.column(features), self.high.column(features))
        return high_branch.otherwise(self.low.column(features))

    def paths(
        self, prefix: tuple[SplitCondition, ...] = ()
    ) -> Iterator[tuple[SplitCondition, ...]]:
        """Yield the decision path to each non-root node."""
        if self.split is not None:
            for above, branch in ((True, self.high), (False, self.low)):
                path = (
                    *prefix,
                    SplitCondition(self.split.feature, self.split.threshold, above),
                )
                yield path
                yield from branch.paths(path)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float,
    share: float = 1.0,
    seed: int = 0,
) -> list[Tree]:
    """Fit trees that sum to the log odds of label 1. Each is a Newton step on the logistic loss.

    Args:
        share: Fraction of rows and of features to subsample for each tree.
    """
    rng = np.random.default_rng(seed)
    log_odds = np.zeros(len(labels))
    ensemble = []
    sorted_rows = np.argsort(features, axis=0, kind="stable").T
    for _ in range(trees):
        probs = sigmoid(log_odds)
        feature_ids = rng.permutation(len(sorted_rows))[
            : max(1, round(share * len(sorted_rows)))
        ]
        rows = _filter_rows(sorted_rows[feature_ids], rng.random(len(labels)) < share)
        builder = _TreeBuilder(
            features, feature_ids, labels - probs, probs * (1 - probs), rate
        )
        ensemble.append(builder.grow(rows, depth))
        log_odds += ensemble[-1].predict(features)
    return ensemble


@dataclass(frozen=True)
class _TreeBuilder:
    features: np.ndarray
    usable: np.ndarray
    residual: np.ndarray
    curvature: np.ndarray
    rate: float

    def grow(self, rows: np.ndarray, depth: int) -> Tree:
        """Grow a tree greedily from row indices presorted by each sampled feature."""
        residual = self.residual[rows[0]].sum()
        hessian = self.curvature[rows[0]].sum()
        leaf = Tree(float(self.rate * residual / (hessian + _L2_PENALTY)))
        if depth == 0 or rows.shape[1] < 2:
            return leaf
        values = self.features[rows, self.usable[:, None]]
        low_residual, low_hessian = (
            x[rows[:, :-1]].cumsum(1) for x in (self.residual, self.curvature)
        )
        gain = low_residual**2 / (low_hessian + _L2_PENALTY) - residual**2 / (
            hessian + _L2_PENALTY
        )
        gain += (residual - low_residual) ** 2 / (hessian - low_hessian + _L2_PENALTY)
        gain[values[:, 1:] == values[:, :-1]] = 0
        best, pos = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best, pos] <= 1e-6:
            return leaf
        split = SplitCondition(
            int(self.usable[best]), float(values[best, pos : pos + 2].mean())
        )
        is_high = split.holds(self.features)
        branches = (
            self.grow(_filter_rows(rows, mask), depth - 1)
            for mask in (is_high, ~is_high)
        )
        return Tree(0.0, split, *branches)


def _filter_rows(rows: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return rows[mask[rows]].reshape(len(rows), -1)
