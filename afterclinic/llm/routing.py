"""Learn a partitioning of a vector space from a bounded sample (Dong et al., 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut, and
a softmax classifier is trained to predict which partitions contain a vector's neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GRAPH_NEIGHBOURS = 10
_BATCH_ROWS = 256


@dataclass(frozen=True)
class Router:
    """A classifier that routes unit vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes, dimensions: int) -> Router:
        """Deserialize a router from the output of `to_bytes`."""
        matrix = np.frombuffer(data, "<f8").reshape(dimensions + 1, -1)
        return cls(matrix[:-1], matrix[-1])

    def to_bytes(self) -> bytes:
        """Serialize the router for storage in a binary column."""
        return np.vstack([self.weights, self.bias]).astype("<f8").tobytes()

    def log_chances(self, vectors: np.ndarray) -> np.ndarray:
        """Return, per unit vector, the log probability that a neighbour is in each partition."""
        logits = vectors @ self.weights + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def unit_vectors(table: pa.Table) -> np.ndarray:
    """Return `embedding` as an L2-normalized matrix. Requires one or more equal-length vectors."""
    matrix = np.asarray(pc.list_flatten(table["embedding"])).reshape(len(table), -1)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_router(vectors: np.ndarray, levels: int, seed: int = 0) -> Router:
    """Fit a router with `2 ** levels` partitions on a sample of unit vectors."""
    vectors = vectors.astype(np.float32)
    neighbours = neighbour_graph(vectors)
    partition_ids = balanced_partitions(vectors, neighbours, levels, seed)
    # Soft labels: the distribution of each vector and its neighbours over the partitions.
    neighbourhood_partitions = np.column_stack(
        [partition_ids, partition_ids[neighbours]]
    )
    labels = np.zeros((len(vectors), 2**levels), np.float32)
    np.add.at(
        labels,
        (np.arange(len(vectors))[:, None], neighbourhood_partitions),
        1 / neighbourhood_partitions.shape[1],
    )
    return _fit_softmax(vectors, labels)


def neighbour_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each unit vector's nearest neighbours, excluding itself."""
    k = min(GRAPH_NEIGHBOURS, len(vectors) - 1)
    neighbour_batches = []
    for start in range(0, len(vectors), _BATCH_ROWS):
        distances = -vectors[start : start + _BATCH_ROWS] @ vectors.T
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbour_batches.append(
            np.argpartition(distances, k - 1, axis=1)[:, :k].copy()
        )
    return np.vstack(neighbour_batches)


def balanced_partitions(
    vectors: np.ndarray,
    neighbours: np.ndarray,
    levels: int,
    seed: int = 0,
    n_iterations: int = 40,
) -> np.ndarray:
    """Return each node's partition ID after `levels` rounds of recursive bisection.

    Each bisection starts from a random projection. Averaging over edges moves it towards a sparse
    cut, and later iterations also propagate each node's side of the cut to its neighbours.
    Splitting at the median keeps the halves balanced throughout.
    """
    rng = np.random.default_rng(seed)
    n_nodes = len(vectors)
    edges = np.repeat(np.arange(n_nodes), neighbours.shape[1]), neighbours.ravel()
    src = np.concatenate(edges)
    dst = np.concatenate(edges[::-1])
    partition_ids = np.zeros(n_nodes, np.int64)
    for _ in range(levels):
        same_partition = partition_ids[src] == partition_ids[dst]
        src = src[same_partition]
        dst = dst[same_partition]
        degree = np.bincount(src, minlength=n_nodes)
        ranks = _centred_ranks(
            vectors @ rng.normal(size=vectors.shape[1]), partition_ids
        )
        for iteration in range(n_iterations):
            scores = ranks if iteration < n_iterations / 2 else np.sign(ranks) + ranks
            mean_scores = (scores + np.bincount(src, scores[dst], n_nodes)) / (
                degree + 1
            )
            ranks = _centred_ranks(mean_scores, partition_ids)
        partition_ids = 2 * partition_ids + (ranks > 0)
    return partition_ids


def _centred_ranks(values: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
    """Return each value's rank within its partition, scaled to (-0.5, 0.5)."""
    sizes = np.bincount(partition_ids)
    ranks = np.empty(len(partition_ids))
    ranks[np.lexsort((values, partition_ids))] = np.arange(len(partition_ids))
    return (ranks - (np.cumsum(sizes) - sizes)[partition_ids] + 0.5) / sizes[
        partition_ids
    ] - 0.5


def _fit_softmax(vectors: np.ndarray, labels: np.ndarray, n_steps: int = 100) -> Router:
    """Fit a softmax classifier on centred and scaled inputs, using Adam and cross-entropy loss."""
    mean = vectors.mean(axis=0)
    scale = float(vectors.std(axis=0).mean()) + 1e-6
    inputs = np.column_stack(
        [(vectors - mean) / scale, np.ones(len(vectors), np.float32)]
    )
    weights = np.zeros((inputs.shape[1], labels.shape[1]), np.float32)
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(1, n_steps + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad = (
            inputs.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - labels)
            / len(inputs)
        )
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.999 * moment2 + 0.001 * grad**2
        weights -= (
            0.05
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
    coefficients = weights[:-1].astype(float) / scale
    return Router(coefficients, weights[-1] - mean @ coefficients)
