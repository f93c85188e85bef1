"""Connected components of a graph of any size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from afterclinic.llm.support.skew import join_salted
from afterclinic.llm.support.tables import store

EDGE_SCHEMA = "node long, label long"
EDGE_BATCH_SIZE = 2**21


def connected_components(
    edges: DataFrame, edges_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return each non-root `node` with its component's root, the minimum node ID, as `label`.

    Two steps alternate until the graph consists of disjoint stars: each task contracts its
    partition of the edges, then pointer jumping replaces each node's label with that label's own
    label, which halves the remaining path lengths.

    Args:
        edges_at_once: The number of edges a task reads before contracting them. This bounds task
            memory regardless of partition size or node degree.
    """
    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node")
        stars = store(
            sorted_edges.mapInArrow(
                partial(_contract_edge_batches, edges_at_once), EDGE_SCHEMA
            )
        )
        if _are_disjoint(stars):
            return stars.distinct()
        parent_labels = (
            stars.groupBy("node").agg(F.min("label")).toDF("label", "onward")
        )
        joined = join_salted(stars, parent_labels, ["label"], "node", "left")
        edges = joined.select("node", coalesce("onward", "label").alias("label"))


def _are_disjoint(stars: DataFrame) -> bool:
    roots = stars.select(col("label").alias("node"), "label")
    has_multiple_labels = (F.min("label") < F.max("label")).alias("torn")
    return (
        stars.union(roots)
        .groupBy("node")
        .agg(has_multiple_labels)
        .filter("torn")
        .count()
        == 0
    )


def _contract_edge_batches(
    at_once: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract edges in batches. Input must be sorted by node so that all a node's edges merge."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["label"].to_numpy()]))
        num_edges += len(batch)
        if len(batch) and num_edges >= at_once:
            stars = _contract(np.hstack(buffer))
            # Keep the last node buffered, since its edges may continue in the next batch.
            is_last_node = stars[0] == buffer[-1][0, -1]
            buffer, num_edges = [stars[:, is_last_node]], 0
            yield pa.record_batch(list(stars[:, ~is_last_node]), ["node", "label"])
    if buffer:
        yield pa.record_batch(list(_contract(np.hstack(buffer))), ["node", "label"])


def _contract(ends: np.ndarray) -> np.ndarray:
    nodes, edges = np.unique(ends, return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = parents != np.arange(len(nodes))
    return np.stack([nodes[is_leaf], nodes[parents[is_leaf]]])
