"""Connected components of a graph in which each node has at most one outgoing edge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, struct, when

from afterclinic.operators.joins import join_lookup
from afterclinic.sources.workspace import materialize


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Label each `node` with the `root` that identifies its connected component.

    Each node has one row, whose `next` may be null or refer to a missing node. Every component ends
    in exactly one terminal node or cycle. Its root is that terminal node, or the smallest node in
    that cycle.

    Uses pointer jumping: each iteration replaces a node's pointer with its successor's, doubling
    the distance covered, so the iteration count is logarithmic in the longest chain. Each node
    tracks the last and the smallest node on its path. A cycle is detected when the successor's path
    has the same smallest node.
    """
    state = edges.select(
        "node",
        "next",
        col("node").alias("last"),
        col("node").alias("lowest"),
        when(col("next").isNull(), col("node")).alias("root"),
    )
    while True:
        state = materialize(_pointer_jump(state))
        if state.filter(col("root").isNull()).isEmpty():
            return state.select("node", "root")


def _pointer_jump(state: DataFrame) -> DataFrame:
    successors = state.select(
        col("node").alias("next"),
        struct("next", "last", "lowest", "root").alias("ahead"),
    )
    root = (
        when(col("ahead").isNull(), col("last"))
        .when(col("ahead.lowest") == col("lowest"), col("lowest"))
        .otherwise(col("ahead.root"))
    )
    updated = join_lookup(
        state.filter(col("root").isNull()), successors, "next", "left"
    ).select(
        "node",
        "ahead.next",
        "ahead.last",
        least("lowest", "ahead.lowest").alias("lowest"),
        root.alias("root"),
    )
    return state.filter(col("root").isNotNull()).unionByName(updated)
