"""A tree of learned partitions that grows with the table to keep its leaves small.

Each vector dimension has its own root. An oversized partition is split by training a router on a
bounded sample of its vectors in a single task, then routing all its vectors to the children.
Routers are stored as table rows and cogrouped with vectors or queries in salted groups of bounded
size.

A partition id consists of the vector dimension and two hexadecimal digits per tree level.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    format_string,
    greatest,
    left,
    length,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from afterclinic.llm.routing import Router, fit_router, unit_vectors
from afterclinic.llm.support.tables import store
from afterclinic.operators.joins import join_lookup

_SAMPLE_PER_PARTITION = 16
_MAX_CHILDREN = 256
# A partition is split once it exceeds this multiple of the target leaf size.
_OVERSIZE_FACTOR = 4
# A child with more than this fraction of its parent's vectors is inseparable and not split again.
_UNSPLIT_FRACTION = 0.9
# Each vector counts as at least this many components, which bounds the rows per salted group.
_MIN_VALUES = 32

_VECTOR_SCHEMA = (
    "vec_id long, embedding array<double>, surplus boolean, partition string"
)
_PROBE_SCHEMA = "vec_id long, partition string, log_chance double, size long"


@dataclass(frozen=True)
class PartitionTree:
    """The `routers` of all split partitions, with their `level` and their children's `sizes`."""

    routers: DataFrame
    levels: int
    block_values: int

    def visits(
        self, queries: DataFrame, beam: int, probes: int, at_least: int
    ) -> DataFrame:
        """Find the `probes` most probable leaves for each query using beam search.

        Args:
            beam: The number of partitions kept per query at each level before the last.
            at_least: The minimum number of vectors to cover, probing extra partitions if needed.

        Returns:
            The query's `vec_id`, the leaf `partition`, and its one-based probe rank as `turn`.
        """
        prob_window = Window.partitionBy("vec_id").orderBy(
            desc("log_chance"), "partition"
        )
        probe_rank = row_number().over(prob_window)
        preceding_size = F.sum("size").over(prob_window) - col("size")
        initial_cols = {"log_chance": lit(0.0), "size": lit(at_least), "turn": lit(1)}
        frontier = queries.select("vec_id", root_partition()).withColumns(initial_cols)
        for level in range(self.levels):
            width = beam if level + 1 < self.levels else probes
            routers = self.routers.where(col("level") == level)
            cogrouped = _cogroup_with_routers(
                frontier.join(queries, "vec_id"), routers, self.block_values
            )
            routed_df = cogrouped.applyInArrow(
                partial(_route_queries, max(width, at_least)), _PROBE_SCHEMA
            )
            candidates = routed_df.unionByName(
                _filter_leaf_rows(frontier, routers).select(routed_df.columns)
            )
            candidates = candidates.withColumns(
                {"turn": probe_rank, "before": preceding_size}
            )
            frontier = store(
                candidates.where((col("turn") <= width) | (col("before") < at_least))
            )
        return frontier.select("vec_id", "partition", "turn")


def build_tree(
    vectors: DataFrame, leaf_size: float, sample_size: int, block_values: int, seed: int
) -> tuple[PartitionTree, DataFrame]:
    """Return a tree built over materialised vectors, and the vectors with their leaf `partition`."""
    active_df = store(flag_excess_duplicates(vectors, 1).select("*", root_partition()))
    leaf_dfs = []
    levels = []
    # Identical vectors cannot be separated, so they count once when deciding what and how to split.
    count_exprs = count("*").alias("size"), count_if(~col("surplus")).alias("count")
    sizes = active_df.groupBy("partition").agg(*count_exprs)
    parent = left("partition", length("partition") - 2)
    while True:
        oversized_df = store(sizes.where(col("count") > _OVERSIZE_FACTOR * leaf_size))
        routers = store(
            _fit_routers(active_df, oversized_df, leaf_size, sample_size, seed)
        )
        if not routers.count():
            break
        leaf_dfs.append(_filter_leaf_rows(active_df, routers))
        active_df = store(
            _cogroup_with_routers(active_df, routers, block_values).applyInArrow(
                _route_vectors, _VECTOR_SCHEMA
            )
        )
        sizes = store(active_df.groupBy("partition").agg(*count_exprs))
        child_sizes = map_from_entries(collect_list(struct("partition", "size"))).alias(
            "sizes"
        )
        sizes_by_parent = (
            sizes.groupBy(parent.alias("parent"))
            .agg(child_sizes)
            .toDF("partition", "sizes")
        )
        levels.append(
            routers.join(sizes_by_parent, "partition").withColumn(
                "level", lit(len(levels))
            )
        )
        fraction = col("count") / F.sum("count").over(Window.partitionBy(parent))
        sizes = sizes.withColumn("share", fraction).where(
            col("share") <= _UNSPLIT_FRACTION
        )

    all_routers = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), levels, routers
    )
    indexed_df = store(
        reduce(DataFrame.unionByName, leaf_dfs, active_df).drop("surplus")
    )
    return PartitionTree(store(all_routers), len(levels), block_values), indexed_df


def flag_excess_duplicates(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Flag materialised vectors as `surplus` if they have `max_copies` duplicates with lower ids."""
    hashes = [xxhash64(lit(salt), "embedding").alias(salt) for salt in "ab"]
    hashed_df = vectors.withColumn("digest", struct(*hashes))
    # Spark applies the rank limit within each task, before the shuffle.
    rank = (
        row_number().over(Window.partitionBy("digest").orderBy("vec_id")).alias("rank")
    )
    ranked_df = hashed_df.select("digest", "vec_id", rank).where(
        col("rank") == max_copies + 1
    )
    cutoffs = store(ranked_df.select("digest", col("vec_id").alias("first_surplus")))
    is_excess = coalesce(col("vec_id") >= col("first_surplus"), lit(False)).alias(
        "surplus"
    )
    return join_lookup(hashed_df, cutoffs, "digest", "left").select(
        *vectors.columns, is_excess
    )


def root_partition() -> Column:
    """Return the root `partition` id for the row's embedding dimension."""
    return format_string("%d:00", size("embedding")).alias("partition")


def is_held_out() -> Column:
    """Return true for the quarter of vectors held out from router training for validation."""
    return pmod(F.hash("vec_id"), lit(4)) == 0


def salt_count(block_values: int) -> Column:
    """Return an aggregate for the number of salts giving about `block_values` components each."""
    return ceil(F.sum(greatest(size("embedding"), lit(_MIN_VALUES))) / block_values)


def assign_salt(num_salts_col: str) -> Column:
    """Hash each vector to a salt in the range [0, `num_salts_col`)."""
    return pmod(xxhash64("vec_id", "embedding"), col(num_salts_col))


def explode_salts(num_salts_col: str) -> Column:
    """Replicate the row once per salt in the range [0, `num_salts_col`)."""
    return explode(sequence(lit(0), col(num_salts_col) - 1))


def _fit_routers(
    vectors: DataFrame,
    oversized_df: DataFrame,
    leaf_size: float,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Fit a `router` for each oversized `partition` that has enough distinct vectors."""

    def get_max_depth(num_samples: int) -> int:
        return int(
            math.log2(np.clip(num_samples / _SAMPLE_PER_PARTITION, 1, _MAX_CHILDREN))
        )

    def fit_partition_router(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")[:sample_size]
        sample = np.unique(unit_vectors(table).astype(np.float32), axis=0)
        estimated_distinct = table["count"][0].as_py() * len(sample) / len(table)
        required_depth = round(math.log2(max(estimated_distinct / leaf_size, 1)))
        # If one router cannot cover the required binary split depth, spread it evenly over levels.
        num_levels = max(-(-required_depth // get_max_depth(sample_size)), 1)
        depth = min(required_depth // num_levels, get_max_depth(len(sample)))
        routers = [fit_router(sample, depth, seed).to_bytes()] if depth else []
        partition_ids = table["partition"][: len(routers)]
        return pa.table(
            {"partition": partition_ids, "router": pa.array(routers, pa.binary())}
        )

    if not get_max_depth(sample_size):
        raise ValueError(f"sample_size must be at least {2 * _SAMPLE_PER_PARTITION}")
    eligible_df = vectors.where(~col("surplus") & ~is_held_out())
    counted_df = join_lookup(eligible_df, oversized_df, "partition")
    hashed_df = counted_df.withColumn(
        "draw", xxhash64(lit(seed), "vec_id", "embedding") / 2.0**64
    )
    sampled_df = hashed_df.where(col("draw") + 0.5 <= 2 * sample_size / col("count"))
    return sampled_df.groupBy("partition").applyInArrow(
        fit_partition_router, "partition string, router binary"
    )


def _filter_leaf_rows(df: DataFrame, routers: DataFrame) -> DataFrame:
    return join_lookup(df, routers.select("partition"), "partition", "left_anti")


def _cogroup_with_routers(
    df: DataFrame, routers: DataFrame, block_values: int
) -> PandasCogroupedOps:
    """Salt the rows of partitions that have a router, and cogroup each salt with that router."""
    salt_counts = df.groupBy("partition").agg(salt_count(block_values).alias("pieces"))
    salt_counts = store(salt_counts.join(routers, "partition", "left_semi"))
    salted_rows = join_lookup(df, salt_counts, "partition").withColumn(
        "piece", assign_salt("pieces")
    )
    replicated_routers = routers.join(salt_counts, "partition").withColumn(
        "piece", explode_salts("pieces")
    )
    salted_rows, replicated_routers = (
        side.drop("pieces").groupBy("partition", "piece")
        for side in (salted_rows, replicated_routers)
    )
    return salted_rows.cogroup(replicated_routers)


def _route_vectors(vectors: pa.Table, router: pa.Table) -> pa.Table:
    """Assign each vector to its most probable child partition."""
    child_ids, log_probs = _predict_child_log_probs(router, vectors)
    assignments = child_ids.take(log_probs.argmax(axis=1))
    return vectors.select(["vec_id", "embedding", "surplus"]).append_column(
        "partition", assignments
    )


def _route_queries(width: int, queries: pa.Table, router: pa.Table) -> pa.Table:
    """Route each query to its `width` most probable non-empty child partitions."""
    child_ids, log_probs = _predict_child_log_probs(router, queries)
    size_by_child = dict(router["sizes"][0].as_py())
    sizes = np.array(
        [size_by_child.get(child_id, 0) for child_id in child_ids.to_pylist()]
    )
    non_empty_idx = np.flatnonzero(sizes)
    top_children = non_empty_idx[
        np.argsort(-log_probs[:, non_empty_idx], axis=1, kind="stable")[:, :width]
    ]
    query_idx = np.repeat(np.arange(len(queries)), top_children.shape[1])
    child_idx = top_children.ravel()
    return pa.table(
        {
            "vec_id": queries["vec_id"].take(query_idx),
            "partition": child_ids.take(child_idx),
            "log_chance": queries["log_chance"].to_numpy()[query_idx]
            + log_probs[query_idx, child_idx],
            "size": sizes[child_idx],
        }
    )


def _predict_child_log_probs(
    router: pa.Table, vectors: pa.Table
) -> tuple[pa.Array, np.ndarray]:
    """Return a router's child partition ids and each vector's log probability for each child."""
    embeddings = unit_vectors(vectors)
    parent = router["partition"][0].as_py()
    log_probs = Router.from_bytes(
        router["router"][0].as_py(), embeddings.shape[1]
    ).log_chances(embeddings)
    return (
        pa.array([f"{parent}{child:02x}" for child in range(log_probs.shape[1])]),
        log_probs,
    )
