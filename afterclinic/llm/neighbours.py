"""Approximate nearest neighbour search by cosine similarity, using learned partitions.

Each vector is assigned to its most probable partition, a leaf of a tree that grows with the table.
A query probes its most probable partitions, and all vectors in them are ranked exactly. The number
of probes needed depends on the data, so it is calibrated against brute-force search.

Vectors are rows with a `vec_id` and an `embedding`. Rows are dropped if the id is null or the
embedding is null, empty, all zeros, or has null or non-finite components. Vectors of any dimension
are indexed, and compared only with those of the same dimension. Rows are deduplicated, and other
columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    dense_rank,
    desc,
    exists,
    forall,
    isnotnull,
    left,
    length,
)
from pyspark.sql.pandas.types import from_arrow_schema

from afterclinic.llm.partition_tree import (
    PartitionTree,
    explode_salts,
    build_tree,
    is_held_out,
    assign_salt,
    salt_count,
    root_partition,
    flag_excess_duplicates,
)
from afterclinic.llm.routing import unit_vectors
from afterclinic.llm.support.hashing import expand_ranges
from afterclinic.llm.support.skew import seeded_sample
from afterclinic.llm.support.tables import read_json, store, write_json
from afterclinic.operators.joins import join_lookup

_INITIAL_BEAM_WIDTH = 64
_BATCH_ROWS = 128
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Rounding error in matrix products varies between rows, but stays well below this tolerance.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PartitionIndex:
    """Materialised `vectors` with their `partition`, and the `tree` that routes queries to them.

    Attributes:
        beam: The number of partitions a query keeps at each level while descending the tree.
        probes: The number of leaf partitions searched per query.
        recall: The fraction of the validation queries' true neighbours in their probed partitions.
    """

    vectors: DataFrame
    tree: PartitionTree
    beam: int = _INITIAL_BEAM_WIDTH
    probes: int = _INITIAL_BEAM_WIDTH
    recall: float = 1.0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PartitionIndex:
        """Load an index written by `save` in this or another Spark application."""
        settings = read_json(spark, f"{path}/settings")
        vectors, routers = (
            spark.read.parquet(f"{path}/{name}") for name in ("vectors", "routers")
        )
        return cls(vectors, PartitionTree(routers, **settings.pop("tree")), **settings)

    def save(self, path: str) -> None:
        """Save to a new directory. Settings are written last so a partial index cannot be loaded."""
        store(self.vectors, f"{path}/vectors")
        store(self.tree.routers, f"{path}/routers")
        tree = {"levels": self.tree.levels, "block_values": self.tree.block_values}
        settings = {
            "tree": tree,
            "beam": self.beam,
            "probes": self.probes,
            "recall": self.recall,
        }
        write_json(self.vectors.sparkSession, f"{path}/settings", settings)

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Find up to `k` approximate nearest neighbours per query, excluding the query's own id.

        Returns:
            `query_id`, a one-based `rank`, `vec_id` and `score` (double-precision cosine
            similarity). Ties are broken by the smaller id. The result is empty if there are no
            queries or no vectors.
        """
        queries = _filter_valid_vectors(queries)
        visits = self.tree.visits(queries, self.beam, self.probes, at_least=k + 1)
        return self._nearest(self.vectors, queries, visits, k)

    def exact_search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Run a brute-force `search`, comparing every query with every vector in blocks."""
        queries = _filter_valid_vectors(queries)
        root_vectors = self.vectors.withColumn("partition", root_partition())
        return self._nearest(
            root_vectors, queries, queries.select("vec_id", root_partition()), k
        )

    def _nearest(
        self, stored: DataFrame, queries: DataFrame, visits: DataFrame, k: int
    ) -> DataFrame:
        """Return the top `k` matches for each query within its probed partitions.

        A query is shuffled once per probed `shelf`, a group of up to 16 sibling partitions. To
        bound task size, large groups are salted: vectors by `slice` and queries by `block`. Among
        identical vectors, only the first `k` other than the query can win the tie-break, so the
        rest are filtered out up front.
        """
        stored = (
            flag_excess_duplicates(stored, k + 1).where(~col("surplus")).drop("surplus")
        )
        partition_group = left("partition", length("partition") - 1).alias("shelf")
        visits = visits.groupBy("vec_id", partition_group).agg(
            collect_set("partition").alias("partitions")
        )
        visits, stored = visits.join(queries, "vec_id"), stored.select(
            "*", partition_group
        )
        vector_salt_counts, query_salt_counts = (
            df.groupBy("shelf").agg(salt_count(self.tree.block_values).alias(name))
            for df, name in ((stored, "slices"), (visits, "blocks"))
        )
        salt_counts = store(vector_salt_counts.join(query_salt_counts, "shelf"))
        stored = join_lookup(stored, salt_counts, "shelf").withColumn(
            "slice", assign_salt("slices")
        )
        visits = join_lookup(visits, salt_counts, "shelf").withColumn(
            "block", assign_salt("blocks")
        )
        stored = stored.withColumn("block", explode_salts("blocks")).drop(
            "slices", "blocks"
        )
        visits = visits.withColumn("slice", explode_salts("slices")).drop(
            "slices", "blocks"
        )
        group_cols = "shelf", "slice", "block"
        cogrouped = visits.groupBy(*group_cols).cogroup(stored.groupBy(*group_cols))
        matches = cogrouped.applyInArrow(
            partial(_search_partitions, k), from_arrow_schema(_MATCH_SCHEMA)
        )

        score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked_df = matches.withColumn("rank", dense_rank().over(score_window))
        top_k_df = ranked_df.where(col("rank") <= k).dropDuplicates(
            ["query_id", "rank"]
        )
        return top_k_df.select("query_id", "rank", "vec_id", "score")


def build_index(
    vectors: DataFrame,
    target_recall: float = 0.96,
    k: int = 5,
    partition_size: int = 256,
    sample_size: int = 10_000,
    trial_queries: int = 500,
    block_values: int = 2**20,
    seed: int = 0,
) -> PartitionIndex:
    """Index the vectors and calibrate the number of probes.

    Args:
        target_recall: The required recall at `k` on the validation queries.
        partition_size: The approximate number of vectors per partition, capped at the square root
            of the vector count.
        sample_size: The maximum size of the seeded sample used to train each router.
        trial_queries: The maximum number of validation queries. They are held out from all training
            samples, and their true neighbours are found by brute force over all vectors.
        block_values: The approximate number of vector components per side of a task's comparison.
    """
    valid_df = _filter_valid_vectors(vectors)
    leaf_size = min(partition_size, math.sqrt(valid_df.count()))
    tree, indexed_df = build_tree(valid_df, leaf_size, sample_size, block_values, seed)
    validation_queries = seeded_sample(
        valid_df.where(is_held_out()), trial_queries, seed, "vec_id"
    )
    return _calibrate_probes(
        PartitionIndex(indexed_df, tree), store(validation_queries), k, target_recall
    )


def _calibrate_probes(
    index: PartitionIndex, queries: DataFrame, k: int, target_recall: float
) -> PartitionIndex:
    """Tune the beam width and probe count to reach the target recall on the validation queries."""
    ground_truth = index.vectors.join(
        broadcast(index.exact_search(queries, k)), "vec_id"
    )
    ground_truth = store(
        ground_truth.select(col("query_id").alias("vec_id"), "partition")
    )
    beam = index.beam
    while True:
        visits = index.tree.visits(queries, beam, beam, at_least=k + 1)
        rank_rows = (
            ground_truth.join(visits, ["vec_id", "partition"], "left")
            .select("turn")
            .collect()
        )
        if not rank_rows:
            return index
        probe_ranks = np.array([rank or math.inf for (rank,) in rank_rows])
        if (
            probes := np.quantile(probe_ranks, target_recall, method="higher")
        ) < math.inf:
            recall = float(np.mean(probe_ranks <= probes))
            return replace(index, beam=beam, probes=int(probes), recall=recall)
        beam *= 4


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: isnotnull(x) & (F.abs(x) < math.inf))
    valid_df = df.where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )
    return store(valid_df.distinct())


def _search_partitions(k: int, queries: pa.Table, stored: pa.Table) -> pa.Table:
    """Rank each partition's vectors for the queries that probe it."""
    probe_lists = queries["partitions"].combine_chunks()
    results = [_MATCH_SCHEMA.empty_table()]
    query_idx = pc.list_parent_indices(probe_lists)
    probed_partitions = probe_lists.flatten()
    for partition in probed_partitions.unique():
        if len(
            partition_vectors := stored.filter(pc.equal(stored["partition"], partition))
        ):
            partition_queries = queries.take(
                query_idx.filter(pc.equal(probed_partitions, partition))
            )
            results.append(_rerank(k, partition_queries, partition_vectors))
    return pa.concat_tables(results).combine_chunks()


def _rerank(k: int, queries: pa.Table, stored: pa.Table) -> pa.Table:
    """Return each query's `k` nearest vectors in `stored` by exact cosine similarity."""
    vec_ids = stored["vec_id"].to_numpy()
    embeddings = unit_vectors(stored)
    results = []
    for start in range(0, len(queries), _BATCH_ROWS):
        batch = queries.slice(start, _BATCH_ROWS)
        query_ids = batch["vec_id"].to_numpy()
        query_embeddings = unit_vectors(batch)
        approx_scores = np.where(
            query_ids[:, None] == vec_ids, -np.inf, query_embeddings @ embeddings.T
        )
        kth_scores = np.partition(approx_scores, -min(k, len(vec_ids)), axis=1)[
            :, [-min(k, len(vec_ids))]
        ]
        query_idx, match_idx = np.nonzero(
            np.isfinite(approx_scores)
            & (approx_scores >= kth_scores - _ROUNDING_TOLERANCE)
        )
        scores = _cosine_similarities(
            query_embeddings, embeddings, np.stack([query_idx, match_idx])
        )
        order = np.lexsort((vec_ids[match_idx], -scores, query_idx))
        _, rank = expand_ranges(
            np.zeros(len(batch), int), np.bincount(query_idx, minlength=len(batch))
        )
        top_k = order[rank < k]
        results.append(
            (query_ids[query_idx[top_k]], vec_ids[match_idx[top_k]], scores[top_k])
        )
    return pa.table(list(map(np.concatenate, zip(*results))), schema=_MATCH_SCHEMA)


def _cosine_similarities(
    query_embeddings: np.ndarray, embeddings: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Score index pairs in chunks to bound memory, since all near-duplicates of a vector may tie."""
    chunks = np.array_split(pairs, 1 + pairs.shape[1] // len(embeddings), axis=1)
    return np.concatenate(
        [(query_embeddings[i] * embeddings[j]).sum(axis=1) for i, j in chunks]
    )
