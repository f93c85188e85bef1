"""Vocabulary divergence between the sources of each language, and their distinctive terms.

Each source assigns every term in its language a smoothed share p, in parts per billion. The
divergence of two sources is the sum of f = floor((p - q)^2 / (p + q)) over all terms. All
calculations use integer arithmetic.

Term counts are sparse, and all terms missing from a source have the same baseline share, its
`floor`. Each source is therefore first compared with the other sources' floors, which requires only
a histogram of its shares. A correction is then added for each term present in both sources. A
term's nonzero counts, ordered by source, form a path in a frequent-pattern tree (FP-tree). Paths
with a common prefix share nodes, so each correction is computed once per node-ancestor pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    call_function,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    stack,
    struct,
    when,
    zeroifnull,
)

from afterclinic.llm.support.columns import empty_if_null
from afterclinic.llm.support.hashing import run_starts
from afterclinic.llm.support.pattern_tree import PatternTree
from afterclinic.llm.support.skew import join_salted
from afterclinic.llm.support.tables import shuffle_partitions, store
from afterclinic.llm.support.term_counts import count_terms

TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
SHARE_SCALE = 10**9

_GROUP_KEY = ["lang", "source"]
_CORRECTION_SCHEMA = "lang string, low long, high long, value long"


@dataclass(frozen=True)
class SourceProfiles:
    """Materialized term shares for a corpus, as returned by `profile_sources`.

    Attributes:
        groups: One row per `lang` and `source`, with its index (`number`) among the language's
            `sources`, its baseline share (`floor`), and its count of `missing` vocabulary terms.
        shares: One row per group and observed `term`, with the term's share in the group (`p`)
            and in the language (`q`).
    """

    groups: DataFrame
    shares: DataFrame

    def telling_terms(self, top_k: int = 10) -> DataFrame:
        """Return each group's `top_k` most overrepresented terms relative to its language.

        Returns:
            `lang`, `source`, `term`, its divergence contribution f as `value`, and a 1-based
            `rank`. Ties are broken by term in UTF-8 order. Groups with no such terms are omitted.
        """
        p, q = col("p"), col("q")
        scores = self.shares.filter(p > q).select(
            *_GROUP_KEY, "term", _divergence_term(p, q).alias("value")
        )
        return _with_rank(scores, "term").filter(col("rank") <= top_k)

    def pair_divergences(self, sources_per_band: int = 128) -> DataFrame:
        """Compute each group's divergence from every other source in the same language.

        Args:
            sources_per_band: Sources are split into bands of this size, with separate trees for
                each pair of bands. This bounds the path length and the size of each task's sum
                matrix without affecting the results.

        Returns:
            `lang`, `source`, `other`, `value`, and a 1-based `rank` by descending divergence. Ties
            are broken by `other` in UTF-8 order. All values are 0 for a language with no terms.
            Languages with a single source are omitted.
        """
        contributions = self._against_floors().unionByName(
            self._corrections(sources_per_band)
        )
        pairs = contributions.groupBy("lang", "low", "high").agg(
            F.sum("value").alias("value")
        )
        both_orders = stack(lit(2), "low", "high", "high", "low").alias(
            "number", "partner"
        )
        source_names = self.groups.select("lang", "number", "source")
        joined = pairs.select("lang", "value", both_orders).join(
            source_names, ["lang", "number"]
        )
        joined = joined.join(
            source_names.toDF("lang", "partner", "other"), ["lang", "partner"]
        )
        return _with_rank(joined.select(*_GROUP_KEY, "other", "value"), "other")

    def _against_floors(self) -> DataFrame:
        """Compute each pair's baseline contributions, assuming its sources share no terms."""
        source_cols = ["lang", "number", "floor"]
        share_counts = self.shares.groupBy(*source_cols, "p").agg(
            F.count("*").alias("terms")
        )
        histograms = share_counts.union(
            self.groups.select(*source_cols, "floor", "missing")
        )

        # The input is small but fans out in the join, so salt by source to use all partitions.
        num_partitions = shuffle_partitions(self.groups.sparkSession)
        salted = histograms.withColumn("salt", col("number") % num_partitions)
        salts = explode(sequence(lit(0), least("sources", lit(num_partitions)) - 1))
        floors = self.groups.select(*source_cols, salts).toDF(
            "lang", "partner", "q", "salt"
        )
        joined = salted.repartition(num_partitions, "lang", "salt").join(
            floors, ["lang", "salt"]
        )

        # Subtract the floor-to-floor divergence on one side to avoid counting it twice per term.
        q = col("q")
        is_high = col("number") > col("partner")
        contribution = _divergence_term(col("p"), q) - when(
            is_high, _divergence_term(col("floor"), q)
        ).otherwise(0)
        return joined.filter("number != partner").select(
            "lang",
            least("number", "partner").alias("low"),
            greatest("number", "partner").alias("high"),
            (col("terms") * contribution).alias("value"),
        )

    def _corrections(self, sources_per_band: int) -> DataFrame:
        """Compute corrections to the baseline for terms present in both sources of a pair."""
        band = _floor_divide(col("number"), lit(sources_per_band)).alias("band")
        items = sort_array(collect_list(struct("number", "p", "floor"))).alias("items")
        subpaths = self.shares.groupBy("lang", "term", band).agg(items)
        left, right = (
            subpaths.toDF("lang", "term", side, f"{side}_items")
            for side in ("near", "far")
        )
        band_pairs = left.join(right, ["lang", "term"]).filter(
            col("near") <= col("far")
        )

        path = array_union("near_items", "far_items").alias("path")
        paths = band_pairs.groupBy("lang", "near", "far", path).agg(
            F.count("*").alias("terms")
        )
        # Range partitioning balances the load and colocates a tile's paths by their first item.
        tile_key = ("lang", "near", "far")
        head = col("path")[0]
        partitioned = paths.repartitionByRange(
            *tile_key, head["number"], head["p"], F.hash("path")
        )
        sorted_paths = partitioned.sortWithinPartitions(*tile_key, "path")
        return sorted_paths.mapInArrow(
            partial(_compute_batch_corrections, sources_per_band), _CORRECTION_SCHEMA
        )


def profile_sources(
    docs: DataFrame, min_documents: int = 10, smoothing: int = 2
) -> SourceProfiles:
    """Compute smoothed term shares by `lang` and `source`, without truncating any text.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A null text,
    language or source is treated as an empty string. Groups with no terms are included, and
    duplicate rows are counted. Other columns are ignored. Empty input produces empty results.

    Args:
        min_documents: Minimum document frequency for a term to be in a language's vocabulary.
        smoothing: Additive smoothing constant. Given vocabulary size V and N in-vocabulary
            occurrences in a group or language, a term that occurs `count` times has the share
            1 + floor(SHARE_SCALE * (count + smoothing) / (N + smoothing * V)).
    """
    if smoothing < 1:
        raise ValueError("smoothing must be at least 1")
    texts = docs.select(
        *[empty_if_null(name).alias(name) for name in (*_GROUP_KEY, "text")]
    )
    # Each window partition has at most one row per source.
    term_window = Window.partitionBy("lang", "term")
    counts = store(count_terms(texts, _GROUP_KEY)).select(
        *_GROUP_KEY,
        "term",
        "count",
        F.sum("count").over(term_window).alias("lang_count"),
        F.sum("documents").over(term_window).alias("documents"),
        (col("source") == F.min("source").over(term_window)).alias("is_first"),
    )
    vocab_counts = store(
        counts.filter(col("documents") >= min_documents).drop("documents")
    )

    def compute_share(count: Column, total_col: str) -> Column:
        numerator = (count + smoothing).cast("decimal(19, 0)") * SHARE_SCALE
        denominator = greatest(col(total_col) + smoothing * col("vocabulary"), lit(1))
        return 1 + _floor_divide(numerator, denominator)

    groups = _group_totals(
        texts.select(_GROUP_KEY).unionByName(vocab_counts, allowMissingColumns=True)
    )
    groups = store(groups.withColumn("floor", compute_share(lit(0), "total")))
    shares = join_salted(vocab_counts, groups, _GROUP_KEY, "term").select(
        *_GROUP_KEY,
        "number",
        "floor",
        "term",
        compute_share(col("count"), "total").alias("p"),
        compute_share(col("lang_count"), "lang_total").alias("q"),
    )
    return SourceProfiles(groups, store(shares))


def _group_totals(counts: DataFrame) -> DataFrame:
    """Compute group and language totals, numbering sources in FP-tree order (most terms first)."""
    groups = counts.groupBy(_GROUP_KEY).agg(
        zeroifnull(F.sum("count")).alias("total"),
        F.count("term").alias("terms"),
        count_if("is_first").alias("first_terms"),
    )
    lang_window = Window.partitionBy("lang")
    vocab_size = F.sum("first_terms").over(lang_window)
    source_rank = row_number().over(lang_window.orderBy(desc("terms"), "source"))
    return groups.select(
        *_GROUP_KEY,
        (source_rank - 1).cast("long").alias("number"),
        F.count("*").over(lang_window).alias("sources"),
        "total",
        F.sum("total").over(lang_window).alias("lang_total"),
        vocab_size.alias("vocabulary"),
        (vocab_size - col("terms")).alias("missing"),
    )


def _compute_batch_corrections(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield corrections from one FP-tree per tile (language and band pair) in each batch."""
    for batch in batches:
        tile_key = (
            batch["lang"].dictionary_encode().indices,
            batch["near"],
            batch["far"],
        )
        starts = run_starts(*[column.to_numpy() for column in tile_key])
        for start, end in pairwise([*starts, len(batch)]):
            yield _compute_tile_corrections(width, batch[start:end])


def _compute_tile_corrections(width: int, paths: pa.RecordBatch) -> pa.RecordBatch:
    lang, low_band, high_band = (
        paths[name][0].as_py() for name in ("lang", "near", "far")
    )
    items = np.column_stack(
        [field.to_numpy() for field in paths["path"].flatten().flatten()]
    )
    lengths = pc.list_value_length(paths["path"]).to_numpy()
    tree = PatternTree.of(items, lengths, paths["terms"].to_numpy())
    source_index, share, floor = tree.items.T
    band, offset = np.divmod(source_index, width)

    def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    sums = np.zeros((width, width), np.int64)
    for low, high in tree.ancestor_pairs():
        # A path spanning two bands also contains within-band pairs, which belong to other tiles.
        in_tile = (band[low] == low_band) & (band[high] == high_band)
        low, high = low[in_tile], high[in_tile]
        p, p_floor, q, q_floor = share[low], floor[low], share[high], floor[high]
        correction = (
            divergence(p, q)
            - divergence(p, q_floor)
            - divergence(p_floor, q)
            + divergence(p_floor, q_floor)
        )
        np.add.at(sums, (offset[low], offset[high]), tree.weights[high] * correction)
    low, high = np.nonzero(sums)
    columns = (
        pa.repeat(lang, len(low)),
        low_band * width + low,
        high_band * width + high,
        sums[low, high],
    )
    return pa.record_batch(list(columns), ["lang", "low", "high", "value"])


def _floor_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _divergence_term(p: Column, q: Column) -> Column:
    return _floor_divide((p - q) * (p - q), p + q)


def _with_rank(df: DataFrame, tiebreak_col: str) -> DataFrame:
    rank_window = Window.partitionBy(_GROUP_KEY).orderBy(desc("value"), tiebreak_col)
    return df.withColumn("rank", row_number().over(rank_window))
