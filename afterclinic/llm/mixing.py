"""Mix sources by weight, sampling whole documents to match each source's target word count.

Documents are counted by source and exact size. Each source is first repeated in full as many times
as fits its target. For the remaining budget, a bounded knapsack over the counts determines how many
documents of each size get an extra copy, and a seeded ordering selects them. For any budget, no
other selection gets closer to the target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    isnull,
    least,
    lit,
    sequence,
    try_element_at,
    when,
    zeroifnull,
)

from afterclinic.llm.support.columns import (
    group_key,
    empty_if_null,
    restore_input_columns,
    prefix_input_columns,
    word_count,
)
from afterclinic.llm.support.skew import (
    with_offsets,
    with_random_buckets,
    with_row_numbers,
)
from afterclinic.llm.support.subset_sum import find_nearest_subset_sum
from afterclinic.llm.support.tables import store
from afterclinic.operators.ranks import with_ranks

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count in the mix. Deterministic regardless of partitioning.

    Args:
        weights: A mapping from source name to weight, where unlisted sources get 0; or a sequence
            of weights assigned round-robin to the sources in code point order, nulls last.
        share: The size of the mix as a multiple of the total input word count.
        max_repeats: The maximum number of copies per document. Targets are capped at this multiple
            of the source's size, and the excess is redistributed to the other sources by weight.

    Returns:
        Every input row with its `size` (word count of the full text), its source's `source_size`
        and `target`, its number of `copies` in the mix, and their total word count as `taken`.
        These overwrite input columns of the same name; other columns pass through. A null source
        forms its own group. Null and empty texts have size 0 and are never selected. Rows with null
        or duplicate ids are counted individually, and empty input returns no rows. If two totals
        are equally close to a target, the smaller is chosen.
    """
    source = col("given_source")
    size = word_count(empty_if_null("given_text"))
    sized_df = prefix_input_columns(docs).withColumns(
        {"key": group_key(source), "source": source, "size": size}
    )
    salted_df = with_random_buckets(sized_df, seed, "given_doc_id", "given_text")
    salted_counts = store(salted_df.groupBy("key", "source", "size", "stripe").count())

    histogram = salted_counts.groupBy("key", "source", "size").agg(
        F.sum("count").alias("count")
    )
    source_size = F.sum(col("size") * col("count")).alias("source_size")
    sources = store(
        _with_weights(histogram.groupBy("key", "source").agg(source_size), weights)
    )
    # A source of n words has fewer than sqrt(2n) distinct sizes, so its histogram fits in one task.
    by_source = histogram.join(
        _compute_targets(sources, share, max_repeats), "key"
    ).groupBy("key")
    quotas = by_source.applyInArrow(
        lambda histogram: _compute_quotas(histogram, seed),
        "key string, size long, source_size long, target double, passes long, extra long",
    )

    group_cols = ["key", "size"]
    offsets = with_offsets(salted_counts.drop("source"), group_cols).join(
        quotas, group_cols
    )
    copies = col("passes") + (col("turn") < col("extra")).cast("long")
    plan_df = with_row_numbers(salted_df, offsets, group_cols).withColumn(
        "copies", copies
    )
    plan_df = plan_df.withColumn("taken", col("copies") * col("size"))
    return restore_input_columns(
        plan_df, "size", "source_size", "target", "taken", "copies"
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Repeat each row of a plan `copies` times, adding a zero-based `copy` index.

    Any existing `copy` column is overwritten.
    """
    selected_df = plan.filter(col("copies") > 0)
    return selected_df.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = [
            (group_key(lit(name)), lit(float(value))) for name, value in weights.items()
        ]
        weight_by_key = create_map(*[item for pair in pairs for item in pair])
        return sources.withColumn(
            "weight", zeroifnull(try_element_at(weight_by_key, "key"))
        )
    keyed_df = sources.withColumns(
        {"all": lit(0), "unnamed": isnull("source").cast("int")}
    )
    weight_idx = col("position") % len(weights)
    weight = lit([float(value) for value in weights])[weight_idx].alias("weight")
    return with_ranks(keyed_df, ["all"], "unnamed", ["source"]).select(
        *sources.columns, weight
    )


def _compute_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Allocate targets by water-filling: scale up the weights until no more sources are capped."""
    weight = col("weight")
    cap = max_repeats * col("source_size")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            target = least(weight * scale, cap.cast("double")).alias("target")
            return sources.select("key", "source_size", target)
        scale = max(scale, (share * total_words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped


def _compute_quotas(histogram: pa.Table, seed: int) -> pa.Table:
    """Compute the number of full `passes` and `extra` documents for each size in one source."""
    histogram = histogram.sort_by("size")
    sizes = histogram["size"].to_numpy()
    counts = histogram["count"].to_numpy()
    source_size, target = (
        histogram[name][0].as_py() for name in ("source_size", "target")
    )
    passes, budget = divmod(target, max(source_size, 1))
    quotas = histogram.select(["key", "size", "source_size", "target"])
    quotas = quotas.append_column("passes", pa.array(int(passes) * np.sign(sizes)))
    return quotas.append_column(
        "extra", pa.array(find_nearest_subset_sum(sizes, counts, budget, seed))
    )
