"""Audit the overlap between document filters and what each removes under every filter order.

A document's outcome under any order depends only on the bitmask of the filters it fails. Documents
are therefore counted once, grouped by part and mask. Each group is evaluated against the array of
all filter orders to produce one struct of weighted counts per order and step. These arrays are then
summed element-wise within each part. Everything runs as native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from afterclinic.llm.support.columns import char_count, let, empty_if_null, words
from afterclinic.llm.support.skew import with_group_aggregates
from afterclinic.llm.support.tables import store

# Takes a text and its words and returns whether the text fails a filter. A null result is a pass.
FailurePredicate = Callable[[Column, Column], Column]

TEXT_FILTERS: Mapping[str, FailurePredicate] = {
    "A": lambda text, tokens: size(tokens) < 200,
    "B": lambda text, tokens: 2 * size(array_distinct(tokens)) < size(tokens),
    "C": lambda text, tokens: 100 * char_count(text, "A-Z")
    > 3 * length(text).cast("long"),
    "D": lambda text, tokens: text.rlike("[#$%&*|]"),
}
DUPLICATE_FILTER = "E"
COUNT_COLUMNS = [
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
]

# Limits the filter orders sent to each task to 720, and each part's counts to 64 x 4,320 structs.
MAX_FILTERS = 6

_STEPS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in COUNT_COLUMNS)}>>"


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, FailurePredicate] = TEXT_FILTERS,
    copy_filter: str = DUPLICATE_FILTER,
    part: str = "lang",
) -> DataFrame:
    """Compute `failure_masks` for the documents and run `audit_orders` on the result."""
    masks = failure_masks(docs, list(filters.values()), part)
    return audit_orders(masks, labels, "".join([*filters, copy_filter]))


def failure_masks(
    docs: DataFrame, predicates: list[FailurePredicate], part: str = "lang"
) -> DataFrame:
    """Compute a bitmask of the filters each document fails, without truncating its text.

    Returns:
        One row per input row, with `doc_id`, `part` (an empty string if null) and `mask`, where bit
        i corresponds to `predicates[i]`. The next bit flags duplicates: it is set if any row with a
        lower `doc_id` has the same text, regardless of part. Null texts are treated as empty. Null
        IDs sort last, and rows with the same ID are not duplicates of each other. Other columns are
        ignored. Empty input produces no rows.
    """
    text = empty_if_null("text")

    def build_mask(tokens: Column) -> Column:
        bits = (
            _bit(predicate(text, tokens), index)
            for index, predicate in enumerate(predicates)
        )
        return sum(bits, lit(0))

    flagged = docs.select(
        "doc_id",
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        let(words(text), build_mask).alias("mask"),
        unhex(sha2(text, 256)).alias("digest"),
        monotonically_increasing_id().alias("row"),
    )
    min_doc_id = F.min("doc_id").alias("first")
    with_min_id = with_group_aggregates(store(flagged), ["digest"], "row", [min_doc_id])
    is_duplicate = ~col("doc_id").eqNullSafe(col("first"))
    mask = col("mask") + _bit(is_duplicate, len(predicates))
    return with_min_id.select("doc_id", "part", mask.alias("mask"))


def audit_orders(masks: DataFrame, labels: DataFrame, filter_ids: str) -> DataFrame:
    """Compute document counts per part at each step of every filter order.

    Args:
        masks: Output of `failure_masks`. Every row is counted, even with a null or duplicate ID.
        labels: `quality` and `toxic` labels by `doc_id`. A label applies if it is 1 in any of the
            document's rows. Missing and null labels do not count toward the losses.
        filter_ids: One letter per mask bit, starting with the least significant.

    Returns:
        One row per `part`, `filter_order` and 1-based `step`, counting the documents that are
        `kept` after the step, are `removed` by it, fail its filter but were already removed
        (`redundant`), fail only its filter (`unique_fails`), or are removed by it and labeled good
        (`good_lost`) or toxic (`toxic_lost`). `shapley` is the filter's total removals across all
        orders: its Shapley value times the number of orders. Empty input produces no rows.
    """
    if not (
        filter_ids.isalnum() and len(set(filter_ids)) == len(filter_ids) <= MAX_FILTERS
    ):
        raise ValueError(
            f"give at most {MAX_FILTERS} filters, each a letter of its own"
        )
    # Literals are serialized with the tasks, so this broadcasts the orders without a join.
    orders = split(lit(" ".join(map("".join, permutations(filter_ids)))), " ")
    steps = flatten(
        transform(orders, lambda order: _step_counts_for_order(order, filter_ids))
    )
    mask_counts = _count_by_mask(masks, labels).select("part", steps.alias("steps"))
    by_part = mask_counts.groupBy("part").agg(collect_list("steps").alias("cells"))

    position = col("place")
    num_filters = len(filter_ids)
    step_counts = by_part.select(
        "part", posexplode(_sum_count_arrays(col("cells"))).alias("place", "counts")
    )
    step_counts = step_counts.select(
        "part",
        orders[(position / num_filters).cast("int")].alias("filter_order"),
        (position % num_filters + 1).alias("step"),
        "counts.*",
    )
    filter_window = Window.partitionBy(
        "part", substring("filter_order", col("step"), 1)
    )
    return step_counts.withColumn("shapley", F.sum("removed").over(filter_window))


def _bit(is_set: Column, position: int) -> Column:
    return when(is_set, 1 << position).otherwise(0)


def _count_by_mask(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Count all `documents`, and those labeled `good` and `toxic`, per part and mask."""
    # Pre-aggregate so that duplicate or null IDs contribute at most a few rows to the join.
    doc_counts = masks.groupBy("doc_id", "part", "mask").count()
    doc_labels = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    return (
        doc_counts.join(doc_labels, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            F.sum("count").alias("documents"),
            *[
                F.sum(_value_or_zero("count", col(label))).alias(label)
                for label in ("good", "toxic")
            ],
        )
    )


def _step_counts_for_order(order: Column, filter_ids: str) -> Column:
    """Return the counts that a (part, mask) group contributes at each step of one filter order."""
    mask = col("mask")

    def apply_filter(acc: Column, filter_id: Column) -> Column:
        bit = call_function(
            "shiftleft", lit(1), F.position(filter_id, lit(filter_ids)) - 1
        )
        fails = mask.bitwiseAND(bit) != 0
        passed_previous = acc["alive"]
        counts = struct(
            _value_or_zero("documents", passed_previous & ~fails).alias("kept"),
            _value_or_zero("documents", passed_previous & fails).alias("removed"),
            _value_or_zero("documents", ~passed_previous & fails).alias("redundant"),
            _value_or_zero("documents", mask == bit).alias("unique_fails"),
            _value_or_zero("good", passed_previous & fails).alias("good_lost"),
            _value_or_zero("toxic", passed_previous & fails).alias("toxic_lost"),
        )
        steps = concat(acc["steps"], array(counts))
        return struct((passed_previous & ~fails).alias("alive"), steps.alias("steps"))

    initial = struct(lit(True).alias("alive"), array().cast(_STEPS_TYPE).alias("steps"))
    return aggregate(split(order, ""), initial, apply_filter, lambda acc: acc["steps"])


def _sum_count_arrays(arrays: Column) -> Column:
    """Return the element-wise sum of one or more count arrays."""

    def add_counts(left: Column, right: Column) -> Column:
        return struct(
            *[(left[name] + right[name]).alias(name) for name in COUNT_COLUMNS]
        )

    remaining = F.slice(arrays, 2, size(arrays))
    return aggregate(remaining, arrays[0], lambda acc, x: zip_with(acc, x, add_counts))


def _value_or_zero(column: str, condition: Column) -> Column:
    return when(condition, col(column)).otherwise(0)
