"""Batch sequences of similar length, using length buckets that minimise padding."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    get,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from afterclinic.functions.numeric import integer_divide
from afterclinic.llm.support.columns import (
    empty_if_null,
    restore_input_columns,
    prefix_input_columns,
    with_fields,
    word_count,
)
from afterclinic.llm.support.skew import (
    with_offsets,
    with_random_buckets,
    with_row_numbers,
)
from afterclinic.llm.support.tables import store

_IDENTITY_COLUMNS = ("doc_id", "piece", "n_tokens", "text", "token_ids")


def pack_batches(
    docs: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Split texts into sequences of at most `max_length` tokens and assign them to batches.

    A text has one token per word plus an end-of-sequence (EOS) token, so a null or empty text is a
    one-token sequence. Nothing is truncated: concatenating a text's chunks in order restores it.
    Every input row is packed, including duplicates and rows with null ids. Other columns are
    ignored, and empty input returns no rows.

    Returns:
        One row per sequence: `doc_id`, the zero-based chunk index `piece`, the chunk's `text` and
        `n_tokens`, and the columns added by `batch_sequences`.
    """
    texts = docs.select("doc_id", empty_if_null("text").alias("text"))
    sized_df = with_fields(texts, struct((word_count(col("text")) + 1).alias("length")))
    length = col("length")
    # The last match is empty. Keep it only if the EOS token needs a sequence of its own.
    matches = regexp_extract_all(
        "text", lit(rf"(?:\s*+\S++){{0,{max_length}}}+\s*+"), 0
    )
    trimmed_matches = F.slice(matches, 1, ceil(length / max_length).cast("int"))
    chunks = when(length <= max_length, array("text")).otherwise(trimmed_matches)
    sequences = sized_df.select(
        "doc_id", "length", posexplode(chunks).alias("piece", "text")
    )
    n_tokens = least(length - col("piece") * max_length, lit(max_length)).alias(
        "n_tokens"
    )
    sequences = sequences.select("doc_id", "piece", "text", n_tokens)
    return batch_sequences(sequences, buckets, batch_tokens, seed)


def batch_sequences(
    sequences: DataFrame, buckets: int = 16, batch_tokens: int = 32_768, seed: int = 0
) -> DataFrame:
    """Assign sequences (`doc_id`, `piece`, a positive `n_tokens`) from any tokenizer to batches.

    Bucket boundaries are chosen from the full length histogram. Within a bucket, every batch except
    the last holds as many padded sequences as fit in `batch_tokens`. Sequences are assigned
    round-robin in a seeded order, so copies of a sequence never share a batch if their bucket has
    more batches than there are copies. Row numbering is salted so that no bucket is shuffled to a
    single task. If present, `text` or `token_ids` breaks ties between null or duplicate ids.

    Returns:
        The input rows with a zero-based `bucket`, its `padded_length`, a contiguous zero-based
        `batch_id`, and their `slot` in the batch. These overwrite input columns of the same name.
    """
    identity_cols = [name for name in _IDENTITY_COLUMNS if name in sequences.columns]
    salted_df = with_random_buckets(
        prefix_input_columns(sequences),
        seed,
        *[f"given_{name}" for name in identity_cols],
    )
    salted_df = salted_df.withColumn("n_tokens", col("given_n_tokens"))
    counts = store(salted_df.groupBy("n_tokens", "stripe").count())
    length_counts = (
        counts.groupBy("n_tokens").agg(F.sum("count")).limit(batch_tokens + 1).collect()
    )
    histogram = dict(length_counts)
    if not all(length and 0 < length <= batch_tokens for length in histogram):
        raise ValueError("every sequence must have between 1 and batch_tokens tokens")

    boundaries = optimal_buckets(histogram, buckets)
    batch_counts = []
    last_batch_sizes = []
    for lower, upper in pairwise([0, *boundaries]):
        num_sequences = sum(
            count for length, count in histogram.items() if lower < length <= upper
        )
        full_batches, remainder = divmod(num_sequences - 1, batch_tokens // upper)
        batch_counts.append(full_batches + 1)
        last_batch_sizes.append(remainder + 1)

    def lookup_by_bucket(values: list[int]) -> Column:
        return get(lit(values).cast("array<long>"), "bucket")

    bucket = sum(
        ((col("n_tokens") > upper).cast("int") for upper in boundaries), lit(0)
    )
    salted_counts = counts.groupBy(bucket.alias("bucket"), "stripe").agg(
        F.sum("count").alias("count")
    )
    offsets = with_offsets(salted_counts, ["bucket"])
    numbered_df = with_row_numbers(
        salted_df.withColumn("bucket", bucket), offsets, ["bucket"]
    )
    batch, slot = _assign_batch_slot(
        col("turn"), lookup_by_bucket(batch_counts), lookup_by_bucket(last_batch_sizes)
    )
    batch_cols = {
        "padded_length": lookup_by_bucket(boundaries),
        "batch_id": lookup_by_bucket([0, *accumulate(batch_counts)]) + batch,
        "slot": slot,
    }
    return restore_input_columns(
        numbered_df.withColumns(batch_cols), "bucket", *batch_cols
    )


def optimal_buckets(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to `buckets` ascending padded lengths that minimise the total token count.

    The optimal start of the last bucket is non-decreasing as more lengths are covered, so each
    dynamic programming layer is solved by divide and conquer. Ties are broken by the lower
    boundary, working backwards from the last bucket.
    """
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # min_cost[i] is the padded token count of all sequences with one of the first i lengths.
    min_cost = cum_counts * np.append(0, lengths)
    backpointers = []
    for _ in range(min(buckets, len(lengths)) - 1):
        next_min_cost = min_cost.copy()
        starts = np.zeros(len(min_cost), int)
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = np.arange(min_start, min(max_start, end - 1) + 1)
                costs = (
                    min_cost[candidates]
                    + (cum_counts[end] - cum_counts[candidates]) * lengths[end - 1]
                )
                next_min_cost[end], starts[end] = (
                    costs.min(),
                    candidates[costs.argmin()],
                )
                stack.append((low, end - 1, min_start, starts[end]))
                stack.append((end + 1, high, starts[end], max_start))
        min_cost = next_min_cost
        backpointers.append(starts)
    ends = [len(lengths)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return sorted(int(lengths[end - 1]) for end in ends if end)


def _assign_batch_slot(
    row_idx: Column, num_batches: Column, last_batch_size: Column
) -> tuple[Column, Column]:
    """Assign a batch and slot round-robin, skipping the last batch once it reaches its size."""
    overflow_idx = row_idx - last_batch_size * num_batches
    batch = when(overflow_idx < 0, row_idx % num_batches).otherwise(
        overflow_idx % (num_batches - 1)
    )
    overflow_slot = last_batch_size + integer_divide(overflow_idx, num_batches - 1)
    return batch, when(
        overflow_idx < 0, integer_divide(row_idx, num_batches)
    ).otherwise(overflow_slot)
