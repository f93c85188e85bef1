"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines within k word edits become equal when at most k words are deleted from each (Bocek, Hunt
and Stiller, 2007). Every distinct line therefore emits its deletion variants as hashed keys, lines
are joined on those keys, and their edit distance is verified.

Each join key also encodes the deletion positions, so all lines matched on it are within the edit
bound. Only the earliest line per key needs checking, which avoids pairwise comparison of near
duplicates. On a hash collision, verification fails and the next line for that key is tried.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from afterclinic.llm.support.chunks import (
    CHUNK_BYTES,
    join_annotations,
    store_in_chunks,
    select_texts,
)
from afterclinic.llm.support.columns import (
    WORD_PATTERN,
    doc_id_sort_key,
    let,
    restore_input_columns,
    with_fields,
    words,
)
from afterclinic.llm.support.hashing import (
    mix64,
    placed_sums,
    expand_ranges,
    run_starts,
    word_hashes,
)
from afterclinic.llm.support.repeats import (
    read_duplicate_keys,
    report_duplicate_keys,
    shard_route,
)
from afterclinic.llm.support.skew import join_salted, with_group_aggregates
from afterclinic.llm.support.tables import store

_CANDIDATE_SCHEMA = "doc_id long, row long, line int, words string, offers array<long>, asks array<long>"


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    words_per_edit: int = 5,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every line within the edit bound of an earlier line, even one that is also removed.

    Lines are split on "\\n" and ordered by `doc_id`, then by position. An edit inserts, deletes or
    replaces one word. Comparison is case-sensitive and normalizes whitespace. For lines of any
    length, the bound is one edit per `words_per_edit` words of the longer line, up to `max_edits`.

    Args:
        max_edits: Maximum edit distance. A line of n words has about n ** max_edits variants.

    Returns:
        Every input row with its `text` rewritten, plus `removed_lines`, the zero-based positions of
        the removed lines. An input column with that name is overwritten; others pass through.
        Blank lines are always kept, so null and empty texts are unchanged. A text with all lines
        removed becomes empty. Null ids sort last, and rows with the same id are ranked in input
        order, so a duplicate row has its lines removed. Texts and lines are never truncated for
        comparison. Empty input produces an empty DataFrame.
    """
    if max_edits < 0 or words_per_edit < 1:
        raise ValueError("max_edits must be at least 0 and words_per_edit at least 1")
    chunks = store_in_chunks(docs, chunk_bytes)
    bound = _EditBound(max_edits, words_per_edit)
    exact_duplicates = store(_find_exact_duplicates(chunks))
    candidates = store(_find_candidates(chunks, exact_duplicates, bound))
    duplicates = reduce(
        DataFrame.union, _find_near_duplicates(candidates, bound), exact_duplicates
    )

    annotated = join_annotations(chunks, _group_lines_by_document(duplicates), "lines")
    text = col("given_text")
    removed = col("lines")
    rewritten = when(removed.isNull(), text).otherwise(_remove_lines(text, removed))
    output_columns = {
        "given_text": rewritten,
        "removed_lines": coalesce(removed, F.array()),
    }
    return restore_input_columns(annotated.withColumns(output_columns), "removed_lines")


def within_edit_distance(left: Column, right: Column, edits: Column) -> Column:
    """Check whether the Levenshtein distance between two arrays is at most `edits`.

    Only the furthest reachable position in `left` is tracked for each diagonal (Ukkonen, 1985),
    so the running time is linear in the array lengths.
    """

    def extend_match(start: Column, diagonal: Column) -> Column:
        starts = (left, start), (right, start + diagonal)
        suffixes = [F.slice(array, offset + 1, size(array)) for array, offset in starts]
        is_equal = array_append(
            zip_with(*suffixes, lambda a, b: a.eqNullSafe(b)), False
        )
        return start + array_position(is_equal, False).cast("int") - 1

    def advance_frontier(frontier: Column, _: Column) -> Column:
        def advance_diagonal(position: Column, i: Column) -> Column:
            start = greatest(
                position + 1, get(frontier, i - 1), get(frontier, i + 1) + 1
            )
            return extend_match(start, i - edits)

        return transform(frontier, advance_diagonal)

    diagonals = sequence(-edits, edits)
    initial_frontier = transform(
        diagonals, lambda diagonal: when(diagonal == 0, extend_match(lit(0), diagonal))
    )
    frontier = aggregate(
        array_repeat(lit(0), edits), initial_frontier, advance_frontier
    )
    reached_end = get(frontier, size(right) - size(left) + edits) >= size(left)
    return coalesce(reached_end, lit(False))


@dataclass(frozen=True)
class _EditBound:
    """Maximum edit distance between two lines, based on the longer line's word count."""

    max_edits: int
    words_per_edit: int

    def edits(self, max_length: np.ndarray) -> np.ndarray:
        return np.minimum(max_length // self.words_per_edit, self.max_edits)

    def column(self, max_length: Column) -> Column:
        return least(
            (max_length / self.words_per_edit).cast("int"), lit(self.max_edits)
        )


@dataclass(frozen=True)
class _DeletionNeighbourhoods:
    """A chunk's `lines` and their `lengths`, plus each deletion variant's `line`, `key` and `gaps`.

    A gap is the one-based position of a deleted word among the remaining words. Each row of `gaps`
    is zero-padded.
    """

    lines: pa.Table
    lengths: np.ndarray
    line: np.ndarray
    key: np.ndarray
    gaps: np.ndarray


def _build_deletion_neighbourhoods(
    chunk: pa.Table, bound: _EditBound
) -> _DeletionNeighbourhoods:
    doc_lines = pc.split_pattern(chunk["text"].fill_null(""), "\n").combine_chunks()
    line_counts = pc.list_value_length(doc_lines).to_numpy()
    doc_idx, line_positions = expand_ranges(np.zeros(len(chunk), int), line_counts)
    lines = chunk.select(["doc_id", "row"]).take(doc_idx)
    lines = lines.append_column("line", pa.array(line_positions, pa.int32()))
    lines = lines.append_column("words", doc_lines.flatten())

    hashes, offsets = word_hashes(lines["words"])
    lengths = np.diff(offsets)
    is_eligible = lengths > 0
    exact_duplicates = chunk["lines"].combine_chunks()
    first_line = (np.cumsum(line_counts) - line_counts)[
        pc.list_parent_indices(exact_duplicates).to_numpy()
    ]
    is_eligible[first_line + exact_duplicates.flatten().to_numpy()] = False

    # A variant is `prefix_hash` (the words kept before `suffix_start`) plus the remaining suffix.
    line_idx, (_, word_positions) = np.flatnonzero(is_eligible), expand_ranges(
        np.zeros_like(lengths), lengths
    )
    suffix_start, variants = offsets[line_idx], []
    prefix_hash = np.zeros(len(line_idx), np.uint64)
    gaps = np.zeros((len(line_idx), bound.max_edits), np.uint32)
    for num_deleted in range(bound.max_edits + 1):
        sums = placed_sums(hashes, word_positions - num_deleted)
        end = offsets[line_idx + 1]
        variants.append((line_idx, prefix_hash + sums[end] - sums[suffix_start], gaps))
        if num_deleted < bound.max_edits:
            parent, word_idx = expand_ranges(
                suffix_start,
                (end - suffix_start) * (bound.edits(lengths[line_idx]) > num_deleted),
            )
            line_idx = line_idx[parent]
            gaps = gaps.take(parent, 0)
            prefix_hash = (prefix_hash - sums[suffix_start])[parent] + sums[word_idx]
            suffix_start = word_idx + 1
            gaps[:, num_deleted] = word_positions[word_idx] - num_deleted + 1
    return _DeletionNeighbourhoods(lines, lengths, *map(np.concatenate, zip(*variants)))


def _join_keys(
    variants: _DeletionNeighbourhoods, indices: np.ndarray, bound: _EditBound
) -> Iterator[tuple]:
    """Yield (join keys, index-side mask, probe-side mask) arrays for the selected variants.

    Lines that share a variant through gaps A and B, with C in common, are at most |A| + |B| - |C|
    edits apart. For each choice of C, B is therefore indexed by its gap count, and A probes every
    gap count that keeps the pair within the bound.
    """
    key = variants.key[indices]
    gaps = variants.gaps[indices]
    num_gaps = np.count_nonzero(gaps, axis=1)
    variant_lengths = variants.lengths[variants.line[indices]] - num_gaps
    for num_shared in range(bound.max_edits + 1):
        for shared_gaps in combinations(gaps.T, num_shared):
            gap_key, is_valid = key, np.ones(len(key), bool)
            for gap in shared_gaps:
                gap_key = mix64(gap_key + gap)
                is_valid = is_valid & (gap > 0)
            for other_num_gaps in range(num_shared, bound.max_edits + 1):
                within_bound = num_gaps + other_num_gaps - num_shared <= bound.edits(
                    variant_lengths + np.maximum(num_gaps, other_num_gaps)
                )
                yield mix64(gap_key) + other_num_gaps, is_valid & (
                    num_gaps == other_num_gaps
                ), is_valid & within_bound


def _normalize_whitespace(line: Column) -> Column:
    """Trim and collapse whitespace. Most lines are already normalized and skip the split."""
    needs_normalizing = line.startswith(" ") | line.endswith(" ")
    for whitespace in ("  ", "\t", "\x0b", "\x0c", "\r"):
        needs_normalizing |= line.contains(whitespace)
    return when(needs_normalizing, array_join(words(line), " ")).otherwise(line)


def _find_exact_duplicates(chunks: DataFrame) -> DataFrame:
    """Return `row` and `line` for exact duplicates of earlier lines, which need no variants."""
    exploded = posexplode(split("text", "\n")).alias("line", "words")
    lines = (
        select_texts(chunks)
        .select("doc_id", "row", exploded)
        .filter(col("words").rlike(WORD_PATTERN))
    )
    normalized = _normalize_whitespace(col("words"))
    digest = unhex(substring(sha2(normalized, 256), 1, 32)).alias("digest")
    lines = store(
        lines.select(digest, doc_id_sort_key("doc_id", "row", "line").alias("place"))
    )
    aggregates = [F.min("place").alias("first"), count("*").alias("copies")]
    duplicates = with_group_aggregates(
        lines, ["digest"], "place", aggregates, col("copies") > 1
    )
    return duplicates.filter(col("place") > col("first")).select(
        "place.row", "place.line"
    )


def _find_candidates(
    chunks: DataFrame, exact_duplicates: DataFrame, bound: _EditBound
) -> DataFrame:
    """Return one row, with its join keys, per line that may share a variant with another line."""
    route = shard_route(chunks)
    texts = join_annotations(
        select_texts(chunks), _group_lines_by_document(exact_duplicates), "lines"
    )

    def extract_keys(chunk: pa.Table) -> tuple[np.ndarray, None]:
        variants = _build_deletion_neighbourhoods(chunk, bound)
        return variants.key[run_starts(variants.line, variants.key)], None

    def select_candidates(chunk: pa.Table, report: pa.Table) -> pa.Table:
        variants = _build_deletion_neighbourhoods(chunk, bound)
        variant_idx, _, _ = read_duplicate_keys(variants.key, report, route)
        candidate_idx, inverse = np.unique(
            variants.line[variant_idx], return_inverse=True
        )
        variant_idx = variant_idx[np.argsort(inverse)]
        line_offsets = np.append(0, np.cumsum(np.bincount(inverse)))
        keys, *masks = map(
            np.column_stack, zip(*_join_keys(variants, variant_idx, bound))
        )
        lines = variants.lines.take(candidate_idx)
        for name, mask in zip(("offers", "asks"), masks):
            offsets = np.append(0, np.cumsum(mask.sum(axis=1)))[line_offsets]
            key_lists = pa.ListArray.from_arrays(offsets, keys[mask].view(np.int64))
            lines = lines.append_column(name, key_lists)
        return lines

    reports = report_duplicate_keys(texts, extract_keys, route).groupBy("to")
    lines = (
        texts.groupBy("chunk")
        .cogroup(reports)
        .applyInArrow(select_candidates, _CANDIDATE_SCHEMA)
    )
    sort_key = doc_id_sort_key("doc_id", "row", "line").alias("place")
    return lines.select(sort_key, "words", "offers", "asks")


def _find_near_duplicates(
    candidates: DataFrame, bound: _EditBound
) -> Iterator[DataFrame]:
    """Yield DataFrames of `row` and `line` for lines within the edit bound of an earlier line.

    This takes one iteration unless hashes collide. Affected keys are retried with their next line.
    """
    index_keys, probe_keys = (
        candidates.select("place", explode(k).alias("key")) for k in ("offers", "asks")
    )
    while True:
        earliest = index_keys.groupBy("key").agg(F.min("place").alias("first"))
        matches = join_salted(probe_keys, earliest, ["key"], "place").filter(
            col("first") < col("place")
        )
        pairs = store(
            matches.groupBy("place", "first").agg(collect_set("key").alias("keys"))
        )
        verified = store(
            _verify_pairs(pairs, candidates.select("place", "words"), bound)
        )
        yield verified.filter("close").select("place.row", "place.line")

        false_positives = verified.filter("NOT close").withColumn(
            "key", explode("keys")
        )
        if not false_positives.count():
            return
        retry_keys = join_salted(
            index_keys,
            false_positives.select("key", "first").distinct(),
            ["key"],
            "place",
        )
        index_keys = store(
            retry_keys.filter(col("place") > col("first")).select("place", "key")
        )
        probe_keys = false_positives.select("place", "key")


def _verify_pairs(pairs: DataFrame, texts: DataFrame, bound: _EditBound) -> DataFrame:
    """Add a `close` flag from the actual word edit distance between lines `place` and `first`."""
    with_first_text = join_salted(
        pairs, texts.toDF("first", "witness"), ["first"], "place"
    )
    word_arrays = struct(
        words(col("words")).alias("own"), words(col("witness")).alias("other")
    )
    tokenized_pairs = with_fields(with_first_text.join(texts, "place"), word_arrays)
    edits = bound.column(greatest(size("own"), size("other")))
    within_bound = within_edit_distance(col("own"), col("other"), edits)
    return tokenized_pairs.select(*pairs.columns, within_bound.alias("close"))


def _group_lines_by_document(lines: DataFrame) -> DataFrame:
    return lines.groupBy("row").agg(sort_array(collect_set("line")).alias("lines"))


def _remove_lines(text: Column, removed: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        kept_positions = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    return let(split(text, "\n"), join_remaining)
