"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from afterclinic.llm import line_dedup
from afterclinic.llm.line_dedup import dedup_lines, within_edit_distance
from afterclinic.llm.support import parcels
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def edit_distance(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_dedup(
    texts: list[str | None], max_edits: int, words_per_edit: int
) -> list[tuple]:
    def is_near_duplicate(line: str, other: str) -> bool:
        a, b = split_words(line), split_words(other)
        max_distance = min(max_edits, max(len(a), len(b)) // words_per_edit)
        return bool(a and b) and edit_distance(a, b) <= max_distance

    seen, results = [], []
    for text in texts:
        lines, removed = (text or "").split("\n"), []
        for position, line in enumerate(lines):
            if any(is_near_duplicate(line, other) for other in seen):
                removed.append(position)
            seen.append(line)
        deduplicated = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((text and deduplicated, removed))
    return results


def run_line_dedup(docs, **settings) -> list[tuple]:
    rows = dedup_lines(docs, **settings).orderBy("doc_id", "removed_lines").collect()
    return [(row.text, row.removed_lines) for row in rows]


@pytest.mark.parametrize(
    ("max_edits", "words_per_edit", "alphabet"),
    [(0, 5, "ab"), (1, 5, "abcé"), (2, 3, "abcdefgé")],
)
def test_dense_random_lines_match_brute_force(
    cluster_like, monkeypatch, max_edits, words_per_edit, alphabet
):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    rng = random.Random(max_edits)

    def make_line() -> str:
        return rng.choice([" ", " \t"]).join(rng.choices(alphabet, k=rng.randrange(9)))

    texts = [
        "\n".join(make_line() for _ in range(5)) for _ in range(60)
    ] + EDGE_CASE_TEXTS * 2
    expected = brute_force_dedup(texts, max_edits, words_per_edit)
    assert expected != brute_force_dedup(texts, max_edits - 1, words_per_edit)
    docs = make_documents(cluster_like, texts).repartition(3)
    settings = {"max_edits": max_edits, "words_per_edit": words_per_edit}
    assert run_line_dedup(docs, **settings, chunk_bytes=1000) == expected


def test_within_edit_distance_matches_full_edit_distance(spark):
    lines = [list(line) for length in range(5) for line in product("ab", repeat=length)]
    left, right, edits = zip(*product(lines, lines, range(4)))
    cases = pa.table(
        {"left": left, "right": right, "edits": pa.array(edits, pa.int32())}
    )
    is_match = within_edit_distance(*map(col, cases.column_names))
    for a, b, max_distance, actual in (
        spark.createDataFrame(cases).select("*", is_match).collect()
    ):
        assert actual == (edit_distance(a, b) <= max_distance)


def test_edit_distance_threshold_applies_to_short_lines(spark):
    texts = ["Accept all cookies", "Accept all cookies\r", "Reject all cookies"]
    texts += ["We use some cookies", "We use some tasty cookies"]
    assert [lines for _, lines in run_line_dedup(make_documents(spark, texts))] == [
        [],
        [0],
        [],
        [],
        [0],
    ]


def test_detects_duplicates_in_inputs_adversarial_to_polynomial_hashes(spark):
    thue_morse = [number.bit_count() % 2 for number in range(1024)]
    original, swapped = (
        " ".join(pair[bit] for bit in thue_morse) for pair in ("xy", "yx")
    )
    texts = [original, swapped, f"{swapped} z"]
    assert [lines for _, lines in run_line_dedup(make_documents(spark, texts))] == [
        [],
        [],
        [0],
    ]


def test_hash_collisions_cause_no_false_negatives_or_positives(spark, monkeypatch):
    original_sums = line_dedup.placed_sums
    # Zero out the positional factors so that all permutations of the same words collide.
    monkeypatch.setattr(
        line_dedup,
        "placed_sums",
        lambda hashes, positions: original_sums(hashes, 0 * positions),
    )
    texts = ["a b c d e", "e d c b a", "c a e b d", "c a e b d x", "e d y b a"]
    assert [lines for _, lines in run_line_dedup(make_documents(spark, texts))] == [
        [],
        [],
        [],
        [0],
        [0],
    ]


def test_long_lines_are_compared_without_truncation(spark):
    long_line = generate_text(0, 30_000)
    texts = [
        f"{long_line} a b",
        f"{long_line} a c\nnew",
        f"{long_line} x y",
        "same " * 9000,
        "same " * 9001,
    ]
    removed = [lines for _, lines in run_line_dedup(make_documents(spark, texts))]
    assert removed == [[], [0], [], [], [0]]


def test_long_lines_differing_only_in_whitespace_are_duplicates(spark):
    long_line = generate_text(1, 20_000)
    texts = [
        long_line,
        f"{long_line}\r",
        f" {long_line}",
        long_line.replace(" ", "  "),
        "too short",
        "too  short",
    ]
    removed = [lines for _, lines in run_line_dedup(make_documents(spark, texts))]
    assert removed == [[], [0], [0], [0], [], [0]]


def test_insertion_variants_match_base_line_but_not_each_other(spark):
    base = generate_text(2, 3000).split()
    variants = [
        " ".join([*base[:pos], "new", *base[pos:]]) for pos in range(0, 3000, 10)
    ]
    result = dedup_lines(
        make_documents(spark, [*variants[:200], " ".join(base), *variants[200:]])
    )
    retained = result.filter("text != ''").select("doc_id").collect()
    assert sorted(row.doc_id for row in retained) == list(range(200))


def test_keeps_only_first_line_of_large_near_duplicate_group(spark):
    texts = [f"printed on day {day} of the year" for day in range(3000)]
    retained = dedup_lines(make_documents(spark, texts, ids=range(3000, 0, -1))).filter(
        "text != ''"
    )
    assert [row.doc_id for row in retained.collect()] == [1]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["a\nb", "a", "a"], ids=[None, 7, 7])
    )
    result = dedup_lines(docs)
    rows = result.orderBy("doc_id", "text").collect()
    assert [(row.doc_id, row.text) for row in rows] == [(None, "b"), (7, ""), (7, "a")]
    assert sorted(result.columns) == sorted(docs.columns)
    assert {
        rows[0][name] for name in CONFLICTING_COLUMNS if name != "removed_lines"
    } == {"own"}


@pytest.mark.parametrize("texts", [[], [None, "", "\n \n"]])
def test_empty_input_and_blank_texts_are_unchanged(spark, texts):
    assert run_line_dedup(make_documents(spark, texts)) == [
        (text, []) for text in texts
    ]
