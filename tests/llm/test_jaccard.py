"""The Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.accumulators import AddingAccumulatorParam

from afterclinic.llm import jaccard
from afterclinic.llm.jaccard import JaccardJoin
from afterclinic.llm.support import parcels
from afterclinic.llm.tiles import Bitmaps, bitmap_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_words,
    generate_text,
    with_conflicting_columns,
)


def shingle_set(text: str | None) -> frozenset:
    words = lower_words(text)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def find_similar_pairs(sets: list[frozenset]) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]


def brute_force(texts: list[str | None]) -> list[tuple]:
    sets, least = list(map(shingle_set, texts)), list(range(len(texts)))
    for i, j in find_similar_pairs(sets):
        low, high = sorted((least[i], least[j]))
        least = [low if label == high else label for label in least]
    return [(i, len(own), least[i]) for i, own in enumerate(sets)]


def make_near_duplicates() -> list[str | None]:
    """Edited, shortened and drifting copies, many of them close to the threshold."""
    chance = random.Random(0)
    texts = EDGE_CASE_TEXTS * 2
    for seed, length in enumerate([7, 12, 20, 45, 45, 90]):
        words = generate_text(seed, length).split()
        for _ in range(25):
            copy = words[: length - chance.randrange(length // 3)]
            copy[chance.randrange(len(copy))] += chance.choice(["", "x", "y"])
            texts.append(
                chance.choice([str.upper, str])(chance.choice(" \n").join(copy))
            )
    drift = generate_text(9, 200).split()
    texts += [" ".join(drift[start : start + 40]) for start in range(0, 160, 5)]
    return chance.sample(texts, len(texts))


def components(docs, **settings) -> list[tuple]:
    result = JaccardJoin(**settings).components(docs)
    return [tuple(row) for row in result.orderBy(result.columns).collect()]


def test_components_agree_with_brute_force(spark):
    assert components(make_documents(spark, make_near_duplicates())) == brute_force(
        make_near_duplicates()
    )


def test_small_tiles_and_chunks_lose_no_link(cluster_like, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 8)
    found = components(
        make_documents(cluster_like, make_near_duplicates()),
        strip_weight=600,
        chunk_bytes=2000,
    )
    assert found == brute_force(make_near_duplicates())


def test_pairs_and_membership_give_every_link(spark):
    sets = list(map(shingle_set, make_near_duplicates()))
    links, members = JaccardJoin(strip_weight=1500).pairs(
        make_documents(spark, make_near_duplicates())
    )
    names = [sets.index(own) if own else i for i, own in enumerate(sets)]
    assert sorted(map(tuple, members.collect())) == list(enumerate(names))
    assert sorted(map(tuple, links.collect())) == [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in find_similar_pairs(sets)
        if (names[i], names[j]) == (i, j)
    ]


def test_the_threshold_is_inclusive_and_long_texts_count_whole(spark):
    long = generate_text(1, 40_000)
    texts = ["a b c d e f g h", "a b c d e f g", "a b c d e f", "ÉA", "éa", "Éa"]
    texts += [long, f"{long} end", f"{long} {generate_text(2, 20_000)}"]
    assert [row[2] for row in components(make_documents(spark, texts))] == [
        0,
        0,
        2,
        3,
        4,
        3,
        6,
        6,
        8,
    ]


@pytest.mark.parametrize(("own_words", "groups"), [(20, 20_000), (3, 1)])
def test_many_documents_of_one_template_are_not_compared_in_all_pairs(
    spark, monkeypatch, own_words, groups
):
    compared = spark.sparkContext.accumulator(0)
    bounds = Bitmaps.overlap_bounds

    def counting(bitmaps: Bitmaps, one: int, others: np.ndarray):
        compared.add(len(others))
        return bounds(bitmaps, one, others)

    monkeypatch.setattr(Bitmaps, "overlap_bounds", counting)
    template = " ".join(f"t{n}" for n in range(84))
    texts = [
        template + "".join(f" {doc}:{n}" for n in range(own_words))
        for doc in range(20_000)
    ]
    found = components(make_documents(spark, texts), strip_weight=2**15)
    assert len({component for _, _, component in found}) == groups
    assert len(texts) - groups <= compared.value < 200 * len(texts)


@pytest.fixture
def tile_bytes(spark, monkeypatch) -> Accumulator:
    """Counts all bytes that tiles get, for screening and for intersecting."""
    loaded = spark.sparkContext.accumulator(0)
    for step in (jaccard.screen, jaccard.spanning_links):

        def counting(percent: int, rows: pa.Table, step=step) -> pa.Table:
            loaded.add(rows.nbytes)
            return step(percent, rows)

        monkeypatch.setattr(jaccard, step.__name__, counting)
    return loaded


def make_overlapping_texts(count: int) -> list[str]:
    """Texts of 10 out of 60 passages each, which share rare shingles and yet do not link."""
    chance = random.Random(0)
    passages = [generate_text(seed, 40) for seed in range(60)]
    return [" ".join(chance.sample(passages, 10)) for _ in range(count)]


def test_texts_that_only_share_passages_send_no_arrays_to_tiles(spark, tile_bytes):
    found = components(make_documents(spark, make_overlapping_texts(4000)))
    assert len({component for _, _, component in found}) == 4000
    # With arrays, each of a set's many seats would cost eight bytes a shingle.
    assert 0 < tile_bytes.value < 16 * sum(size for _, size, _ in found)


def test_no_pair_is_compared_twice(spark, monkeypatch):
    compared = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    bounds = Bitmaps.overlap_bounds

    def recording(bitmaps: Bitmaps, one: int, others: np.ndarray):
        compared.add(
            [frozenset(bitmaps.sizes[[one, other]].tolist()) for other in others]
        )
        return bounds(bitmaps, one, others)

    monkeypatch.setattr(Bitmaps, "overlap_bounds", recording)
    # No two sets have the same size, which therefore names them.
    texts = [
        " ".join(text.split()[: 250 + i])
        for i, text in enumerate(make_overlapping_texts(150))
    ]
    texts += [generate_text(0, length) for length in range(410, 470)]
    texts = list({len(shingle_set(text)): text for text in texts}.values())
    assert components(make_documents(spark, texts), strip_weight=5000) == brute_force(
        texts
    )
    assert len(compared.value) == len(set(compared.value)) > 1000


def test_anthologies_of_the_same_texts_do_not_meet_once_for_each_text(
    spark, tile_bytes
):
    parts = [generate_text(seed, 60) for seed in range(400)]
    texts = parts + [
        " ".join(parts[at:] + parts[:at][::-1]) for at in (0, 100, 200, 300)
    ]
    found = components(make_documents(spark, texts))
    assert found == brute_force(texts) and found[-1][2] == 400
    assert 0 < tile_bytes.value < 4 * 8 * sum(size for _, size, _ in found)


def test_one_row_of_each_group_stays_with_its_columns(spark):
    texts = ["a b", "a b", "A  B", "c", None, None]
    ids = [5, 5, None, None, 8, 9]
    docs = with_conflicting_columns(make_documents(spark, texts, ids))
    kept = JaccardJoin().deduplicate(docs)
    assert kept.columns == docs.columns
    rows = [
        (row.doc_id, row.text, row.copy) for row in kept.orderBy("doc_id").collect()
    ]
    assert rows == [
        (None, "c", "own"),
        (5, "a b", "own"),
        (8, None, "own"),
        (9, None, "own"),
    ]


def test_texts_without_any_word_stay_apart(spark):
    assert components(make_documents(spark, [None, "", " "])) == [
        (i, 0, i) for i in range(3)
    ]


def test_an_empty_table_has_no_components(spark):
    assert components(make_documents(spark, [])) == []


@pytest.mark.parametrize("size", [1, 10, 300])
def test_bitmaps_never_bound_an_overlap_too_low(size):
    chance = np.random.default_rng(size)
    pool = chance.integers(0, 2**64, 3 * size, np.uint64)
    sets = [np.unique(chance.choice(pool, size)) for _ in range(40)]
    bitmaps = Bitmaps(np.array([len(own) for own in sets]), list(map(bitmap_of, sets)))
    bounds = bitmaps.overlap_bounds(0, np.arange(40))
    assert all(
        bound >= len(np.intersect1d(sets[0], own)) for bound, own in zip(bounds, sets)
    )
    assert np.median(bounds) < 0.75 * len(sets[0])
