"""Tests that compare generic operators with brute force on inputs with hot keys, ties and nulls."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile,
    row_number,
    spark_partition_id,
    when,
)

from afterclinic.operators.chains import find_chain_roots
from afterclinic.operators.joins import join_lookup
from afterclinic.operators.neighbours import nearest_neighbours
from afterclinic.operators.ranks import exact_percentile, with_ranks
from tests.compare import assert_same_rows
from tests.extracts import collect_sorted


def create_df(session, rows: list[tuple], *columns: str):
    return session.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


@pytest.fixture
def skewed(spark):
    """Return skewed facts (a third with key 0, a third with null keys) and an even-key lookup."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    lookup_df = session.range(0, 3000, 2).toDF("key").withColumn("hit", lit("x"))
    return session.range(3000, numPartitions=8).withColumn("key", key), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(skewed, how):
    facts_df, lookup_df = skewed
    joined_df = join_lookup(facts_df, lookup_df, "key", how, hot_rows=100)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))


def test_hot_keys_are_spread_across_partitions(skewed):
    joined_df = join_lookup(*skewed, "key", "left", hot_rows=100)
    partition_ids = (
        joined_df.select("hit", spark_partition_id().alias("task")).toPandas().task
    )
    assert partition_ids.value_counts().max() < 500


@pytest.mark.parametrize("blocks", [1, 5, 23])
def test_ranks_match_window_functions(spark, blocks):
    rng = random.Random(blocks)
    rows = [
        (
            rng.choice(["big", "big", "big", None]),
            rng.choice([0.0, 0.0, 1.0, rng.gauss()]),
            n,
        )
        for n in range(400)
    ]
    df = create_df(spark, [*rows, ("lone", 2.5, 0)], "group", "value", "id")
    ranked_df = with_ranks(df, ["group"], "value", ["id"], blocks)

    window = Window.partitionBy("group")
    expected = {
        "group_rows": count("*").over(window),
        "position": row_number().over(window.orderBy("value", "id")) - 1,
        "below": F.rank().over(window.orderBy("value")) - 1,
        "up_to": count("*").over(window.orderBy("value")),
    }
    assert_same_rows(
        ranked_df, df.withColumns({k: v.cast("bigint") for k, v in expected.items()})
    )
    quantiles = {"lowest": 0.0, "low": 0.05, "median": 0.5, "high": 0.97}
    assert_same_rows(
        *(
            ranked_df.groupBy("group").agg(
                *[
                    percentile_fn("value", q).alias(name)
                    for name, q in quantiles.items()
                ]
            )
            for percentile_fn in (exact_percentile, percentile)
        )
    )


def test_chain_roots_match_connected_components(spark):
    rng = random.Random(3)
    edges = {f"tail{n:03}": f"tail{n + 1:03}" for n in range(70)} | {
        "tail070": "wheel05"
    }
    edges |= {f"wheel{n:02}": f"wheel{(n + 1) % 13:02}" for n in range(13)}
    edges |= {f"dangling{n}": f"dangling{n + 1}" for n in range(9)}
    edges |= {f"star{n}": "star0" for n in range(100)} | {"alone": None}
    edges |= {f"random{n}": f"random{rng.randrange(330)}" for n in range(300)}

    components = {node: {node} for node in edges}
    for node, next_node in edges.items():
        merged = components[node] | components.get(next_node, set())
        components |= dict.fromkeys(merged, merged)

    roots = find_chain_roots(
        create_df(spark, list(edges.items()), "node", "next")
    ).toPandas()
    actual = [frozenset(nodes) for _, nodes in roots.groupby("root").node]
    assert len(roots) == len(edges)
    assert set(actual) == set(map(frozenset, components.values()))


LAYOUTS = {
    "scattered": lambda rng: (rng.randrange(10**5), rng.randrange(-(10**3), 10**5)),
    "stacked": lambda rng: (rng.randrange(3), rng.randrange(3)),
    "diagonal": lambda rng: (x := rng.randrange(1000), 1000 - x),
    "far apart": lambda rng: (rng.randrange(50) * 10**12, rng.randrange(10**3)),
}


def test_nearest_neighbours_match_brute_force(spark):
    rng = random.Random(5)
    candidates = [
        (f"{name}{n}", name, *make_point(rng))
        for name, make_point in LAYOUTS.items()
        for n in range(200)
    ]
    candidates += [("only", "few", 1, 1), ("other", "few", 1, 1)]
    query_points = [
        (f"{group}/{name}{n}", group, *make_point(rng))
        for group in [*LAYOUTS, "few", "none"]
        for name, make_point in LAYOUTS.items()
        for n in range(8)
    ]
    expected = []
    for id_, group, x, y in query_points:
        pairs = [
            (abs(x - c[2]) + abs(y - c[3]), c[0]) for c in candidates if c[1] == group
        ]
        for rank, (distance, neighbour) in enumerate(sorted(pairs)[:3], start=1):
            expected.append((id_, group, rank, neighbour, distance))

    dfs = [
        create_df(spark, rows, "id", "group", "x", "y")
        for rows in (query_points, candidates)
    ]
    assert collect_sorted(nearest_neighbours(*dfs, places=3, fanout=4)) == sorted(
        expected
    )
