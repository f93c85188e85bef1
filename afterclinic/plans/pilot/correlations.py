"""Pairwise correlations between the panel's measures."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    get,
    lit,
    stack,
    stddev_pop,
    when,
)

from afterclinic.functions.numeric import safe_divide
from afterclinic.operators.labels import pad_labels
from afterclinic.operators.ranks import mean_rank, with_ranks
from afterclinic.plans.pilot.panel import OUTCOMES, load_or_build_panel
from afterclinic.sources.extracts import Source
from afterclinic.study import PILOT, Study

PAIRS = list(combinations(sorted([*OUTCOMES, "use_share"]), 2))


def panel_correlations(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    panel: str | None = None,
) -> DataFrame:
    """Compute Pearson and Spearman correlations between tool usage, workload and closure time.

    Each pair of measures uses the provider-weeks where both are non-null. Ranks are computed within
    those rows, and ties get their average rank. Correlations are null if a measure is constant.
    """
    key_cols = ["prov_id", "week_start"]
    stack_args = [
        arg for i, (a, b) in enumerate(PAIRS) for arg in (lit(i), col(a), col(b))
    ]
    pairs = (
        load_or_build_panel(spark, source, study, panel)
        .select(*key_cols, stack(lit(len(PAIRS)), *stack_args).alias("pair", "a", "b"))
        .dropna(subset=["a", "b"])
    )
    for col_name in "ab":
        ranked = with_ranks(pairs, ["pair"], col_name, tiebreak=key_cols)
        pairs = ranked.select(*pairs.columns, mean_rank().alias(f"rank_{col_name}"))

    a_names, b_names = (lit(list(names)) for names in zip(*PAIRS))
    return (
        pad_labels(pairs, "pair", range(len(PAIRS)))
        .groupBy("pair")
        .agg(
            get(a_names, "pair").alias("measure_a"),
            get(b_names, "pair").alias("measure_b"),
            count("a").alias("provider_weeks"),
            _correlation("a", "b").alias("pearson"),
            _correlation("rank_a", "rank_b").alias("spearman"),
        )
        .drop("pair")
    )


def _correlation(a: str, b: str) -> Column:
    """Compute `corr`, returning null for a constant column instead of an error or numerical noise."""
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return when(both_vary, safe_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)))
