"""Raking weights that make adopters representative of the full roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, least, lit, struct

from afterclinic.operators.encounters import pilot_visits
from afterclinic.operators.joins import join_lookup
from afterclinic.operators.roster import labelled_roster
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.workspace import checkpoint
from afterclinic.study import PILOT, Study

MARGINS = ["specialty", "prov_type"]


def adopter_raking_weights(
    spark: SparkSession, source: Source, *, study: Study = PILOT, sweeps: int = 20
) -> DataFrame:
    """Compute adopter weights that match the roster's specialty and provider type distributions.

    Use the weights to extrapolate pilot results. The target population is the roster providers
    whose specialty and type each occur among adopters, and the weights sum to its size.
    """
    tables = Extracts(spark, source)
    adopter_flags = (
        pilot_visits(tables, study)
        .groupBy(col("visit_prov_id").alias("prov_id"))
        .agg(bool_or("ambient").alias("adopter"))
    )
    providers = checkpoint(
        labelled_roster(tables)
        .select("prov_id", struct(MARGINS).alias("cell"))
        .join(adopter_flags, "prov_id", "left")
    )
    cells = providers.groupBy("cell").agg(
        count("*").alias("providers"), count_if("adopter").alias("adopters")
    )
    weights = rake(cells.select("*", "cell.*"), sweeps).select("cell", "weight")
    return join_lookup(providers.filter("adopter"), weights, "cell").select(
        "prov_id", "cell.*", "weight"
    )


def rake(cells: DataFrame, sweeps: int, one_task_cells: int = 100_000) -> DataFrame:
    """Weight each cell's `adopters` to the `providers` margins by iterative proportional fitting.

    Each of the `sweeps` iterations scales `weight` so that weighted adopter counts match provider
    counts, first by specialty and then by type. Up to `one_task_cells` rows are processed in a
    single partition to avoid shuffles; larger inputs stay distributed and are checkpointed after
    every iteration.
    """
    use_single_partition = cells.count() <= one_task_cells
    if use_single_partition:
        cells = cells.repartition(1)
    windows = {f"{margin}_target": Window.partitionBy(margin) for margin in MARGINS}
    min_adopters = least(
        *[F.sum("adopters").over(window) for window in windows.values()]
    )
    cells = (
        cells.withColumn("represented", min_adopters > 0)
        .filter("represented")
        .withColumns(
            {name: F.sum("providers").over(window) for name, window in windows.items()}
        )
        .filter(col("adopters") > 0)
        .withColumn("weight", lit(1.0))
    )
    for _ in range(sweeps):
        for target, window in windows.items():
            weighted_sum = F.sum(col("weight") * col("adopters")).over(window)
            cells = cells.withColumn(
                "weight", col("weight") * col(target) / weighted_sum
            )
        if not use_single_partition:
            cells = checkpoint(cells)
    return cells
