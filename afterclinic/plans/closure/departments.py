"""Encounter time to close, aggregated by department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number

from afterclinic.functions.calendar import month_start
from afterclinic.operators.closure import (
    SAME_DAY,
    THREE_DAY,
    closure_series,
    closure_weeks,
    pooled_mean_days,
)
from afterclinic.operators.joins import join_lookup
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.study import PILOT, Study


def department_closure_weekly(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Compute mean time to close by department and week, weighting users by encounter count.

    The two share columns are the fractions of the department's series that met each target. Series
    with an unknown department are grouped under a null id.
    """
    tables = Extracts(spark, source)
    departments = tables["departments"].withColumn("known_id", col("department_id"))
    series = join_lookup(
        closure_series(tables, study), departments, "department_id", "left"
    )

    def share_within(max_days: int) -> Column:
        return count_if(col("mean_days") <= max_days) / count("*")

    return (
        closure_weeks(tables, study, series)
        .groupBy(col("known_id").alias("department_id"), "week_dt", "department_name")
        .agg(
            count("*").alias("series_count"),
            F.sum("sample_size").alias("closed_encounters"),
            pooled_mean_days().alias("mean_days"),
            share_within(SAME_DAY).alias("same_day_share"),
            share_within(THREE_DAY).alias("three_day_share"),
        )
    )


def slowest_closers(
    spark: SparkSession, source: Source, *, study: Study = PILOT, places: int = 3
) -> DataFrame:
    """Return the `places` users with the longest mean time to close per department and month.

    A user's series in a department are pooled, unknown users and departments are excluded, and ties
    are broken by ascending user id. Each task keeps only its local top N before the final shuffle,
    so large departments do not cause skew.
    """
    tables = Extracts(spark, source)
    series = closure_series(tables, study)
    for table, join_key in (("departments", "department_id"), ("employees", "user_id")):
        series = join_lookup(
            series, tables[table].select(join_key), join_key, "left_semi"
        )
    partition_keys = ["department_id", "month_start"]
    rank = row_number().over(
        Window.partitionBy(partition_keys).orderBy(desc("mean_days"), "user_id")
    )
    return (
        closure_weeks(tables, study, series)
        .groupBy(
            "department_id", month_start("week_dt").alias("month_start"), "user_id"
        )
        .agg(
            F.sum("sample_size").alias("closed_encounters"),
            pooled_mean_days().alias("mean_days"),
        )
        .select(
            *partition_keys,
            rank.alias("place"),
            "user_id",
            "closed_encounters",
            "mean_days",
        )
        .filter(col("place") <= places)
    )
