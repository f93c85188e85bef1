"""Workload by specialty. Names are matched exactly, and null specialties form their own group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofweek, explode, lit, when

from afterclinic.functions.calendar import (
    SATURDAY,
    SUNDAY,
    explode_hours,
    explode_range,
    month_start,
)
from afterclinic.functions.numeric import zero_if_null, safe_divide, sum_or_zero
from afterclinic.operators.activity import provider_hours, workload_totals
from afterclinic.operators.joins import join_null_safe
from afterclinic.operators.labels import pad_labels
from afterclinic.operators.ranks import exact_percentile, with_ranks
from afterclinic.operators.roster import labelled_roster
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.workspace import checkpoint
from afterclinic.study import PILOT, Study


def specialty_workload_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up scheduled, active and outside-hours time by specialty and provider type.

    `grain` is 'type', 'specialty' or 'all', which distinguishes subtotals from null labels.
    Providers with no activity are included, and the 'all' row is returned even for an empty roster.
    """
    tables = Extracts(spark, source)
    provider_totals_df = (
        provider_hours(tables).groupBy("prov_id").agg(*workload_totals())
    )
    roster_totals_df = labelled_roster(tables).join(
        provider_totals_df, "prov_id", "left"
    )
    grain = col("grain")
    exploded_df = roster_totals_df.withColumn(
        "grain", explode(lit(["type", "specialty", "all"]))
    )
    return (
        pad_labels(exploded_df, "grain", ["all"])
        .groupBy(
            "grain",
            when(grain != "all", col("specialty")).alias("specialty"),
            when(grain == "type", col("prov_type")).alias("prov_type"),
        )
        .agg(count("prov_id").alias("providers"), *workload_totals())
        .withColumn("outside_share", safe_divide("outside_seconds", "active_seconds"))
    )


def specialty_peer_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each provider's monthly share of outside-hours work against specialty peers.

    The peer group is every provider in the specialty with logged time that month, including the
    provider. Quartiles are exact, and `peer_rank` is the fraction of other peers with a lower share.
    """
    tables = Extracts(spark, source)
    shares_df = (
        provider_hours(tables)
        .groupBy("prov_id", month_start("day").alias("month_start"))
        .agg(
            safe_divide(
                sum_or_zero("outside_seconds"), sum_or_zero("active_seconds")
            ).alias("outside_share")
        )
        .filter(col("outside_share").isNotNull())
        .join(labelled_roster(tables).select("prov_id", "specialty"), "prov_id")
    )
    peer_keys = ["month_start", "specialty"]
    ranked_df = checkpoint(
        with_ranks(shares_df, peer_keys, "outside_share", tiebreak=["prov_id"])
    )
    percentiles = {"peer_p25": 0.25, "peer_median": 0.5, "peer_p75": 0.75}
    quartiles_df = ranked_df.groupBy(peer_keys).agg(
        *[
            exact_percentile("outside_share", fraction).alias(name)
            for name, fraction in percentiles.items()
        ]
    )
    return join_null_safe(ranked_df, quartiles_df, peer_keys).select(
        "prov_id",
        *peer_keys,
        "outside_share",
        col("group_rows").alias("peers"),
        *percentiles,
        zero_if_null(safe_divide("below", col("group_rows") - 1)).alias("peer_rank"),
    )


def weekday_hour_heatmap(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Return mean active and outside-hours minutes by specialty, day of week and hour.

    Each specialty has all 168 cells, with Sunday as day 1. Means are per roster provider, including
    those with no activity, and per week of the observed period.
    """
    tables = Extracts(spark, source)
    roster_df = labelled_roster(tables).select("prov_id", "specialty")
    group_keys = ["specialty", "day_of_week", "hour_of_day"]
    workload_df = (
        provider_hours(tables, study.observed)
        .filter("logged")
        .groupBy(
            "prov_id",
            dayofweek("day").alias("day_of_week"),
            col("hour").alias("hour_of_day"),
        )
        .agg(*workload_totals())
        .join(roster_df, "prov_id")
    )
    grid_df = (
        roster_df.groupBy("specialty")
        .agg(count("*").alias("members"))
        .withColumn("day_of_week", explode_range(SUNDAY, SATURDAY))
        .withColumn("hour_of_day", explode_hours())
    )

    def mean_minutes(seconds_col: str) -> Column:
        return (
            sum_or_zero(seconds_col)
            / 60
            / (len(study.observed.weeks) * F.max("members"))
        )

    return (
        workload_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            count("prov_id").alias("active_providers"),
            mean_minutes("active_seconds").alias("mean_active_minutes"),
            mean_minutes("outside_seconds").alias("mean_outside_minutes"),
        )
    )
