"""Cluster providers by the time of day at which they work outside scheduled hours."""

from __future__ import annotations

import warnings
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    posexplode,
    transform,
    var_pop,
    zip_with,
)

from afterclinic.functions.numeric import sum_or_zero
from afterclinic.functions.vectors import array_literal
from afterclinic.operators.activity import align_with_schedule, attribute_log
from afterclinic.operators.roster import roster_accounts
from afterclinic.operators.slots import scheduled_segments
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.workspace import checkpoint

HOURS, CLUSTERS = 24, 4
# Round centres to this many decimals to mask floating-point noise from task summation order.
CENTRE_DECIMALS = 12


def work_pattern_clusters(
    spark: SparkSession,
    source: Source,
    *,
    max_passes: int = 30,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Assign providers to up to four clusters by their hourly profile of outside-hours work.

    A profile is the share of a provider's positive outside-hours seconds in each hour of the day.
    K-means is initialized from each provider's busiest quarter of the day, which MLlib does not
    support, so the clusters are deterministic and never fit worse than that initial assignment. It
    stops when a pass reduces the total `squared_distance` to the cluster centres by less than the
    relative `tolerance`, and warns if it reaches `max_passes` before converging.
    """
    profiles = checkpoint(_build_hourly_profiles(Extracts(spark, source)))
    assignments = profiles.withColumn("cluster_id", col("peak_quarter"))
    centres, cost = _compute_centres(assignments)
    for _ in range(max_passes):
        if cost == 0:
            break
        distances = transform(
            array_literal(_reseed_empty_clusters(assignments, centres)),
            _squared_distance_to,
        )
        assignments = profiles.withColumn(
            "cluster_id", _index_of_extreme(array_min, distances)
        )
        previous_cost, (centres, cost) = cost, _compute_centres(assignments)
        if cost >= (1 - tolerance) * previous_cost:
            break
    else:
        warnings.warn(
            f"the groups were still improving after {max_passes} passes", stacklevel=2
        )
    distance = _squared_distance_to(_assigned_centre(centres)).alias("squared_distance")
    return assignments.select("prov_id", "peak_hour", "cluster_id", distance)


def _build_hourly_profiles(tables: Extracts) -> DataFrame:
    log = tables["activity_log"].filter(col("active_seconds") > 0)
    hourly_activity = align_with_schedule(
        attribute_log(log, roster_accounts(tables)), scheduled_segments(tables)
    )

    def sum_seconds_by_bucket(bucket_hours: int) -> Column:
        buckets = [
            col("hour").between(h, h + bucket_hours - 1)
            for h in range(0, HOURS, bucket_hours)
        ]
        return array(*[sum_or_zero("outside_seconds", bucket) for bucket in buckets])

    return (
        hourly_activity.filter(col("outside_seconds") > 0)
        .groupBy("prov_id")
        .agg(
            sum_seconds_by_bucket(1).alias("by_hour"),
            sum_seconds_by_bucket(HOURS // CLUSTERS).alias("by_quarter"),
            F.sum("outside_seconds").alias("seconds"),
        )
        .select(
            "prov_id",
            _index_of_extreme(array_max, col("by_hour")).alias("peak_hour"),
            _index_of_extreme(array_max, col("by_quarter")).alias("peak_quarter"),
            transform("by_hour", lambda x: x / col("seconds")).alias("profile"),
        )
    )


def _compute_centres(assignments: DataFrame) -> tuple[np.ndarray, float]:
    """Return the cluster centres (all zeros for empty clusters) and the total squared distance."""
    hourly_stats = (
        assignments.select("cluster_id", posexplode("profile").alias("hour", "share"))
        .groupBy("cluster_id", "hour")
        .agg(avg("share"), var_pop("share") * count("*"))
        .collect()
    )
    centres = np.zeros((CLUSTERS, HOURS))
    squared_errors = np.zeros((CLUSTERS, HOURS))
    for cluster, hour, mean, sum_of_squares in hourly_stats:
        centres[cluster, hour], squared_errors[cluster, hour] = mean, sum_of_squares
    return centres.round(CENTRE_DECIMALS), squared_errors.sum()


def _reseed_empty_clusters(assignments: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Return the non-empty centres, plus the worst-fitting profiles as seeds for empty clusters."""
    nonempty_centres = centres[centres.any(axis=1)]
    if len(nonempty_centres) == CLUSTERS:
        return nonempty_centres
    farthest_first = assignments.orderBy(
        _squared_distance_to(_assigned_centre(centres)).desc(), "prov_id"
    )
    seeds = farthest_first.select("profile").take(CLUSTERS - len(nonempty_centres))
    return np.vstack([nonempty_centres, *[seed.profile for seed in seeds]])


def _assigned_centre(centres: np.ndarray) -> Column:
    return array_literal(centres)[col("cluster_id")]


def _squared_distance_to(centre: Column) -> Column:
    diffs = zip_with("profile", centre, lambda share, mean: share - mean)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def _index_of_extreme(extreme_fn: Callable[[Column], Column], values: Column) -> Column:
    """Return the zero-based index of the first minimum or maximum in `values`."""
    return (array_position(values, extreme_fn(values)) - 1).cast("int")
