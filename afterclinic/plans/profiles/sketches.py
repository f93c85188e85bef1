"""Approximate quantiles, distinct counts and heavy hitters for the activity log.

Each task pre-aggregates its rows into one sketch per group, so data skew by activity or account
adds no extra cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    xxhash64,
)

from afterclinic.functions.calendar import day_of, month_start
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.stored import StoredTable
from afterclinic.sources.workspace import get_result_dir

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a normalized rank error below 0.06% at 99% confidence.
QUANTILE_SKETCH_SIZE = 5000
# Distinct counts use 2 ** 13 HyperLogLog registers, for a standard error of about 1%.
REGISTER_BITS = 13
# Tracking this many accounts limits each count's error to 0.1% of the month's rows.
TRACKED_ACCOUNTS = 3000

ACTIVITY_MONTH = ["activity_id", "month_start"]


def approx_activity_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of active seconds per activity, by month and overall.

    The overall row has a null month and merges the monthly sketches. Each quantile is an observed
    value with a normalized rank error within 0.2%.
    """
    monthly_sketches = (
        _dated_log(spark, source, "activity_id", "active_seconds")
        .groupBy(ACTIVITY_MONTH)
        .agg(
            kll_sketch_agg_bigint("active_seconds", QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            )
        )
    )
    estimates = [
        kll_sketch_get_quantile_bigint("sketch", lit(probability))
        .cast("int")
        .alias(name)
        for name, probability in QUANTILES.items()
    ]
    return (
        _by_month_and_overall(monthly_sketches)
        .agg(kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select(
            *ACTIVITY_MONTH,
            kll_sketch_get_n_bigint("sketch").alias("row_count"),
            *estimates,
        )
    )


def approx_activity_reach(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct accounts and account-hours per activity, by month and overall.

    Overwrites the table at `output` with HyperLogLog sketches per activity and month. All estimates
    come from that table, and `estimate_reach` can merge any of its months without rereading the log.
    """

    def build_hll_sketch(*key_cols: Column | str) -> Column:
        return hll_sketch_agg(xxhash64(*key_cols), REGISTER_BITS)

    sketch_table = StoredTable(
        spark, output or get_result_dir(spark, "activity_reach", source)
    )
    sketch_table.replace(
        _dated_log(spark, source, "activity_id", "user_id")
        .groupBy(ACTIVITY_MONTH)
        .agg(
            count("*").alias("row_count"),
            build_hll_sketch("user_id").alias("users"),
            build_hll_sketch(
                "user_id", day_of("activity_ts"), hour("activity_ts")
            ).alias("user_hours"),
        )
    )
    return estimate_reach(sketch_table.read())


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from stored sketches, by month and overall (null month)."""
    return _by_month_and_overall(sketches).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("users"),
        hll_sketch_estimate(hll_union_agg("user_hours")).alias("user_hours"),
    )


def approx_heavy_accounts(
    spark: SparkSession, source: Source, *, share: float = 0.02
) -> DataFrame:
    """Find each month's heavy hitters by log row count, such as shared or automated accounts.

    Includes every account with at least `share` of the rows, and none with less than `share / 2`.
    """
    k = int(2 / share)
    max_tracked = max(TRACKED_ACCOUNTS, 30 * k)
    top_accounts = call_function(
        "approx_top_k", col("user_id"), lit(k), lit(max_tracked)
    )
    return (
        _dated_log(spark, source, "user_id")
        .groupBy("month_start")
        .agg(top_accounts.alias("leaders"), count("*").alias("month_rows"))
        .select(
            "month_start",
            inline("leaders").alias("user_id", "estimated_rows"),
            "month_rows",
        )
        .filter(col("estimated_rows") >= 0.75 * share * col("month_rows"))
    )


def _by_month_and_overall(sketches: DataFrame) -> GroupedData:
    return sketches.groupingSets([ACTIVITY_MONTH, ["activity_id"]], *ACTIVITY_MONTH)


def _dated_log(spark: SparkSession, source: Source, *non_null_cols: str) -> DataFrame:
    log = Extracts(spark, source)["activity_log"].dropna(
        subset=["activity_ts", *non_null_cols]
    )
    return log.withColumn("month_start", month_start("activity_ts"))
