"""Before-and-after comparisons of adopters against their own baselines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from afterclinic.functions.numeric import integer_divide, standard_error
from afterclinic.operators.ranks import exact_percentile, with_ranks
from afterclinic.plans.pilot.panel import (
    OUTCOMES,
    unpivot_outcomes,
    load_or_build_panel,
    pad_outcomes,
)
from afterclinic.sources.extracts import Source
from afterclinic.sources.workspace import checkpoint
from afterclinic.study import PILOT, Study

DRAWS_PER_TASK = 10**9


def pilot_before_after(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    panel: str | None = None,
) -> DataFrame:
    """Compare adopters' workload and closure time before and after their first use of the tool.

    Returns one row per outcome. Adopters with values in both periods are weighted equally, and the
    median change is exact.
    """
    changes = adopter_changes(load_or_build_panel(spark, source, study, panel))
    ranked_df = with_ranks(changes, ["measure"], "change", tiebreak=["prov_id"])
    return (
        pad_outcomes(ranked_df)
        .groupBy("measure")
        .agg(
            count("change").alias("providers"),
            avg("before").alias("mean_before"),
            avg("after").alias("mean_after"),
            avg("change").alias("mean_change"),
            exact_percentile("change", 0.5).alias("median_change"),
            standard_error("change").alias("std_error"),
        )
    )


def pilot_bootstrap_interval(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    panel: str | None = None,
    resamples: int = 4000,
) -> DataFrame:
    """Bootstrap 95% confidence intervals for adopters' mean changes by resampling providers.

    Unlike a standard error, the interval doesn't assume a normally distributed mean, which may not
    hold with a few high-volume providers. Sampling is hash-based, so results are reproducible.
    """
    changes = checkpoint(
        adopter_changes(load_or_build_panel(spark, source, study, panel))
    )
    means = bootstrap_means(changes, resamples)
    min_change = F.min("change")
    max_change = F.max("change")
    ci_bounds = [
        least(
            greatest(percentile("resampled", quantile), min_change), max_change
        ).alias(name)
        for name, quantile in (("ci_low", 0.025), ("ci_high", 0.975))
    ]
    return (
        pad_outcomes(changes.unionByName(means, allowMissingColumns=True))
        .groupBy("measure")
        .agg(
            count("change").alias("providers"),
            avg("change").alias("mean_change"),
            *ci_bounds,
        )
    )


def utilization_dose_response(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    panel: str | None = None,
) -> DataFrame:
    """Aggregate changes in workload and closure time by level of tool use.

    Each provider-week after the pilot's partial first week is compared with the provider's
    pre-pilot mean. `use_band` is 0 for no use, and 1 to 4 for the share of the week's encounters
    that used the tool, in 25% buckets.
    """
    week, value = col("week_start"), col("value")
    provider_window = Window.partitionBy("prov_id", "measure")
    return (
        unpivot_outcomes(load_or_build_panel(spark, source, study, panel))
        .withColumn(
            "change",
            value - avg(when(week < study.pilot_week, value)).over(provider_window),
        )
        .filter(week > study.pilot_week)
        .dropna(subset=["change", "use_share"])
        .groupBy("measure", ceil(4 * col("use_share")).cast("int").alias("use_band"))
        .agg(
            count("*").alias("provider_weeks"),
            count_distinct("prov_id").alias("providers"),
            avg("use_share").alias("mean_use_share"),
            avg("change").alias("mean_change"),
        )
    )


def adopter_changes(panel: DataFrame) -> DataFrame:
    """Return the means `before` and `after` adoption, and the `change`, per adopter and `measure`.

    The adoption week is excluded from both periods, and adopters missing either period are dropped.
    """
    week = col("week_start")
    adoption_week = col("adoption_week")
    value = col("value")
    return (
        unpivot_outcomes(panel.filter(adoption_week.isNotNull()))
        .groupBy("prov_id", "measure")
        .agg(
            avg(when(week < adoption_week, value)).alias("before"),
            avg(when(week > adoption_week, value)).alias("after"),
        )
        .withColumn("change", col("after") - col("before"))
        .filter(col("change").isNotNull())
    )


def bootstrap_means(
    changes: DataFrame, resamples: int, block_size: int = 1000
) -> DataFrame:
    """Return `resamples` bootstrap means per `measure`, in the `resampled` column.

    The n changes are split into blocks of `block_size`, so that no task holds them all. Each
    resample's n draws are allocated to blocks by counting where n uniform positions fall, and each
    block is then sampled locally with replacement. This is equivalent to the ordinary bootstrap,
    but avoids shuffling individual draws.
    """
    spark = changes.sparkSession
    counts = dict(changes.groupBy("measure").count().collect())

    def assign_draws_to_blocks(measure: str) -> DataFrame:
        sample_size = counts.get(measure, 0)
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            resamples * sample_size // DRAWS_PER_TASK,
        )
        return spark.range(
            0, resamples * sample_size, numPartitions=num_partitions
        ).select(
            lit(measure).alias("measure"),
            integer_divide(pmod(xxhash64("id"), lit(sample_size)), block_size).alias(
                "block"
            ),
            integer_divide(col("id"), sample_size).alias("resample"),
        )

    block_keys = ["measure", "block"]
    draw_counts = (
        reduce(DataFrame.union, map(assign_draws_to_blocks, OUTCOMES))
        .groupBy(*block_keys, "resample")
        .count()
        .groupBy(block_keys)
        .agg(collect_list(struct("resample", "count")).alias("shares"))
    )
    sampled_index = pmod(xxhash64("block", "resample", "draw"), size("changes")).cast(
        "int"
    )
    return (
        with_ranks(changes, ["measure"], "change", ["prov_id"])
        .withColumn("block", integer_divide(col("position"), block_size))
        # These partitions are small but expensive to sample from, so Spark must not coalesce them.
        .repartition(2 * spark.sparkContext.defaultParallelism, *block_keys)
        .groupBy(block_keys)
        .agg(sort_array(collect_list("change")).alias("changes"))
        .join(draw_counts.hint("merge"), block_keys)
        .select(*block_keys, "changes", inline("shares"))
        .withColumn("draw", explode(sequence(lit(1), "count")))
        .groupBy("measure", "resample")
        .agg(avg(get("changes", sampled_index)).alias("resampled"))
    )
