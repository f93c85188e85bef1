"""Tool adoption and utilization over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    grouping,
    grouping_id,
    unix_date,
    when,
)

from afterclinic.functions.calendar import month_start
from afterclinic.functions.numeric import zero_if_null, safe_divide
from afterclinic.operators.encounters import (
    encounter_counts,
    pilot_visits,
    weekly_counts,
)
from afterclinic.operators.roster import specialty_names
from afterclinic.operators.runs import preceding_window, cumulative_window
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.study import PILOT, Study


def adoption_curve(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Compute weekly counts of new, returning and lapsed users, and overall utilization.

    Returning providers used the tool before, but not in the previous week. Lapsed providers used it
    in the previous week but not in the current one, whether or not they worked.
    """
    is_using = col("ambient_encounters") > 0
    provider_window = Window.partitionBy("visit_prov_id").orderBy("week_start")
    last_use = F.max(when(is_using, col("week_start"))).over(
        preceding_window(provider_window)
    )
    days_since_use = col("days_since_use")
    weekly_totals = (
        weekly_counts(pilot_visits(Extracts(spark, source), study))
        .withColumn("days_since_use", datediff("week_start", last_use))
        .groupBy("week_start")
        .agg(
            count("*").alias("working_providers"),
            count_if(is_using).alias("using_providers"),
            count_if(is_using & days_since_use.isNull()).alias("new_adopters"),
            count_if(is_using & (days_since_use > 7)).alias("returning_providers"),
            count_if(is_using & (days_since_use == 7)).alias("continuing"),
            safe_divide(F.sum("ambient_encounters"), F.sum("total_encounters")).alias(
                "use_share"
            ),
        )
    )
    # Only one row per calendar week remains, so unpartitioned windows are safe here.
    week_window = Window.orderBy(unix_date("week_start"))
    previous_users = zero_if_null(
        F.sum("using_providers").over(week_window.rangeBetween(-7, -7))
    )
    return weekly_totals.select(
        "week_start",
        "working_providers",
        "using_providers",
        "new_adopters",
        "returning_providers",
        (previous_users - col("continuing")).alias("lapsed_providers"),
        F.sum("new_adopters")
        .over(cumulative_window(week_window))
        .alias("cumulative_adopters"),
        "use_share",
    )


def utilization_cube(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Aggregate tool utilization by every combination of month, encounter type and specialty.

    Rolled-up dimensions are null and flagged in the `rolled_up` bitmask: 4 for month, 2 for type
    and 1 for specialty. Month and type are cubed per provider first. Each provider has one
    specialty, so counting those rows gives exact distinct provider counts.
    """
    tables = Extracts(spark, source)
    sum_exprs = [
        F.sum(name).alias(name) for name in ("total_encounters", "ambient_encounters")
    ]
    provider = "prov_id"
    month = "month_start"
    encounter_type = "encounter_type"
    grouping_sets = [
        [provider, month, encounter_type],
        [provider, month],
        [provider, encounter_type],
        [provider],
    ]
    per_provider = (
        pilot_visits(tables, study)
        .withColumns(
            {provider: col("visit_prov_id"), month: month_start("encounter_date")}
        )
        .groupBy(provider, month, encounter_type)
        .agg(*encounter_counts())
        .groupingSets(grouping_sets, provider, month, encounter_type)
        .agg(grouping_id().alias("subset"), *sum_exprs)
    )
    group_keys = ["subset", month, encounter_type]
    return (
        per_provider.join(specialty_names(tables), provider, "left")
        .groupingSets(
            [[*group_keys, "specialty"], group_keys], *group_keys, "specialty"
        )
        .agg(
            grouping("specialty").alias("all_specialties"),
            *sum_exprs,
            count("*").alias("working_providers"),
            count_if(col("ambient_encounters") > 0).alias("using_providers"),
        )
        .select(
            (2 * col("subset") + col("all_specialties")).cast("int").alias("rolled_up"),
            month,
            encounter_type,
            "specialty",
            "total_encounters",
            "ambient_encounters",
            safe_divide("ambient_encounters", "total_encounters").alias("use_share"),
            "working_providers",
            "using_providers",
        )
    )
