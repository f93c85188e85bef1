"""Peer effects on tool adoption among department colleagues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    nullifzero,
    when,
)

from afterclinic.functions.numeric import zero_if_null, sum_or_zero
from afterclinic.operators.colleagues import (
    department_members,
    provider_department_sets,
    count_colleagues_by_label,
)
from afterclinic.operators.encounters import pilot_visits, weekly_counts
from afterclinic.operators.runs import preceding_window
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.workspace import materialize
from afterclinic.study import PILOT, Study


def colleague_adoption_spread(
    spark: SparkSession, source: Source, *, study: Study = PILOT, bands: int = 4
) -> DataFrame:
    """Compute weekly adoption rates by the share of department colleagues who adopted earlier.

    A provider, on the roster or not, is at risk in each week with an eligible encounter, up to and
    including their adoption week. Colleagues are the distinct other providers with a closure series
    in any of the provider's departments. Exposure is the share of colleagues who adopted in earlier
    weeks, and `exposure_band` is `ceil(exposure * bands)`. Both are null without colleagues.
    """
    tables = Extracts(spark, source)
    week = col("week_start")
    weeks = weekly_counts(pilot_visits(tables, study)).withColumnRenamed(
        "visit_prov_id", "prov_id"
    )
    first_use = F.min(when(col("ambient_encounters") > 0, week))
    weeks = weeks.withColumn("adopted", first_use.over(Window.partitionBy("prov_id")))
    weeks = weeks.filter(isnull("adopted") | (week <= col("adopted")))
    at_risk = materialize(
        weeks.select("prov_id", week, (week == col("adopted")).alias("adopts"))
    )

    members = materialize(department_members(tables, study))
    adoptions = at_risk.filter("adopts").select("prov_id", week)
    providers = materialize(
        provider_department_sets(members).join(adoptions, "prov_id", "left")
    )
    at_risk_with_departments = at_risk.join(
        providers.drop("week_start"), "prov_id", "left"
    )
    # For each department set (`circle`) and week, count its at-risk providers and the adoptions in
    # its departments. Providers who never adopt have a null week.
    colleague_counts = count_colleagues_by_label(members, providers, "week_start")
    department_set_weeks = (
        at_risk_with_departments.unionByName(colleague_counts, allowMissingColumns=True)
        .groupBy("circle", week)
        .agg(
            count("prov_id").alias("at_risk"),
            count_if("adopts").alias("new_adopters"),
            sum_or_zero("providers").alias("providers"),
        )
    )
    set_window = Window.partitionBy("circle")
    prior_weeks_window = preceding_window(set_window.orderBy(week.asc_nulls_last()))
    exposures = department_set_weeks.select(
        "*",
        zero_if_null(F.sum("providers").over(prior_weeks_window)).alias("ahead"),
        nullifzero(greatest(F.sum("providers").over(set_window) - 1, lit(0))).alias(
            "colleagues"
        ),
    ).filter(col("at_risk") > 0)

    prior_adopters = col("ahead")
    colleagues = col("colleagues")
    total_at_risk = F.sum("at_risk")
    band = ceil(bands * prior_adopters / colleagues).cast("int").alias("exposure_band")
    return exposures.groupBy(week, band).agg(
        total_at_risk.alias("at_risk"),
        F.sum("new_adopters").alias("new_adopters"),
        (F.sum("new_adopters") / total_at_risk).alias("adoption_rate"),
        (F.sum(col("at_risk") * (prior_adopters / colleagues)) / total_at_risk).alias(
            "mean_exposure"
        ),
    )
