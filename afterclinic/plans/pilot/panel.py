"""The provider-week panel used to evaluate the pilot."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, stack, when

from afterclinic.functions.calendar import explode_weeks, week_start
from afterclinic.functions.numeric import safe_divide
from afterclinic.operators.activity import (
    WORKLOAD_MEASURES,
    provider_hours,
    workload_totals,
)
from afterclinic.operators.closure import (
    closure_series,
    closure_weeks,
    pooled_mean_days,
)
from afterclinic.operators.encounters import provider_visits
from afterclinic.operators.joins import join_lookup
from afterclinic.operators.labels import pad_labels
from afterclinic.operators.roster import roster_ids
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.stored import StoredTable
from afterclinic.sources.views import register_temp_views
from afterclinic.sources.workspace import get_result_dir
from afterclinic.study import PILOT, Period, Study

OUTCOMES = ["active_per_8h", "outside_per_8h", "close_days"]

FactBuilder = Callable[[Extracts, Study], DataFrame]


def provider_week_panel(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    output: str | None = None,
) -> DataFrame:
    """Compute workload, tool usage and closure time for every roster provider and observed week.

    The `_per_8h` rates are minutes per eight scheduled hours, null in weeks with no scheduled time.
    `adoption_week` is the provider's first week with an ambient encounter, and `close_days` is the
    pooled mean across all of the provider's accounts.

    Overwrites the table at `output` and replaces the temp view `provider_week_panel`.
    """
    table = StoredTable(
        spark, output or get_result_dir(spark, "provider_week_panel", source)
    )
    table.replace(
        build_panel(Extracts(spark, source), study), covers=_describe_coverage(study)
    )
    return register_temp_views(table.read(), "provider_week_panel")


def workload_facts(tables: Extracts, study: Study) -> DataFrame:
    """Return scheduled, active and outside-hours time by provider-hour."""
    weeks = study.observed.weeks
    hours = provider_hours(tables, Period(weeks[0], weeks[-1] + timedelta(days=6)))
    return hours.select("prov_id", "day", *WORKLOAD_MEASURES)


def baseline_workload_facts(tables: Extracts, study: Study) -> DataFrame:
    """Return pre-pilot `workload_facts`. Later log rows are filtered out before any shuffle."""
    return workload_facts(tables, study).filter(col("day") < study.pilot_week)


def visit_facts(tables: Extracts, study: Study) -> DataFrame:
    """Return one row per visit, with a flag for ambient tool usage."""
    visits = provider_visits(tables, study).select(
        "visit_prov_id", "encounter_date", "ambient"
    )
    return visits.toDF("prov_id", "day", "ambient")


def closure_facts(tables: Extracts, study: Study) -> DataFrame:
    """Return weekly closure totals for each provider's accounts."""
    accounts = tables["employees"].select("user_id", "prov_id")
    series = join_lookup(closure_series(tables, study), accounts, "user_id")
    weeks = closure_weeks(tables, study, series)
    return weeks.select(
        "prov_id", col("week_dt").alias("day"), "sum_seconds", "sample_size"
    )


ALL_FACT_BUILDERS = (workload_facts, visit_facts, closure_facts)
# Sufficient for analyses that only need pre-pilot weeks and adopter status.
BASELINE_FACT_BUILDERS = (baseline_workload_facts, visit_facts, closure_facts)


def build_panel(
    tables: Extracts, study: Study, builders: Sequence[FactBuilder] = ALL_FACT_BUILDERS
) -> DataFrame:
    """Build the panel from the given fact builders. Columns for omitted facts are left empty.

    Facts are unioned with a spine of one row per provider and week, then aggregated in one pass.
    """
    fact_types = dict.fromkeys(WORKLOAD_MEASURES, "bigint")
    fact_types |= {"ambient": "boolean", "sum_seconds": "double", "sample_size": "int"}
    facts = roster_ids(tables).select(
        "prov_id",
        explode_weeks(study.observed).alias("day"),
        lit(True).alias("in_panel"),
        *[lit(None).cast(dtype).alias(name) for name, dtype in fact_types.items()],
    )
    for build_facts in builders:
        facts = facts.unionByName(build_facts(tables, study), allowMissingColumns=True)

    usage_week = when(col("ambient_encounters") > 0, col("week_start"))
    return (
        facts.groupBy("prov_id", week_start("day").alias("week_start"))
        .agg(
            bool_or("in_panel").alias("in_panel"),
            *workload_totals(),
            count("ambient").alias("encounters"),
            count_if("ambient").alias("ambient_encounters"),
            pooled_mean_days().alias("close_days"),
        )
        .filter("in_panel")
        .select(
            "prov_id",
            "week_start",
            *WORKLOAD_MEASURES,
            safe_divide(8 * col("active_seconds"), "scheduled_minutes").alias(
                "active_per_8h"
            ),
            safe_divide(8 * col("outside_seconds"), "scheduled_minutes").alias(
                "outside_per_8h"
            ),
            "encounters",
            "ambient_encounters",
            safe_divide("ambient_encounters", "encounters").alias("use_share"),
            F.min(usage_week)
            .over(Window.partitionBy("prov_id"))
            .alias("adoption_week"),
            "close_days",
        )
    )


def load_or_build_panel(
    spark: SparkSession,
    source: Source,
    study: Study,
    panel_path: str | None,
    builders: Sequence[FactBuilder] = ALL_FACT_BUILDERS,
) -> DataFrame:
    """Load the panel from `panel_path`, or build it from the source if no path is given."""
    if not panel_path:
        return build_panel(Extracts(spark, source), study, builders)
    table = StoredTable(spark, panel_path)
    if table.progress.get("covers") != _describe_coverage(study):
        raise ValueError(f"{panel_path} holds no panel of {_describe_coverage(study)}")
    return table.read()


def is_adopter() -> Column:
    """Check whether a panel row belongs to a provider who adopts the tool at any point."""
    return col("adoption_week").isNotNull()


def unpivot_outcomes(panel: DataFrame) -> DataFrame:
    """Unpivot the `OUTCOMES` columns into `measure` and `value`, keeping null values."""
    stack_args = [arg for name in OUTCOMES for arg in (lit(name), col(name))]
    outcome = stack(lit(len(OUTCOMES)), *stack_args).alias("measure", "value")
    return panel.select("prov_id", "week_start", "adoption_week", "use_share", outcome)


def pad_outcomes(df: DataFrame) -> DataFrame:
    """Add a null placeholder row per `measure` so that every outcome appears after aggregation."""
    return pad_labels(df, "measure", OUTCOMES)


def _describe_coverage(study: Study) -> str:
    return f"{study.observed.first} to {study.observed.last} with a pilot from {study.pilot_start}"
