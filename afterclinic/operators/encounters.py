"""Encounters, flagged by whether the ambient documentation tool was used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from afterclinic.functions.calendar import week_start
from afterclinic.operators.dealing import repartition_for_aggregation
from afterclinic.sources.extracts import Extracts
from afterclinic.study import Study

PROVIDER_WEEK = ["visit_prov_id", "week_start"]


def is_visit(study: Study) -> Column:
    """Return whether an encounter has a date and a type for which the tool may be used."""
    has_date = col("encounter_date").isNotNull()
    return has_date & col("encounter_type").isin(*study.encounter_types)


def in_pilot(study: Study) -> Column:
    """Return whether an encounter took place on or after the pilot start date."""
    return col("encounter_date") >= study.pilot_start


def is_eligible(study: Study) -> Column:
    """Return whether an encounter is a visit during the pilot."""
    return is_visit(study) & in_pilot(study)


def union_sessions(encounters: DataFrame, sessions: DataFrame) -> DataFrame:
    """Union encounters and sessions, batch or streaming, flagging session rows as `ambient`."""
    return encounters.select(
        "encounter_id", "visit_prov_id", "encounter_date", "encounter_type"
    ).unionByName(
        sessions.select("encounter_id", lit(True).alias("ambient")),
        allowMissingColumns=True,
    )


def deduplicate_encounters(unioned: DataFrame) -> DataFrame:
    """Reduce `union_sessions` output to one row per encounter id.

    Ids that appear only in sessions get a null date. Encounter rows that share an id are
    duplicates. A single aggregation removes them and flags encounters with sessions, and partial
    aggregation reduces a hot id to one row per task before the shuffle.
    """
    detail_columns = ["visit_prov_id", "encounter_date", "encounter_type"]
    return unioned.groupBy("encounter_id").agg(
        *[F.max(column).alias(column) for column in detail_columns],
        (count("ambient") > 0).alias("ambient"),
    )


def flagged_encounters(tables: Extracts, condition: Column) -> DataFrame:
    """Return deduplicated, dated encounters that match `condition`, with an `ambient` flag."""
    unioned = union_sessions(
        tables["encounters"].filter(condition), tables["ambient_sessions"]
    )
    deduplicated = deduplicate_encounters(
        repartition_for_aggregation(unioned, ["encounter_id"])
    )
    return deduplicated.filter(col("encounter_date").isNotNull())


def provider_visits(tables: Extracts, study: Study) -> DataFrame:
    """Return visits with a provider, on any date. Pre-pilot visits are never flagged `ambient`."""
    visits = flagged_encounters(
        tables, is_visit(study) & col("visit_prov_id").isNotNull()
    )
    return visits.withColumn("ambient", col("ambient") & in_pilot(study))


def pilot_visits(tables: Extracts, study: Study) -> DataFrame:
    """Return eligible encounters that have a provider, with an `ambient` flag."""
    return flagged_encounters(
        tables, is_eligible(study) & col("visit_prov_id").isNotNull()
    )


def latest_pilot_visit(tables: Extracts, study: Study) -> Column:
    """Return the latest `pilot_visits` date, which ends follow-up, as a scalar subquery."""
    visits = tables["encounters"].filter(
        is_eligible(study) & col("visit_prov_id").isNotNull()
    )
    return visits.agg(F.max("encounter_date")).scalar()


def encounter_counts() -> list[Column]:
    """Return the `total_encounters` and `ambient_encounters` aggregates for flagged encounters."""
    return [
        count("*").alias("total_encounters"),
        count_if("ambient").alias("ambient_encounters"),
    ]


def weekly_counts(encounters: DataFrame) -> DataFrame:
    """Compute `encounter_counts` per provider and week from flagged encounters."""
    week = week_start("encounter_date").alias("week_start")
    return encounters.groupBy("visit_prov_id", week).agg(*encounter_counts())
