"""The provider roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from afterclinic.operators.joins import join_lookup
from afterclinic.operators.roster import labelled_roster, specialty_names
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.views import register_temp_views


def provider_roster(spark: SparkSession, source: Source) -> DataFrame:
    """Return active internal providers with their type, login, specialty and subspecialty.

    A provider needs a specialty or subspecialty line to be included, even if its code is unknown.
    The result is registered as the temp view `provider_roster`; see `register_temp_views`.
    """
    tables = Extracts(spark, source)
    logins = tables["employees"].select("user_id", col("login").alias("user_name"))
    roster = join_lookup(labelled_roster(tables), logins, "user_id", "left").select(
        "prov_id",
        "prov_name",
        "prov_type",
        "user_id",
        "user_name",
        "specialty",
        "subspecialty",
    )
    return register_temp_views(roster, "provider_roster")


def specialty_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return specialty and subspecialty for every provider with either, on the roster or not."""
    return specialty_names(Extracts(spark, source))
