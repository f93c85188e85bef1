"""The reporting roster: active, internal providers with a specialty or subspecialty line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from afterclinic.functions.text import provider_type
from afterclinic.operators.joins import join_lookup
from afterclinic.sources.extracts import Extracts

# Line numbers of a provider's specialty and subspecialty, and the label for a missing subspecialty.
SPECIALTY_LINE, SUBSPECIALTY_LINE = 1, 2
NO_SUBSPECIALTY = "(None Listed)"


def is_active_internal() -> Column:
    """Return whether a provider record is active and internal to the organisation."""
    return (col("active_status") == 1) & (col("source_type") == 1)


def reportable_specialty_lines(tables: Extracts) -> DataFrame:
    """Return the specialty and subspecialty lines. No report uses later lines."""
    return tables["provider_specialties"].filter(
        col("line").isin(SPECIALTY_LINE, SUBSPECIALTY_LINE)
    )


def roster_ids(tables: Extracts) -> DataFrame:
    """Return the `prov_id` of every roster provider."""
    active = tables["providers"].filter(is_active_internal()).select("prov_id")
    return active.join(reportable_specialty_lines(tables), "prov_id", "left_semi")


def roster_accounts(tables: Extracts) -> DataFrame:
    """Return each `user_id` whose work is attributed to a roster provider, with that `prov_id`.

    Attribution uses the account's `prov_id`. The login on the provider record is ignored.
    """
    accounts = tables["employees"].select("user_id", "prov_id")
    return join_lookup(accounts, roster_ids(tables), "prov_id", "left_semi")


def specialty_names(tables: Extracts) -> DataFrame:
    """Return `specialty` and `subspecialty` for every `prov_id` that has either line."""
    lines = join_lookup(
        reportable_specialty_lines(tables),
        tables["specialties"],
        "specialty_code",
        "left",
    )

    def name_for_line(line: int) -> Column:
        return F.max(when(col("line") == line, col("name")))

    return lines.groupBy("prov_id").agg(
        name_for_line(SPECIALTY_LINE).alias("specialty"),
        coalesce(name_for_line(SUBSPECIALTY_LINE), lit(NO_SUBSPECIALTY)).alias(
            "subspecialty"
        ),
    )


def labelled_roster(tables: Extracts) -> DataFrame:
    """Return roster providers with their name, reporting type, login account and specialties."""
    return (
        tables["providers"]
        .filter(is_active_internal())
        .select(
            "prov_id",
            "prov_name",
            provider_type("prov_type").alias("prov_type"),
            "user_id",
        )
        .join(specialty_names(tables), "prov_id")
    )
