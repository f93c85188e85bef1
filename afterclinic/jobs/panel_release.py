"""Release a pseudonymized provider-week panel for external analysts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, sha2, struct, when

from afterclinic.operators.activity import WORKLOAD_MEASURES
from afterclinic.operators.joins import join_lookup
from afterclinic.operators.labels import pad_labels
from afterclinic.operators.roster import labelled_roster
from afterclinic.plans.pilot.panel import load_or_build_panel
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.stored import StoredTable
from afterclinic.sources.workspace import materialize, get_result_dir
from afterclinic.study import PILOT, Study

# Public placeholder for test runs only. It provides no security.
TRIAL_SECRET = "trial-key"

MASKING_LEVELS = ["none", "type", "both", "withheld"]
RELEASED_METRICS = [
    *WORKLOAD_MEASURES,
    "encounters",
    "ambient_encounters",
    "adoption_week",
    "close_days",
]


def study_panel_release(
    spark: SparkSession,
    source: Source,
    *,
    secret: str = TRIAL_SECRET,
    min_group: int = 5,
    study: Study = PILOT,
    panel: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write and return the pseudonymized panel, masking rare specialties and provider types.

    Providers keep both labels if at least `min_group` share them. Otherwise the type is masked,
    then the specialty if the group is still too small. Groups that remain too small are withheld.
    `study_id` is the SHA-256 of the secret and the provider ID. Anyone who knows the secret can
    brute-force the IDs, so pass a private secret for any external release.

    Each run overwrites three tables. Only `<output>/release` should be shared. `<output>/link` is
    the crosswalk to provider IDs, and `<output>/masking` counts providers per masking level. The
    release is computed first, so a failure there changes nothing. All three record the run ID.
    """
    if not secret or min_group < 1:
        raise ValueError("a release needs a secret and a positive group size")
    output = output or get_result_dir(spark, "panel_release", source)
    providers = _mask_small_groups(labelled_roster(Extracts(spark, source)), min_group)
    study_id = sha2(concat(lit(f"{secret}:"), "prov_id"), 256)
    released_providers = providers.filter(col("masked") != "withheld").withColumn(
        "study_id", study_id
    )

    label_cols = ["specialty", "prov_type", "masked", "group_size"]
    provider_weeks = load_or_build_panel(spark, source, study, panel).join(
        released_providers, "prov_id"
    )
    release_df = provider_weeks.select(
        "study_id", "week_start", *label_cols, *RELEASED_METRICS
    )
    release = StoredTable(spark, f"{output}/release")
    # Repartition and sort so the join's file and row order does not leak the real provider IDs.
    release_df = release_df.repartition("study_id").sortWithinPartitions(
        "study_id", "week_start"
    )
    run_id = uuid.uuid4().hex
    release.replace(release_df, run=run_id)
    StoredTable(spark, f"{output}/link").replace(
        released_providers.select("study_id", "prov_id"), run=run_id
    )

    masking_counts = pad_labels(providers, "masked", MASKING_LEVELS).groupBy("masked")
    masking_counts = masking_counts.agg(count("prov_id").alias("providers"))
    StoredTable(spark, f"{output}/masking").replace(masking_counts, run=run_id)
    return release.read()


def read_release_crosswalk(spark: SparkSession, output: str) -> DataFrame:
    """Read a release's `study_id` to `prov_id` crosswalk, raising if their run IDs differ."""
    release, crosswalk = (
        StoredTable(spark, f"{output}/{name}") for name in ("release", "link")
    )
    if release.progress.get("run") != crosswalk.progress.get("run"):
        raise ValueError(
            f"the release at {output} was stopped before its link; run it again"
        )
    return crosswalk.read()


def _mask_small_groups(roster: DataFrame, min_group: int) -> DataFrame:
    """Mask the labels of small groups and add each provider's `masked` level and `group_size`."""
    providers = roster.select(
        "prov_id", "specialty", "prov_type", lit("none").alias("masked")
    )
    providers = materialize(providers)
    meets_min_size = col("group_size") >= min_group
    for level, cols_to_mask in zip(
        MASKING_LEVELS[1:], (["prov_type"], ["specialty"], [])
    ):
        grouped = providers.withColumn(
            "group", struct("masked", "specialty", "prov_type")
        )
        group_sizes = grouped.groupBy("group").agg(count("*").alias("group_size"))
        with_group_size = join_lookup(
            grouped.drop("group_size"), group_sizes, "group"
        ).drop("group")
        mask_exprs = {"masked": when(meets_min_size, col("masked")).otherwise(level)}
        mask_exprs |= {
            column: when(meets_min_size, col(column)) for column in cols_to_mask
        }
        providers = materialize(with_group_size.withColumns(mask_exprs))
    return providers
