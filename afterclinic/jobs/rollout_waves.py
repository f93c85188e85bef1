"""Assign providers to waves so that the next rollout phase is a randomized trial."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
)

from afterclinic.functions.numeric import integer_divide
from afterclinic.operators.labels import pad_labels
from afterclinic.operators.ranks import with_ranks
from afterclinic.operators.roster import SPECIALTY_LINE
from afterclinic.plans.pilot.panel import (
    is_adopter,
    load_or_build_panel,
    visit_facts,
    workload_facts,
)
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.stored import StoredTable
from afterclinic.sources.workspace import get_job_dir
from afterclinic.study import PILOT, Study


def rollout_wave_assignment(
    spark: SparkSession,
    source: Source,
    *,
    waves: int = 4,
    seed: int = 1,
    study: Study = PILOT,
    panel: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Assign a random rollout wave to each provider with encounters who has not adopted the tool.

    The waves are balanced by specialty and outside-hours work; see `assign_waves`.
    `<output>/allocation` stores the assignments with their `seed`, and `<output>/balance` stores
    each wave's size and mean outside-hours seconds.

    The allocation is generated once. Reruns return it unchanged, even if the extracts have changed.
    A different seed or number of waves requires a different output path.
    """
    if waves < 1:
        raise ValueError("a rollout needs at least one wave")
    output = output or get_job_dir(spark, "rollout_waves", (source, waves, seed))
    allocation = StoredTable(spark, f"{output}/allocation")
    design = {"waves": waves, "seed": seed}
    if not allocation.exists:
        provider_weeks = load_or_build_panel(
            spark, source, study, panel, [workload_facts, visit_facts]
        )
        assignments = assign_waves(
            _candidates(provider_weeks, Extracts(spark, source)), waves, seed
        )
        allocation.replace(
            assignments.withColumn("seed", lit(seed).cast("bigint")), **design
        )
    elif allocation.progress != design:
        raise ValueError(f"{output} holds an allocation with {allocation.progress}")

    balance = StoredTable(spark, f"{output}/balance")
    if not balance.exists:
        by_wave = pad_labels(allocation.read(), "wave", range(1, waves + 1)).groupBy(
            "wave"
        )
        mean = avg("outside_seconds").alias("mean_outside_seconds")
        balance.replace(by_wave.agg(count("prov_id").alias("providers"), mean))
    return allocation.read().drop("seed")


def assign_waves(providers: DataFrame, waves: int, seed: int) -> DataFrame:
    """Add 1-based `block`, `place` (within the block) and `wave` by stratified block randomization.

    Within each specialty, providers are sorted by `outside_seconds` descending, then by ID, and
    split into blocks of size `waves`. Each block gets its own random permutation of the waves; an
    incomplete block uses a prefix of it. Waves are ordered by the SHA-256 of
    `seed:specialty:block:wave`, so the assignment is auditable and independent of input order.
    """
    with_sort_key = providers.withColumn("most_first", -col("outside_seconds"))
    ranked = with_ranks(with_sort_key, ["specialty_code"], "most_first", ["prov_id"])
    with_blocks = ranked.select(
        *providers.columns,
        (integer_divide(col("position"), waves) + 1).cast("int").alias("block"),
        (col("position") % waves + 1).cast("int").alias("place"),
    )
    block_key = (
        lit(seed),
        coalesce(col("specialty_code").cast("string"), lit("")),
        "block",
    )
    wave_hashes = transform(
        sequence(lit(1), lit(waves)),
        lambda wave: struct(
            sha2(concat_ws(":", *block_key, wave), 256), wave.alias("wave")
        ),
    )
    return with_blocks.withColumn(
        "wave", element_at(sort_array(wave_hashes), col("place"))["wave"]
    )


def _candidates(panel: DataFrame, tables: Extracts) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("encounters", "outside_seconds")]
    non_adopters = (
        panel.filter(~is_adopter())
        .groupBy("prov_id")
        .agg(*totals)
        .filter("encounters > 0")
    )
    specialties = tables["provider_specialties"].filter(col("line") == SPECIALTY_LINE)
    with_specialty = non_adopters.join(specialties, "prov_id", "left")
    return with_specialty.select("prov_id", "specialty_code", "outside_seconds")
