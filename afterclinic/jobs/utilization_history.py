"""Incrementally update the weekly utilization table from out-of-order encounters and sessions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from afterclinic.functions.calendar import loaded_between, week_start
from afterclinic.functions.numeric import holds
from afterclinic.operators.encounters import PROVIDER_WEEK, is_eligible, union_sessions
from afterclinic.plans.reports.utilization import weeks_with_use
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.increments import RunningTotals, overwrite_by_key
from afterclinic.sources.stored import StoredTable, by_day, by_month
from afterclinic.sources.workspace import get_job_dir
from afterclinic.study import PILOT, Study

# The last load date of each of the pilot's finished batches.
PILOT_CUTOFFS = (date(2024, 4, 30), date(2024, 5, 31), date(2024, 6, 30))


def utilization_incremental_merge(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    output: str | None = None,
    cutoffs: Sequence[date] = PILOT_CUTOFFS,
) -> DataFrame:
    """Merge loads in batches and return weekly tool usage. Counts match the utilization report.

    Batch n contains the rows loaded after cutoff n - 1 and through cutoff n, and a final batch
    contains the rest. `first_batch` is the batch that created a row, and `last_batch` is the latest
    to update it. Batches already finished at `output` are skipped. The final batch stays open, so
    later runs pick up newly loaded rows.
    """
    tables = Extracts(spark, source)
    history = UtilizationHistory(
        spark, output or get_job_dir(spark, "utilization_history", source)
    )
    for batch_id, (after, through) in enumerate(
        pairwise([None, *cutoffs, None]), start=1
    ):
        in_batch = loaded_between(after, through)
        encounters = tables["encounters"].filter(in_batch & is_eligible(study))
        incoming = union_sessions(
            encounters, tables["ambient_sessions"].filter(in_batch)
        )
        history.merge(incoming, batch_id, finished=through is not None)
    return history.weekly.read()


class UtilizationHistory:
    """Maintains the `weekly` table, all weeks' running totals (`tallies`) and an ID `journal`.

    The journal is append-only. It gets an entry when an ID's encounter or first session arrives, so
    there are at most two per ID, each flagging which of the two is new. A session that arrives
    before its encounter is stored with a null week and never expires.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.journal = StoredTable(spark, f"{output}/journal")
        tallies = StoredTable(spark, f"{output}/tallies", by_month("week_start"))
        self.tallies = RunningTotals(tallies, PROVIDER_WEEK, _sum_weekly_counts)
        self.weekly = StoredTable(spark, f"{output}/weekly", by_day("week_start"))

    def merge(self, incoming: DataFrame, batch_id: int, finished: bool = True) -> None:
        """Merge a batch of `union_sessions` output, unless it was already marked `finished`.

        Batch IDs must increase. Rows already processed in any batch are ignored.
        """
        self._catch_up()
        if not self.journal.has_batch(batch_id):
            last_finished = batch_id if finished else batch_id - 1
            self.journal.append(self._entries(incoming, batch_id), batch=last_finished)
            self._catch_up()

    def _catch_up(self) -> None:
        """Apply the journal's latest write to any downstream table that is behind."""
        version = self.journal.version
        if self.tallies.table.progress.get("journal_version", 0) < version:
            self.tallies.add(
                _to_count_deltas(self.journal.read_last_write()),
                journal_version=version,
            )
        if self.weekly.progress.get("journal_version", 0) < version:
            changed = self.tallies.last_changed()
            upserts = weeks_with_use(changed, "first_batch", "last_batch")
            overwrite_by_key(
                self.weekly, changed, upserts, PROVIDER_WEEK, journal_version=version
            )

    def _entries(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Build an entry for each ID whose encounter or first session is not yet in the journal."""
        columns = ["encounter_id", *PROVIDER_WEEK, "ambient"]
        with_week = incoming.withColumn("week_start", week_start("encounter_date"))
        records = with_week.select(*columns, lit(True).alias("new"))
        if self.journal.exists:
            ids = incoming.select("encounter_id").distinct()
            # IDs tend to increase over time, so this lower bound lets the scan skip most history.
            is_recent = (
                col("encounter_id") >= incoming.agg(F.min("encounter_id")).scalar()
            )
            existing = (
                self.journal.read()
                .filter(is_recent)
                .join(ids, "encounter_id", "left_semi")
            )
            records = records.union(existing.select(*columns, lit(False)))

        def is_first_seen(condition: Column) -> Column:
            return holds(bool_and(when(condition, col("new"))))

        return (
            records.groupBy("encounter_id")
            .agg(
                *[F.max(column).alias(column) for column in PROVIDER_WEEK],
                holds(bool_or("ambient")).alias("ambient"),
                is_first_seen(col("week_start").isNotNull()).alias("new_encounter"),
                is_first_seen(col("ambient")).alias("new_session"),
            )
            .filter(col("new_encounter") | col("new_session"))
            .withColumn("batch", lit(batch_id).cast("int"))
        )


def _to_count_deltas(entries: DataFrame) -> DataFrame:
    """Map journal entries to provider-week deltas. At most one dated entry per ID is ambient."""
    return entries.dropna(subset=["week_start"]).select(
        *PROVIDER_WEEK,
        col("new_encounter").cast("bigint").alias("total_encounters"),
        col("ambient").cast("bigint").alias("ambient_encounters"),
        when(col("ambient"), col("batch")).alias("first_batch"),
        col("batch").alias("last_batch"),
    )


def _sum_weekly_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(PROVIDER_WEEK).agg(
        *[
            F.sum(name).alias(name)
            for name in ("total_encounters", "ambient_encounters")
        ],
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )
