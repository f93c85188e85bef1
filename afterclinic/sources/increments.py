"""Incremental table updates whose cost scales with the size of the change rather than the table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from afterclinic.operators.joins import join_null_safe
from afterclinic.sources.stored import StoredTable
from afterclinic.sources.workspace import materialize

# Reduces a DataFrame to one row per key, preserving its columns.
Combine = Callable[[DataFrame], DataFrame]


def read_matching_rows(
    table: StoredTable, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Read the stored rows whose key appears in `df`, scanning only the partitions `df` maps to.

    `df` is evaluated twice. Materializing it also avoids shuffling the table if the batch is small.
    """
    return join_null_safe(table.read(table.parts_of(df)), df, key, "left_semi")


def replace_rows(
    table: StoredTable,
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    **progress: Any,
) -> None:
    """Delete the rows in `old_df` and insert `new_df`, rewriting only partitions with deletions."""
    partitions = table.parts_of(old_df)
    unchanged_df = join_null_safe(table.read(partitions), old_df, key, "left_anti")
    table.replace(
        unchanged_df.unionByName(table.gathered(new_df)), partitions, **progress
    )


def overwrite_by_key(
    table: StoredTable,
    keys_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    **progress: Any,
) -> None:
    """Delete any stored rows that match `keys_df` and insert `new_df`."""
    if table.exists:
        replace_rows(
            table,
            materialize(read_matching_rows(table, keys_df, key)),
            new_df,
            key,
            **progress,
        )
    else:
        table.append(new_df, **progress)


def upsert(
    table: StoredTable,
    updates_df: DataFrame,
    key: Sequence[str],
    combine: Combine,
    **progress: Any,
) -> None:
    """Upsert `updates_df`, using `combine` to merge incoming and stored rows with the same key."""
    if not table.exists:
        table.append(combine(updates_df), **progress)
        return
    updates_df = materialize(combine(updates_df))
    existing_df = materialize(read_matching_rows(table, updates_df, key))
    replace_rows(
        table,
        existing_df,
        combine(existing_df.unionByName(updates_df)),
        key,
        **progress,
    )


@dataclass(frozen=True)
class RunningTotals:
    """A table of partial aggregates, appended per batch and merged by key on read.

    Attributes:
        fold_every: The number of writes after which the partitions they appended to are compacted.
    """

    table: StoredTable
    key: Sequence[str]
    combine: Combine
    fold_every: int = 100

    def add(self, batch_df: DataFrame, **progress: Any) -> None:
        """Append a batch's totals, compacting earlier writes first if compaction is due."""
        table = self.table
        uncompacted_partitions = sorted(
            {*table.progress.get("unfolded", ()), *table.last_written_parts}
        )
        if uncompacted_partitions and table.version % self.fold_every == 0:
            table.replace(
                self.combine(table.read(uncompacted_partitions)), uncompacted_partitions
            )
            uncompacted_partitions = []
        table.replace(
            self.combine(batch_df),
            parts=(),
            unfolded=uncompacted_partitions,
            **progress,
        )

    def read(self) -> DataFrame:
        """Return the merged totals for all keys."""
        df = self.table.read()
        return self.combine(df) if self.table.version > 1 else df

    def last_changed(self) -> DataFrame:
        """Return the merged totals for the keys updated by the latest batch."""
        last_batch_df = self.table.read_last_write()
        return materialize(
            self.combine(read_matching_rows(self.table, last_batch_df, self.key))
        )
