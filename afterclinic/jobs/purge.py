"""Purge providers from an extract store, cascading the delete to all dependent rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from posixpath import join, split
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    stack,
    when,
)

from afterclinic.operators.joins import join_lookup
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.schemas import COLUMNS
from afterclinic.sources.stored import Division, StoredTable, by_hash
from afterclinic.sources.workspace import get_job_dir, materialize


class _PurgeRule(NamedTuple):
    """Delete rows whose `column` holds a purged ID of this `kind`, or set `blank` values if any."""

    column: str
    kind: str
    blank: Mapping[str, object] | None = None


# Write a tombstone, since deleting a slot's latest version would make an older one current again.
_TOMBSTONE = {"deleted": True} | dict.fromkeys(COLUMNS["slots"])

# Child tables come before their parents, so a resumed purge can still resolve the dependent rows.
_PURGE_RULES = {
    "activity_log": [_PurgeRule("user_id", "account")],
    "slots": [_PurgeRule("prov_id", "provider")],
    "slot_loads": [_PurgeRule("prov_id", "provider", _TOMBSTONE)],
    "provider_specialties": [_PurgeRule("prov_id", "provider")],
    "ambient_sessions": [_PurgeRule("encounter_id", "encounter")],
    "encounters": [_PurgeRule("visit_prov_id", "provider")],
    "weekly_metrics": [_PurgeRule("summary_id", "series")],
    "weekly_metric_loads": [_PurgeRule("summary_id", "series")],
    "metric_summaries": [
        _PurgeRule("tier2_target", "account"),
        _PurgeRule("tier1_target", "account"),
    ],
    "providers": [
        _PurgeRule("prov_id", "provider"),
        _PurgeRule("user_id", "account", {"user_id": None}),
    ],
    "employees": [_PurgeRule("prov_id", "provider")],
}
_COUNT_COLUMNS = ["rows_before", "rows_removed", "rows_blanked", "rows_after"]

# Provider IDs, or a DataFrame with a `prov_id` column, which may come from the store being purged.
Providers = DataFrame | Iterable[str]


def provider_data_purge(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Copy the extracts to a store, purge departed providers from it, and return the receipt.

    The source is not modified. See `ExtractStore.purge` for what is deleted.
    """
    store = ExtractStore(spark, output or get_job_dir(spark, "extract_store", source))
    store.copy_from(source)
    return store.purge(departed_providers(Extracts(spark, source)))


def departed_providers(tables: Extracts) -> DataFrame:
    """Return the IDs of providers whose status is non-null and not active."""
    return tables["providers"].filter(col("active_status") != 1).select("prov_id")


class ExtractStore:
    """Copies of the eleven extracts that contain provider data, each stored at `<path>/<name>`.

    Each table is hash-partitioned on its purge key, so purging a few providers reads and rewrites
    only their buckets. `<path>/receipts` is the audit log of completed purges.

    The library never deletes files. Files superseded by a purge move to the sibling `history`
    directory, so erasure is complete only after the owner has deleted that directory and the IDs
    in the application's shared directory have expired.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        parent, name = split(self.path)
        self.history = join(parent, f"_{name}.history")
        self.receipts = self._table("receipts")

    def copy_from(self, source: Source, num_buckets: int = 16) -> None:
        """Copy missing tables into the store. Skip existing ones to avoid restoring purged rows."""
        tables = Extracts(self.spark, source)

        def copy_table(name: str) -> None:
            if not self._table(name).exists:
                # Unlike `append`, this avoids a shuffle: each task writes to every bucket.
                self._table(
                    name, by_hash(_PURGE_RULES[name][0].column, num_buckets)
                ).replace(tables[name])

        with ThreadPoolExecutor(len(_PURGE_RULES)) as pool:
            list(pool.map(copy_table, _PURGE_RULES))

    def read(self) -> dict[str, DataFrame]:
        """Return the current tables keyed by name, for use as a query source."""
        return {name: self._table(name).read() for name in _PURGE_RULES}

    def purge(self, providers: Providers) -> DataFrame:
        """Purge providers and their accounts, encounters and metric series, and return a receipt.

        All rows referencing these are deleted, with two exceptions that are blanked instead: their
        slot versions become tombstones, and other providers' logins that reference a deleted
        account are set to null. IDs must match exactly, and nulls never match. An interrupted purge
        is completed first. Purging the same providers again is a no-op, as its receipt shows.

        Returns:
            One row per `table_name` with `rows_before`, `rows_removed`, `rows_blanked` and
            `rows_after`, which is counted from the store after the purge.
        """
        for _ in self.purge_stepwise(providers):
            pass
        return self.receipts.read_last_write().drop("purge")

    def purge_stepwise(self, providers: Providers) -> Iterator[str]:
        """Like `purge`, but yield each modified table's name. It is safe to stop at any yield."""
        if not isinstance(providers, DataFrame):
            id_array = lit(
                [providers] if isinstance(providers, str) else list(providers)
            )
            providers = self.spark.range(1).select(explode(id_array).alias("prov_id"))
        requested_ids = materialize(
            providers.select(col("prov_id").cast("string")).dropna().distinct()
        )
        request = StoredTable(self.spark, f"{self.history}/request")
        if request.progress.get("purge") == self.receipts.version + 1:
            yield from self._carry_out(request.read())
            if requested_ids.join(request.read(), "prov_id", "left_anti").isEmpty():
                return
        request.replace(requested_ids, purge=self.receipts.version + 1)
        yield from self._carry_out(requested_ids)

    def _table(self, name: str, partitioning: Division | None = None) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/{name}", partitioning, f"{self.history}/{name}"
        )

    def _carry_out(self, providers: DataFrame) -> Iterator[str]:
        purge_id = self.receipts.version + 1
        tables = self.read()
        ids = {"provider": providers}
        for kind, name, key in (
            ("account", "employees", "user_id"),
            ("encounter", "encounters", "encounter_id"),
            ("series", "metric_summaries", "summary_id"),
        ):
            removed = _flag_rows_to_purge(tables[name], _PURGE_RULES[name], ids).filter(
                "removed"
            )
            ids[kind] = materialize(removed.select(key).distinct())

        receipt_values = []
        for name, rules in _PURGE_RULES.items():
            table = self._table(name)
            if table.progress.get("purge") != purge_id and _purge_table(
                table, rules, ids, purge_id
            ):
                yield name
            rows_after, progress = table.read().count(), table.progress
            counts = (
                progress["counts"]
                if progress.get("purge") == purge_id
                else [rows_after, 0, 0]
            )
            receipt_values += [
                lit(name),
                *[lit(count).cast("bigint") for count in [*counts, rows_after]],
            ]
        receipt = stack(lit(len(_PURGE_RULES)), *receipt_values).alias(
            "table_name", *_COUNT_COLUMNS
        )
        purge_id_df = self.spark.range(purge_id, purge_id + 1, numPartitions=1).toDF(
            "purge"
        )
        self.receipts.append(purge_id_df.select("purge", receipt))


def _purge_table(
    table: StoredTable,
    rules: list[_PurgeRule],
    ids: dict[str, DataFrame],
    purge_id: int,
) -> bool:
    """Rewrite any buckets that contain matching rows and record the counts in the same commit."""
    (first_rule, *other_rules), bucket = rules, expr(table.division.value)
    buckets_to_scan = (
        None
        if other_rules
        else table.parts_of(ids[first_rule.kind].toDF(first_rule.column))
    )
    matches = _flag_rows_to_purge(table.read(buckets_to_scan), rules, ids).filter(
        "removed OR blanked"
    )
    matches = (
        matches.groupBy(bucket).agg(count_if("removed"), count_if("blanked")).collect()
    )
    if not matches:
        return False

    affected_buckets, removed_counts, blanked_counts = zip(*matches)
    retained = _flag_rows_to_purge(table.read(affected_buckets), rules, ids).filter(
        "NOT removed"
    )
    for column, value in (
        item for rule in rules for item in (rule.blank or {}).items()
    ):
        retained = retained.withColumn(
            column, when(col("blanked"), value).otherwise(col(column))
        )
    before = table.read()
    counts = [before.count(), sum(removed_counts), sum(blanked_counts)]
    table.replace(
        retained.select(before.columns), affected_buckets, purge=purge_id, counts=counts
    )
    return True


def _flag_rows_to_purge(
    df: DataFrame, rules: list[_PurgeRule], ids: dict[str, DataFrame]
) -> DataFrame:
    """Add mutually exclusive `removed` and `blanked` flags, with `removed` taking precedence."""
    flags = {"removed": lit(False), "blanked": lit(False)}
    for column, kind, blank in rules:
        purged_ids = ids[kind].toDF(column).withColumn(f"{column}_purged", lit(True))
        df = join_lookup(df, purged_ids, column, "left")
        flags["blanked" if blank else "removed"] |= isnotnull(f"{column}_purged")
    return df.withColumns(flags | {"blanked": flags["blanked"] & ~flags["removed"]})
