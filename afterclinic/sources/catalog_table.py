"""Spark catalog tables whose partitions are replaced without moving files."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, element_at, lit, split
from pyspark.sql.types import StructType

from afterclinic.sources.views import quoted, quoted_name
from afterclinic.sources.writing import write_partitioned

_METADATA_FILE = "_edition.json"


class PartitionVersion(NamedTuple):
    """Metadata for one version of a partition.

    Attributes:
        name: The version's directory name, prefixed with its UTC timestamp.
        number: 1 for the first version, otherwise the replaced version's number plus one.
        replaced: The replaced version's name. Interrupted writes also leave directories, so this
            cannot be inferred from directory order.
        record: Metadata supplied by the writer, such as the input that the version covers.
    """

    name: str
    number: int
    replaced: str | None
    record: Any


class CatalogTable:
    """An external, date-partitioned Parquet table that can be queried during writes.

    Each write creates a version (an "edition"): a new, immutable directory under `path`. Once the
    write completes, each partition's catalog location is updated atomically, regardless of file
    count. Queries therefore see either all old or all new rows of a partition, and in-flight queries
    finish on the old version. No directories are renamed and nothing is deleted.

    Unlike a `StoredTable`, it must be read by name, because `path` also contains superseded
    versions. It persists as long as the session's catalog and supports one writer at a time.

    Args:
        name: The table name, such as `reports.hourly_activity`. The first write creates the table.
        path: The root directory for all versions.
        partition_col: The date column to partition by.
    """

    def __init__(
        self, spark: SparkSession, name: str, path: str, partition_col: str
    ) -> None:
        self.spark = spark
        self.name = quoted_name(name)
        self.column = partition_col
        self._at = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at(str(path)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(self._at(str(path))).toString()
        if self.exists:
            description = self._describe()
            if description.get("partition_columns") != [
                partition_col
            ] or not self._lies_at(description, self.path):
                raise ValueError(
                    f"{name} is not a table at {path} that is partitioned by {partition_col}"
                )

    @property
    def exists(self) -> bool:
        """Whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    @property
    def parts(self) -> list[date]:
        """The published partitions in date order, including empty ones."""
        partition_rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            if self.exists
            else []
        )
        return sorted(
            date.fromisoformat(spec.partition("=")[2]) for (spec,) in partition_rows
        )

    def read(self) -> DataFrame:
        """Read the current rows, with the partition column last."""
        return self.spark.table(self.name)

    def read_editions(self, partition: date) -> DataFrame:
        """Read all versions listed by `editions` in one scan, with the version number in `edition`."""
        versions = self.editions(partition)
        schema = self.read().drop(self.column).schema
        version_paths = [self._folder(version.name, partition) for version in versions]
        df = self.spark.read.schema(schema).parquet(*version_paths)
        version_numbers = create_map(
            *[lit(value) for v in versions for value in (v.name, v.number)]
        )
        name = element_at(split("_metadata.file_path", "/"), -3)
        return df.select(
            "*",
            lit(partition).alias(self.column),
            version_numbers[name].alias("edition"),
        )

    def replace(
        self,
        df: DataFrame,
        parts: Iterable[date],
        records: Mapping[date, Any] | None = None,
    ) -> None:
        """Overwrite each partition in `parts` with its rows from `df`, ignoring all other rows.

        A partition with no rows in `df` becomes empty. Partitions are committed one at a time, so
        an interruption leaves each either unchanged or fully replaced. A partition's entry in
        `records` can be any JSON value, and is committed and reverted together with its rows.
        """
        parts = sorted(set(parts))
        existing_partitions = self.parts
        if self.exists and dict(df.dtypes) != dict(self.read().dtypes):
            raise ValueError(
                f"the rows do not have the columns and types of {self.name}"
            )
        version_name = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"
        filtered_df = df.filter(col(self.column).isin(parts))
        write_partitioned(filtered_df, [self.column], f"{self.path}/{version_name}")
        self._create(df.schema)
        for partition in parts:
            previous = (
                self._current(partition) if partition in existing_partitions else None
            )
            version_number, previous_name = (
                (previous.number + 1, previous.name) if previous else (1, None)
            )
            self._note(
                partition,
                PartitionVersion(
                    version_name,
                    version_number,
                    previous_name,
                    (records or {}).get(partition),
                ),
            )
            self._point(
                partition, self._folder(version_name, partition), is_new=not previous
            )

    def edition(self, partition: date) -> str:
        """Return the name of a partition's current version, which starts with a UTC timestamp."""
        return self._published(partition).name

    def editions(self, partition: date) -> list[PartitionVersion]:
        """Return a partition's version history, from oldest to current.

        Reverted and uncommitted versions are excluded. If old directories have been deleted, the
        history starts after the newest deleted version.
        """
        history = [self._published(partition)]
        while history[-1].replaced and (
            previous := self._noted(history[-1].replaced, partition)
        ):
            history.append(previous)
        return history[::-1]

    def records(self, parts: Iterable[date]) -> dict[date, Any]:
        """Return the current writer-supplied metadata for each published partition in `parts`."""
        return {
            partition: self._current(partition).record
            for partition in set(parts) & set(self.parts)
        }

    def revert(self, partition: date) -> str:
        """Roll a partition back to its previous version and return that version's name."""
        previous_name = self._published(partition).replaced
        if not (previous_name and self._noted(previous_name, partition)):
            raise ValueError(f"{self.name} has no earlier edition of {partition}")
        self._point(partition, self._folder(previous_name, partition), is_new=False)
        return previous_name

    def _create(self, schema: StructType) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toNullable().toDDL()}) USING parquet"
            f" PARTITIONED BY ({quoted(self.column)}) LOCATION {_sql_string_literal(self.path)}"
        )

    def _folder(self, version_name: str, partition: date) -> str:
        return f"{self.path}/{version_name}/{self.column}={partition}"

    def _note(self, partition: date, version: PartitionVersion) -> None:
        """Write version metadata next to the data, creating the directory if the partition is empty."""
        stream = self._files.create(
            self._at(self._folder(version.name, partition), _METADATA_FILE), False
        )
        try:
            stream.write(json.dumps(version._asdict()).encode())
        finally:
            stream.close()

    def _noted(self, version_name: str, partition: date) -> PartitionVersion | None:
        metadata_path = self._at(self._folder(version_name, partition), _METADATA_FILE)
        if not self._files.exists(metadata_path):
            return None
        stream = self._files.open(metadata_path)
        try:
            return PartitionVersion(**json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def _published(self, partition: date) -> PartitionVersion:
        if partition not in self.parts:
            raise ValueError(f"{partition} has not been published to {self.name}")
        return self._current(partition)

    def _current(self, partition: date) -> PartitionVersion:
        """Return a partition's current version.

        If its directory is missing, the partition has no history and can be replaced like a new one.
        """
        name = self._describe(partition)["location"].split("/")[-2]
        return self._noted(name, partition) or PartitionVersion(name, 0, None, None)

    def _point(self, partition: date, location: str, is_new: bool) -> None:
        alter_clause = (
            f"ADD {self._partition(partition)}"
            if is_new
            else f"{self._partition(partition)} SET"
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} {alter_clause} LOCATION {_sql_string_literal(location)}"
        )

    def _partition(self, partition: date) -> str:
        return f"PARTITION ({quoted(self.column)} = '{partition.isoformat()}')"

    def _describe(self, partition: date | None = None) -> dict[str, Any]:
        target = f"{self.name} {self._partition(partition)}" if partition else self.name
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {target} AS JSON").first()[0]
        )

    def _lies_at(self, description: dict[str, Any], location: str) -> bool:
        return self._at(description["location"]).equals(self._at(location))


def _sql_string_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
