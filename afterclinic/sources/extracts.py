"""Access extracts by name, from a Parquet directory or from caller-provided DataFrames."""

from __future__ import annotations

import copy
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from afterclinic.sources.schemas import COLUMNS, DIMENSION_KEYS, get_schema_ddl

# A directory containing `NAME.parquet` for each extract, or a mapping of names to DataFrames.
Source = str | Mapping[str, DataFrame]

# By default, a file stream ignores files more than a week older than the newest file it has seen.
LATE_FILE_OPTIONS = {"maxFileAge": "36500d"}


class InvalidExtracts(ValueError):
    """Raised when an extract is not provided or fails validation."""


class Extracts:
    """Reader for one source's extracts. `tables["slots"]` returns a table with its declared schema.

    Each table's files are listed once, so every read sees the same rows even if new files arrive.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        is_mapping = isinstance(source, Mapping)
        self._folder = None if is_mapping else str(source).rstrip("/")
        self._given = dict(source) if is_mapping else {}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            typed_cols = [
                col(column).cast(dtype) for column, dtype in COLUMNS[name].items()
            ]
            return self._given[name].select(typed_cols)
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(get_schema_ddl(name)).parquet(
                self._path(name)
            )
        return self._opened[name]

    def replacing(self, name: str, df: DataFrame) -> Extracts:
        """Return a copy with the named extract replaced by `df`."""
        updated = copy.copy(self)
        updated._given = self._given | {name: df}
        return updated

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an extract as a file stream, or return the stream provided for it."""
        if name in self._given:
            return self[name]
        reader = self.spark.readStream.schema(get_schema_ddl(name)).options(
            **LATE_FILE_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream accepts a single file only as a glob, so wrap the name in braces.
        return reader.parquet(self._path(f"{{{name}}}"))

    def validate(self, names: Iterable[str]) -> None:
        """Raise `InvalidExtracts` on a missing column, type mismatch or duplicate dimension key."""
        names = list(names)
        with ThreadPoolExecutor() as pool:
            errors = list(chain.from_iterable(pool.map(self._schema_problems, names)))
        errors = errors or self._repeated_keys(
            [n for n in names if n in DIMENSION_KEYS]
        )
        if errors:
            raise InvalidExtracts("; ".join(errors))

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise InvalidExtracts(f"no DataFrame was given for {name}")
        return f"{self._folder}/{name}.parquet"

    def _schema_problems(self, name: str) -> list[str]:
        if name in self._given:
            actual_types = dict(self._given[name].dtypes)
        else:
            actual_types = dict(self.spark.read.parquet(self._path(name)).dtypes)
        return [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in COLUMNS[name].items()
            if actual_types.get(column) != expected_type
        ]

    def _repeated_keys(self, names: list[str]) -> list[str]:
        if not names:
            return []
        key_dfs = [
            self[name].select(lit(name), to_json(struct(*DIMENSION_KEYS[name])))
            for name in names
        ]
        key_counts_df = (
            reduce(DataFrame.union, key_dfs)
            .toDF("name", "key")
            .groupBy("name", "key")
            .count()
        )
        duplicate_counts = (
            key_counts_df.filter(col("count") > 1).groupBy("name").count().collect()
        )
        return [
            f"{name} repeats {count} value(s) of its key {', '.join(DIMENSION_KEYS[name])}"
            for name, count in sorted(duplicate_counts)
        ]
