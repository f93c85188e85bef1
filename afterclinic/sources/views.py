"""Register results as temporary or permanent SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from afterclinic.sources.stored import StoredTable


def register_temp_views(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as temp view `name` in this session and `global_temp.<name>` across sessions."""
    df.createOrReplaceTempView(name)
    df.createOrReplaceGlobalTempView(name)
    return df


def publish_view(table: StoredTable, name: str) -> None:
    """Create or replace a permanent catalog view over a table, for SQL and BI users.

    The view reads the table's directory on every query, so it reflects all later writes.
    """
    columns = ", ".join(map(quoted, table.read().columns))
    query = f"SELECT {columns} FROM parquet.{quoted(table.path)}"
    table.spark.sql(f"CREATE OR REPLACE VIEW {quoted_name(name)} AS {query}")


def quoted(identifier: str) -> str:
    """Quote a SQL identifier with backticks, escaping any it contains."""
    return f"`{identifier.replace('`', '``')}`"


def quoted_name(name: str) -> str:
    """Quote each dot-separated part of a table or view name."""
    return ".".join(map(quoted, name.split(".")))
