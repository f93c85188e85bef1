"""Data quality audits to run on the extracts before reporting."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit, when

from afterclinic.functions.numeric import sum_or_zero
from afterclinic.operators.dealing import repartition_for_aggregation
from afterclinic.sources.extracts import Extracts, Source


class Audit(NamedTuple):
    """A table's audit rules: a foreign key `link` to `target` and a SQL predicate for valid rows."""

    table: str
    link: str
    target: str
    plausible: str = "true"


AUDITS = (
    Audit("providers", "user_id", "employees"),
    Audit("employees", "prov_id", "providers"),
    Audit("provider_specialties", "specialty_code", "specialties"),
    Audit(
        "slots",
        "prov_id",
        "providers",
        "slot_start IS NOT NULL AND slot_length BETWEEN 1 AND 1439",
    ),
    Audit(
        "activity_log",
        "user_id",
        "employees",
        "activity_ts IS NOT NULL AND active_seconds BETWEEN 0 AND 3600",
    ),
    Audit(
        "encounters",
        "visit_prov_id",
        "providers",
        "encounter_date IS NOT NULL AND encounter_type IS NOT NULL",
    ),
    Audit("ambient_sessions", "encounter_id", "encounters"),
    Audit("metric_summaries", "definition_id", "metric_definitions"),
    Audit(
        "weekly_metrics",
        "summary_id",
        "metric_summaries",
        "sum_seconds IS NOT NULL AND sample_size >= 1",
    ),
)


def source_quality_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate rows, null and orphaned foreign keys, and invalid values in each extract.

    A duplicate matches an earlier row in every column. The other counts include duplicates.
    """
    tables = Extracts(spark, source)
    return reduce(DataFrame.union, (_audit_table(tables, audit) for audit in AUDITS))


def load_lag_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the ingestion lag of log rows and encounters to determine when a month is complete.

    `arrived_share` is the fraction of a table's rows loaded within `lag_days` of the event. Rows
    with a null event date or load date are excluded.
    """
    tables = Extracts(spark, source)
    lags = [
        tables[table].select(lit(table), datediff("loaded_on", event_col))
        for table, event_col in (
            ("activity_log", "activity_ts"),
            ("encounters", "encounter_date"),
        )
    ]
    window = Window.partitionBy("table_name")
    total = F.sum("row_count")
    return (
        reduce(DataFrame.union, lags)
        .toDF("table_name", "lag_days")
        .dropna()
        .groupBy("table_name", "lag_days")
        .agg(count("*").alias("row_count"))
        .withColumn(
            "arrived_share", total.over(window.orderBy("lag_days")) / total.over(window)
        )
    )


def _audit_table(tables: Extracts, audit: Audit) -> DataFrame:
    """Audit a table by unioning its rows, duplicate counts and target keys, then grouping by key."""
    df = tables[audit.table]
    target_df = tables[audit.target]
    foreign_key = col(audit.link).alias("link")
    invalid = when(expr(audit.plausible), 0).otherwise(1)
    duplicate_counts = (
        repartition_for_aggregation(df, df.columns[:2])
        .groupBy(df.columns)
        .agg((count("*") - 1).alias("repeats"))
        .filter(col("repeats") > 0)
        .select(foreign_key, "repeats")
    )
    target_keys = target_df.select(
        col(target_df.columns[0]).alias("link"), lit(True).alias("known")
    )
    counts_by_key = (
        df.select(foreign_key, invalid.alias("bad"))
        .unionByName(duplicate_counts, allowMissingColumns=True)
        .unionByName(target_keys, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            count("bad").alias("rows"),
            F.sum("repeats").alias("repeats"),
            F.sum("bad").alias("bad"),
            (count("known") > 0).alias("known"),
        )
    )
    is_null_key = col("link").isNull()
    return counts_by_key.agg(
        lit(audit.table).alias("table_name"),
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero("repeats").alias("repeated_rows"),
        sum_or_zero("rows", is_null_key).alias("null_refs"),
        sum_or_zero("rows", ~is_null_key & ~col("known")).alias("orphan_refs"),
        sum_or_zero("bad").alias("bad_values"),
    )
