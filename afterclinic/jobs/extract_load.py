"""Ingest CSV extracts of the activity log into a typed table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    to_json,
    when,
)

from afterclinic.functions.numeric import zero_if_null, sum_or_zero
from afterclinic.sources.extracts import LATE_FILE_OPTIONS
from afterclinic.sources.schemas import COLUMNS
from afterclinic.sources.stored import StoredTable
from afterclinic.sources.workspace import get_job_dir
from afterclinic.streaming.runner import run_stream

LOG_COLUMNS = COLUMNS["activity_log"]

# Extracts have a header row, escape quotes by doubling them, and preserve whitespace. An unquoted
# empty field is null, while "" is an empty string.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def load_activity_extracts(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    *,
    line_end: str = "\n",
) -> DataFrame:
    """Incrementally load new files from `input_dir` and return control totals.

    Valid rows are appended to the typed table `<output>/accepted`. Invalid rows go to
    `<output>/quarantine` with their raw values and the first matching `status`:
    'malformed' (too few or too many fields), 'bad_number', 'no_user', 'no_time' or 'bad_date'.
    The totals cover both tables, per load date and status, for reconciliation with the source.
    """
    output = output or get_job_dir(spark, "activity_load", input_dir)
    accepted = StoredTable(spark, f"{output}/accepted")
    quarantine = StoredTable(spark, f"{output}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("status") == "accepted"
        batch_df.persist()
        try:
            if not accepted.has_batch(batch_id):
                accepted.append(
                    batch_df.filter(is_valid).select(*LOG_COLUMNS), batch=batch_id
                )
            if not quarantine.has_batch(batch_id):
                quarantine.append(batch_df.filter(~is_valid), batch=batch_id)
        finally:
            batch_df.unpersist()

    run_stream(
        _validate_rows(_read_text(spark, input_dir, line_end)), write_batch, output
    )
    accepted_df = accepted.read().withColumn("status", lit("accepted"))
    return _control_totals(
        accepted_df.unionByName(quarantine.read(), allowMissingColumns=True)
    )


def _read_text(spark: SparkSession, input_dir: str, line_end: str) -> DataFrame:
    """Stream CSV files with all fields as strings, preserving values that later fail to cast."""
    return spark.readStream.options(**CSV_FORMAT, **LATE_FILE_OPTIONS).csv(
        str(input_dir),
        schema=", ".join(
            f"{column} string" for column in [*LOG_COLUMNS, "malformed_line"]
        ),
        columnNameOfCorruptRecord="malformed_line",
        enforceSchema=False,
        multiLine=True,
        lineSep=line_end,
        # Spark also reads "" as null unless nullValue is set. Use a sentinel absent from the data.
        nullValue=uuid.uuid4().hex,
    )


def _validate_rows(raw_df: DataFrame) -> DataFrame:
    def cast_failed(column: str) -> Column:
        return col(column).isNull() & col(f"received.{column}").isNotNull()

    status = (
        when(col("received.malformed_line").isNotNull(), "malformed")
        .when(col("active_seconds").isNull() | cast_failed("activity_id"), "bad_number")
        .when(col("user_id").isNull(), "no_user")
        .when(col("activity_ts").isNull(), "no_time")
        .when(cast_failed("loaded_on"), "bad_date")
        .otherwise("accepted")
    )
    typed_cols = [
        col(column).try_cast(dtype).alias(column)
        for column, dtype in LOG_COLUMNS.items()
    ]
    return (
        raw_df.select(*typed_cols, struct("*").alias("received"))
        .withColumn("status", status)
        .withColumn("received", when(col("status") != "accepted", to_json("received")))
    )


def _control_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("loaded_on", "status").agg(
        count("*").alias("row_count"),
        sum_or_zero("active_seconds").alias("active_seconds"),
        count_if(col("workspace").isNull()).alias("null_workspaces"),
        zero_if_null(F.sum(length("workspace"))).alias("workspace_chars"),
        F.max("activity_ts").alias("last_activity_ts"),
    )
