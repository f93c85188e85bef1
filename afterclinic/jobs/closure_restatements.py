"""Track restated closure metrics as an SCD Type 2 history with validity intervals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, max_by, struct

from afterclinic.functions.calendar import SECONDS_PER_DAY, month_start
from afterclinic.functions.numeric import holds
from afterclinic.operators.closure import closure_series, mean_seconds, target_flags
from afterclinic.operators.runs import cumulative_window
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.increments import overwrite_by_key, read_matching_rows
from afterclinic.sources.stored import StoredTable, by_day
from afterclinic.sources.workspace import get_job_dir, materialize
from afterclinic.study import PILOT, Period, Study

SERIES_WEEK_KEY = ["summary_id", "week_dt"]


def closure_restatement_history(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    output: str | None = None,
) -> DataFrame:
    """Build the weekly metric history of each closure series, with one row per validity interval.

    On any date, a week's metrics come from the highest version loaded by that date. Intervals are
    [`valid_from`, `valid_to`), with a null `valid_to` for the current row. `flags_changed` marks
    rows that changed a target flag. Loads are merged one month at a time. Months before the
    high-water mark at `output` are skipped, and the latest is reprocessed to pick up new loads.
    """
    tables = Extracts(spark, source)
    store = RestatementHistory(
        spark, output or get_job_dir(spark, "closure_restatements", source)
    )
    loads = tables["weekly_metric_loads"]
    series = closure_series(tables, study)
    high_water_mark = store.versions.progress.get("month")
    if high_water_mark:
        loads = loads.filter(col("loaded_on") >= date.fromisoformat(high_water_mark))
    for (month,) in sorted(loads.select(month_start("loaded_on")).distinct().collect()):
        batch = loads.filter(
            col("loaded_on").between(month, Period.of_months(month).last)
        )
        store.merge(batch, series, month=str(month))
    if not store.history.exists:
        store.merge(loads, series)
    return store.history.read()


def is_effective_on(day: date) -> Column:
    """Check whether a history row was valid on `day`, for point-in-time reporting."""
    return (col("valid_from") <= day) & ~holds(col("valid_to") <= day)


class RestatementHistory:
    """Manages the table of ingested `versions` and the `history` table derived from it."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.history = StoredTable(spark, f"{output}/history", by_day("week_dt"))
        self.versions = StoredTable(spark, f"{output}/versions", by_day("week_dt"))

    def merge(self, loads: DataFrame, series: DataFrame, **progress: str) -> None:
        """Merge loads for the given series in any order, skipping versions already ingested.

        `versions` is written last, so a retry after an interruption reprocesses the same rows.
        """
        new_rows = materialize(
            _latest_version_per_load_date(loads).join(series, "summary_id", "left_semi")
        )
        combined = new_rows
        if self.versions.exists:
            existing = materialize(
                read_matching_rows(self.versions, new_rows, SERIES_WEEK_KEY)
            )
            new_rows = materialize(
                new_rows.join(existing, [*SERIES_WEEK_KEY, "version"], "left_anti")
            )
            if new_rows.isEmpty():
                return
            affected = existing.join(new_rows, SERIES_WEEK_KEY, "left_semi")
            combined = _latest_version_per_load_date(affected.unionByName(new_rows))
        overwrite_by_key(
            self.history, new_rows, _build_validity_intervals(combined), SERIES_WEEK_KEY
        )
        self.versions.append(new_rows.select(loads.columns), **progress)


def _latest_version_per_load_date(loads: DataFrame) -> DataFrame:
    """Keep the latest version per series, week and load date, so per-week windows are safe."""
    metrics = [
        max_by(name, "version").alias(name) for name in ("sum_seconds", "sample_size")
    ]
    return loads.groupBy(*SERIES_WEEK_KEY, "loaded_on").agg(
        F.max("version").alias("version"), *metrics
    )


def _build_validity_intervals(versions: DataFrame) -> DataFrame:
    load_window = Window.partitionBy(SERIES_WEEK_KEY).orderBy("loaded_on")
    metrics = struct("sum_seconds", "sample_size")
    flags = target_flags(mean_seconds() / SECONDS_PER_DAY)
    return (
        versions.withColumn(
            "highest", F.max("version").over(cumulative_window(load_window))
        )
        .filter(col("version") == col("highest"))
        .withColumn("unchanged", metrics.eqNullSafe(lag(metrics).over(load_window)))
        .filter(~col("unchanged"))
        .withColumn("flags", struct(*flags))
        .select(
            *SERIES_WEEK_KEY,
            col("loaded_on").alias("valid_from"),
            lead("loaded_on").over(load_window).alias("valid_to"),
            "version",
            "sum_seconds",
            "sample_size",
            mean_seconds().alias("avg_close_time_sec"),
            "flags.*",
            holds(col("flags") != lag("flags").over(load_window)).alias(
                "flags_changed"
            ),
        )
    )
