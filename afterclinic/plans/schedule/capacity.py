"""Clinic sessions and slot fill rates for all providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, stack, when

from afterclinic.functions.calendar import (
    day_of,
    epoch_minute,
    from_epoch_minute,
    week_start,
)
from afterclinic.operators.runs import number_runs, cumulative_window
from afterclinic.operators.slots import is_open
from afterclinic.sources.extracts import Extracts, Source


def clinic_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Merge open slots into continuous sessions and measure slot overlap.

    A provider's overlapping or adjacent slots form one session, even across midnight. `peak_slots`
    is the maximum number of concurrent slots; above 1, `offered_minutes` exceeds the session length.

    Uses a sweep line: slots become +1 and -1 events that are aggregated by minute before sorting,
    so the running total processes at most one row per provider and minute, regardless of slot count.
    """
    start = epoch_minute("slot_start")
    length = col("slot_length")
    start_event = (start, lit(1), length)
    end_event = (start + length, lit(-1), lit(0))
    deltas = (
        Extracts(spark, source)["slots"]
        .filter(is_open() & (length > 0) & col("prov_id").isNotNull())
        .select(
            "prov_id",
            stack(lit(2), *start_event, *end_event).alias("minute", "step", "offered"),
        )
        .groupBy("prov_id", "minute")
        .agg(
            F.sum("step").alias("change"),
            count_if(col("step") > 0).alias("starts"),
            F.sum("offered").alias("offered"),
        )
    )
    window = Window.partitionBy("prov_id").orderBy("minute")
    concurrency = deltas.withColumn(
        "depth", F.sum("change").over(cumulative_window(window))
    )
    return (
        number_runs(concurrency, window, continues=col("depth") > col("change"))
        .groupBy("prov_id", "run")
        .agg(
            from_epoch_minute(F.min("minute")).alias("session_start"),
            from_epoch_minute(F.max("minute")).alias("session_end"),
            F.sum("starts").alias("slot_count"),
            F.sum("offered").alias("offered_minutes"),
            F.max("depth").alias("peak_slots"),
        )
        .drop("run")
    )


def slot_fill_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Count booked and overbooked openings and compute the fill rate per provider and week.

    An opening is a start time at which the provider has an open slot. Its bookings are the distinct
    positive appointment numbers at that time, regardless of their flags.
    """
    booking = when(col("appt_number") > 0, col("appt_number"))
    return (
        Extracts(spark, source)["slots"]
        .dropna(subset=["prov_id", "slot_start"])
        .groupBy("prov_id", "slot_start")
        .agg(
            bool_or(is_open()).alias("is_opening"),
            F.min(booking).alias("first_booking"),
            F.max(booking).alias("last_booking"),
        )
        .filter("is_opening")
        .groupBy("prov_id", week_start(day_of("slot_start")).alias("week_start"))
        .agg(
            count("*").alias("openings"),
            count("first_booking").alias("booked"),
            count_if(col("last_booking") > col("first_booking")).alias("overbooked"),
        )
        .withColumn("fill_rate", col("booked") / col("openings"))
    )
