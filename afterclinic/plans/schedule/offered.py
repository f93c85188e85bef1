"""Offered slots and the scheduled minutes derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, when

from afterclinic.functions.calendar import day_of, minute_of_day, week_key
from afterclinic.operators.joins import join_lookup
from afterclinic.operators.roster import roster_ids
from afterclinic.operators.slots import slot_end_minute, is_open, scheduled_hours
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.study import PILOT, Period, Study


def open_slots(
    spark: SparkSession, source: Source, *, study: Study = PILOT
) -> DataFrame:
    """Return the slots roster providers offered in the report month, as used by the hourly report."""
    return _roster_slots(Extracts(spark, source), study.report_month)


def open_slot_containment(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each slot offered by a roster provider fits within its starting clock hour.

    `contained` is 1 if the slot ends by the next full hour, 0 if it ends within the following hour,
    and null otherwise. The end is compared by time of day only, with midnight as minute 0.
    """
    end_offset_minutes = slot_end_minute(minute_of_day("slot_start")) - 60 * col(
        "slot_hour"
    )
    contained = when(end_offset_minutes.between(0, 60), 1).when(
        end_offset_minutes.between(61, 119), 0
    )
    return _roster_slots(Extracts(spark, source)).withColumn("contained", contained)


def scheduled_minutes(spark: SparkSession, source: Source) -> DataFrame:
    """Return scheduled minutes per roster provider and clock hour across all dates.

    As in the hourly report, overlapping slots are summed, so an hour can exceed 60 minutes. Minutes
    of slots that cross midnight may be dropped; see `split_by_time_of_day` for the rule.
    """
    return _format_schedule(scheduled_hours(Extracts(spark, source)))


def scheduled_minutes_split_midnight(spark: SparkSession, source: Source) -> DataFrame:
    """Return scheduled minutes by actual date and hour, counting overnight slots in full."""
    return _format_schedule(
        scheduled_hours(Extracts(spark, source), split_midnight=True)
    )


def _roster_slots(tables: Extracts, period: Period | None = None) -> DataFrame:
    slots_df = tables["slots"].filter(is_open(period))
    return join_lookup(slots_df, roster_ids(tables), "prov_id", "left_semi").select(
        "prov_id",
        "slot_start",
        "slot_length",
        day_of("slot_start").alias("slot_date"),
        hour("slot_start").alias("slot_hour"),
        week_key(day_of("slot_start")).alias("week_key"),
    )


def _format_schedule(hours_df: DataFrame) -> DataFrame:
    return hours_df.select(
        "prov_id",
        col("day").alias("scheduled_date"),
        col("hour").alias("scheduled_hour"),
        "scheduled_minutes",
    )
