"""Appointment slots offered to patients, and two ways to split them into hourly segments."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    date_add,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from afterclinic.functions.calendar import (
    MINUTES_PER_DAY,
    day_of,
    in_period,
    minute_of_day,
)
from afterclinic.functions.numeric import (
    holds,
    zero_if_null,
    power_of_two,
    integer_divide,
)
from afterclinic.functions.text import is_no
from afterclinic.operators.joins import join_additive
from afterclinic.operators.roster import roster_ids
from afterclinic.sources.extracts import Extracts
from afterclinic.study import Period

BLOCKING_FLAGS = ("day_held", "time_held", "day_unavailable", "time_unavailable")
PROVIDER_HOUR = ["prov_id", "day", "hour"]


def is_template() -> Column:
    """Return whether a row is the slot itself rather than an appointment booked in it."""
    return col("appt_number") == 0


def is_unblocked() -> Column:
    """Return whether a slot is known to be neither held nor unavailable."""
    return reduce(operator.and_, map(is_no, BLOCKING_FLAGS))


def is_open(period: Period | None = None) -> Column:
    """Return whether a row is a slot offered to patients, booked or not, starting in the period."""
    return in_period("slot_start", period) & is_template() & is_unblocked()


def slot_end_minute(start: Column) -> Column:
    """Return a slot's end time, wrapping at midnight. Start and end are minutes since midnight."""
    return pmod(start + col("slot_length"), lit(MINUTES_PER_DAY))


def split_by_time_of_day(slots: DataFrame) -> DataFrame:
    """Split each slot into `scheduled_minutes` per `day` and `hour`, by the hourly report's rule.

    Uses time of day only and attributes all minutes to the start date. Each hour from the start
    through the end gets its overlap with the slot, even if that is 0. A slot that starts and ends
    in the same hour of the day contributes its full length. A slot that wraps past midnight to an
    earlier hour, or has no length, contributes 0 to its start hour.
    """
    start = col("start")
    end = col("end")
    hour = col("hour")
    start_hour = _hour_of(start)
    end_hour = _hour_of(end)
    minutes = (
        when(end_hour == start_hour, col("slot_length"))
        .when(end_hour > start_hour, _overlap_minutes(start, end, hour))
        .otherwise(0)
    )
    return (
        _with_start_minute(slots)
        .withColumn("end", slot_end_minute(start))
        .withColumn(
            "hour", explode(sequence(start_hour, greatest(start_hour, end_hour)))
        )
        .select(
            *PROVIDER_HOUR,
            minutes.alias("scheduled_minutes"),
            _offered_if(hour == start_hour),
        )
    )


def minutes_by_time_of_day() -> Column:
    """Return a slot's total minutes under `split_by_time_of_day`, without exploding it."""
    start = minute_of_day("slot_start")
    end = slot_end_minute(start)
    return (
        when(_hour_of(end) == _hour_of(start), col("slot_length"))
        .when(end > start, end - start)
        .otherwise(0)
    )


def split_across_midnight(slots: DataFrame) -> DataFrame:
    """Split each slot into one row per `day` and `hour` it covers, keeping minutes past midnight.

    The slot covers `scheduled_minutes` of that hour, starting at `first_minute`. Slots without a
    positive length are dropped.
    """
    start = col("start")
    hour_offset = col("hours_from_midnight")
    start_hour = _hour_of(start)
    end = start + col("slot_length")
    return (
        _with_start_minute(slots.filter(col("slot_length") > 0))
        .withColumn(
            "hours_from_midnight", explode(sequence(start_hour, _hour_of(end - 1)))
        )
        .select(
            "prov_id",
            date_add("day", integer_divide(hour_offset, 24).cast("int")).alias("day"),
            (hour_offset % 24).alias("hour"),
            when(hour_offset == start_hour, start % 60)
            .otherwise(0)
            .alias("first_minute"),
            _overlap_minutes(start, end, hour_offset).alias("scheduled_minutes"),
            _offered_if(hour_offset == start_hour),
        )
    )


def scheduled_segments(
    tables: Extracts, period: Period | None = None, split_midnight: bool = False
) -> DataFrame:
    """Return hourly segments of the roster's open slots in the period, for the caller to sum.

    Uses `split_by_time_of_day`, or `split_across_midnight` if `split_midnight` is set. In addition
    to `scheduled_minutes`, the segment for a slot's start hour holds the full slot length as
    `offered_minutes`, which is used to evaluate weeks and months.
    """
    if split_midnight:
        hourly = split_across_midnight(tables["slots"].filter(is_open()))
        hourly = (
            hourly.filter(col("day").between(period.first, period.last))
            if period
            else hourly
        )
    else:
        hourly = split_by_time_of_day(tables["slots"].filter(is_open(period)))
    measures = ["scheduled_minutes", "offered_minutes"]
    return join_additive(
        hourly.select(*PROVIDER_HOUR, *measures),
        roster_ids(tables),
        "prov_id",
        measures,
    )


def scheduled_hours(
    tables: Extracts, period: Period | None = None, split_midnight: bool = False
) -> DataFrame:
    """Sum `scheduled_minutes` and `offered_minutes` per roster provider, `day` and `hour`."""
    return (
        scheduled_segments(tables, period, split_midnight)
        .groupBy(PROVIDER_HOUR)
        .agg(
            F.sum("scheduled_minutes").alias("scheduled_minutes"),
            F.sum("offered_minutes").alias("offered_minutes"),
        )
    )


def is_clinic_hour() -> Column:
    """Return whether an hour has scheduled time. One minute makes the whole hour clinic time."""
    return holds(col("scheduled_minutes") > 0)


def clinic_hour_bitmask() -> Column:
    """Aggregate a day of `scheduled_hours` into a bitmask of its clinic hours."""
    return bit_or(when(is_clinic_hour(), power_of_two(col("hour"))))


def has_hour(bitmask: str, hour: str) -> Column:
    """Return whether an hour is set in a `clinic_hour_bitmask`, treating a null mask as empty."""
    return bit_get(zero_if_null(bitmask), hour) == 1


def _with_start_minute(slots: DataFrame) -> DataFrame:
    day = day_of("slot_start")
    start = minute_of_day("slot_start")
    return slots.select(
        "prov_id", day.alias("day"), start.alias("start"), "slot_length"
    )


def _offered_if(is_start_hour: Column) -> Column:
    return when(is_start_hour, col("slot_length")).alias("offered_minutes")


def _hour_of(minute: Column) -> Column:
    return integer_divide(minute, 60).cast("int")


def _overlap_minutes(start: Column, end: Column, hour: Column) -> Column:
    hour_start = 60 * hour.cast("bigint")
    return least(end, hour_start + 60) - greatest(start, hour_start)
