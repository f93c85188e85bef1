"""Wall-clock calendar arithmetic. Weeks start on Sunday.

This module avoids `date_trunc` and `timestamp_diff`, which convert TIMESTAMP_NTZ values through the
session time zone and give wrong results at DST transitions, and `weekofyear`, which uses ISO weeks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    lit,
    next_day,
    sequence,
    timestamp_add,
    trunc,
    unix_date,
    year,
)

from afterclinic.study import Period

MINUTES_PER_DAY = 24 * 60
SECONDS_PER_DAY = 24 * 60 * 60
SUNDAY, SATURDAY = 1, 7


def day_of(timestamp: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return col(timestamp).cast("date")


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before `day`."""
    return date_sub(next_day(day, "Sunday"), 7)


def month_start(day: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day, "month")


def week_key(day: Column | str) -> Column:
    """Concatenate the year and the unpadded week number, where week 1 contains January 1."""
    week_number = weeks_between(week_start(trunc(day, "year")), day) + 1
    return concat(year(day).cast("string"), week_number.cast("string"))


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the weeks from `start` to `end`, rounded down; negative if `end` is earlier."""
    return floor(datediff(end, start) / 7).cast("int")


def midnight(day: date) -> Column:
    """Return the start of `day` as a TIMESTAMP_NTZ."""
    return lit(day).cast("timestamp_ntz")


def in_period(timestamp: str, period: Period | None) -> Column:
    """Check whether a timestamp falls within `period`, or is non-null if `period` is None."""
    ts = col(timestamp)
    if period is None:
        return ts.isNotNull()
    end = timestamp_add("DAY", lit(1), midnight(period.last))
    return (ts >= midnight(period.first)) & (ts < end)


def hour_start(day: str, hour: str) -> Column:
    """Build the start-of-hour timestamp from date and hour columns."""
    return timestamp_add("HOUR", col(hour), col(day).cast("timestamp_ntz"))


def minute_of_day(timestamp: str) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(timestamp).cast("bigint") * 60 + F.minute(timestamp)


def epoch_minute(timestamp: str) -> Column:
    """Return whole wall-clock minutes since 1970-01-01, for integer interval arithmetic."""
    days = unix_date(day_of(timestamp)).cast("bigint")
    return days * MINUTES_PER_DAY + minute_of_day(timestamp)


def from_epoch_minute(minute: Column) -> Column:
    """Convert an `epoch_minute` value back to a timestamp."""
    return midnight(date(1970, 1, 1)) + minute * expr("INTERVAL 1 MINUTE")


def explode_days(period: Period) -> Column:
    """Generate one row for every day of the period."""
    return explode(sequence(lit(period.first), lit(period.last)))


def explode_weeks(period: Period) -> Column:
    """Generate one row for the Sunday of every week that overlaps the period."""
    weeks = period.weeks
    return explode(sequence(lit(weeks[0]), lit(weeks[-1]), expr("INTERVAL 7 DAYS")))


def explode_months(period: Period) -> Column:
    """Generate one row for the first day of every month that overlaps the period."""
    return explode(lit(period.months))


def explode_range(first: int, last: int) -> Column:
    """Generate one row for every integer from `first` to `last`, inclusive."""
    return explode(sequence(lit(first), lit(last)))


def explode_hours() -> Column:
    """Generate one row for every hour of the day."""
    return explode_range(0, 23)


def loaded_between(after: date | None, through: date | None) -> Column:
    """Check whether `loaded_on` is in (after, through]. Nulls match if there is no upper bound."""
    loaded_on = col("loaded_on")
    after_start = loaded_on > after if after else lit(True)
    return (
        after_start & (loaded_on <= through)
        if through
        else after_start | loaded_on.isNull()
    )
