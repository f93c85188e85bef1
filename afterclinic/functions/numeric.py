"""Totals, ratios and unit conversions that never raise on empty or zero input."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def sum_or_zero(column: str, where: Column | None = None) -> Column:
    """Sum a column over the rows matching `where`, returning 0 if there are none."""
    return zero_if_null(F.sum(column if where is None else when(where, col(column))))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return try_divide(numerator, greatest(denominator, lit(0)))


def integer_divide(value: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", value, lit(divisor))


def power_of_two(exponent: Column) -> Column:
    """Return `2 ** exponent` as an exact integer, for exponents from 0 to 62."""
    return call_function("shiftleft", lit(1).cast("bigint"), exponent.cast("int"))


def standard_error(value: Column | str) -> Column:
    """Compute a group's standard error of the mean, or null for fewer than two values."""
    return safe_divide(stddev_samp(value), sqrt(count(value)))


def truncated_minutes(seconds: Column) -> Column:
    """Convert whole seconds to minutes, truncated toward zero at six decimal places."""
    microminutes = integer_divide(seconds.cast("bigint") * 1_000_000, 60)
    return (microminutes * lit(Decimal("0.000001"))).cast("decimal(17,6)")


def whole_seconds(minutes: Column) -> Column:
    """Invert `truncated_minutes` exactly; its truncation error is well under half a second."""
    return F.round(minutes * 60).cast("bigint")
