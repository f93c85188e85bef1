"""Tests for calendar, numeric and text expressions and for study periods."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from afterclinic.functions import calendar, numeric, text
from afterclinic.study import PILOT, Period, Study


def evaluate(session, expression, values: list) -> list:
    """Evaluate the expression with the values as column `x` and return the results."""
    schema = "x timestamp_ntz" if isinstance(values[0], datetime) else None
    df = session.createDataFrame(pa.table({"x": values}), schema)
    return [result for (result,) in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("as_of", "first", "last"),
    [
        ("2024-02-15", "2024-01-01", "2024-01-31"),
        ("2024-03-31", "2024-02-01", "2024-02-29"),
        ("2024-01-01", "2023-12-01", "2023-12-31"),
    ],
)
def test_report_month_is_month_before_as_of_date(as_of, first, last):
    month = Study(as_of=date.fromisoformat(as_of)).report_month
    assert (str(month.first), str(month.last)) == (first, last)


def test_observed_period_splits_into_weeks_and_whole_months():
    assert len(PILOT.observed.weeks) == 29
    assert PILOT.observed.whole_months == Period(date(2024, 1, 1), date(2024, 6, 30))
    assert PILOT.report_month.whole_months == PILOT.report_month
    assert PILOT.pilot_week == date(2024, 3, 3)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="cannot end"):
        Period(date(2024, 2, 1), date(2024, 1, 31))


def test_week_key_and_week_start_match_python_reference(cluster_like):
    days = [date(1995, 1, 1) + timedelta(n) for n in range(41 * 365)]
    expected_keys, expected_starts = [], []
    for day in days:
        if day.isoweekday() == 7:
            sunday = day
        if (day.month, day.day) == (1, 1):
            week_number = 1
        elif day == sunday:
            week_number += 1
        expected_keys.append(f"{day.year}{week_number}")
        expected_starts.append(sunday)
    assert evaluate(cluster_like, calendar.week_key("x"), days) == expected_keys
    assert evaluate(cluster_like, calendar.week_start("x"), days) == expected_starts


def test_epoch_minutes_ignore_dst_and_seconds(cluster_like):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 45),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    hour_later = calendar.from_epoch_minute(calendar.epoch_minute("x") + 60)
    expected = [ts.replace(second=0) + timedelta(hours=1) for ts in timestamps]
    assert evaluate(cluster_like, hour_later, timestamps) == expected


def test_minutes_are_truncated_toward_zero(spark):
    minutes = evaluate(
        spark, numeric.truncated_minutes(col("x")), [100, -100, 90, 0, None]
    )
    assert minutes == [
        Decimal("1.666666"),
        Decimal("-1.666666"),
        Decimal("1.5"),
        0,
        None,
    ]


def test_truncated_minutes_round_trip_to_seconds(spark):
    seconds = [*range(-130, 130), 5 * 10**12 + 1]
    round_trip = numeric.whole_seconds(numeric.truncated_minutes(col("x")))
    assert evaluate(spark, round_trip, seconds) == seconds


def test_safe_divide_returns_null_unless_denominator_is_positive(spark):
    assert evaluate(spark, numeric.safe_divide(lit(1), "x"), [4, 0, -4, None]) == [
        0.25,
        *[None] * 3,
    ]


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            text.is_no,
            {"N": True, "n  ": True, " N": False, "": False, "Y": False, None: None},
        ),
        (
            text.activity_type,
            {
                None: "AMB",
                "tel-x": "AMB",
                "NONE-": "AMB",
                "": "OTHER",
                " AMB-x": "OTHER",
            },
        ),
        (
            text.provider_type,
            {
                "physician assistant ": "APP",
                "fellow": "Fellow",
                " FELLOW": " FELLOW",
                None: None,
            },
        ),
        (
            text.parse_id,
            {" +007\t": 7, "-3": -3, "7.0": None, "": None, "9" * 20: None, "٣": None},
        ),
    ],
)
def test_text_expressions_parse_coded_values(spark, expression, cases):
    assert evaluate(spark, expression("x"), list(cases)) == list(cases.values())
