"""Tests for scheduled time, coverage and capacity against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from afterclinic.plans.schedule import capacity, coverage, offered
from afterclinic.study import Study
from tests.extracts import ONE_PROVIDER, collect_sorted, slot, write_extracts

JANUARY_STUDY = Study(
    as_of=date(2024, 2, 15),
    observed_from=date(2024, 1, 7),
    observed_through=date(2024, 1, 27),
)

# Start time, duration, expected minutes by hour, and whether the slot is contained in its hour.
SLOT_CASES = [
    ("08:30:00", 40, {8: 30, 9: 10}, 0),
    ("08:00:00", 30, {8: 30}, 1),
    ("08:30:00", 30, {8: 30, 9: 0}, 1),
    ("08:15:00", 150, {8: 45, 9: 60, 10: 45}, None),
    ("08:00:00", 120, {8: 60, 9: 60, 10: 0}, None),
    ("08:30:45", 40, {8: 30, 9: 10}, 0),
    ("23:30:00", 30, {23: 0}, None),
    ("22:30:00", 120, {22: 0}, None),
    ("08:30:00", 1440, {8: 1440}, 1),
    ("08:30:00", 1500, {8: 30, 9: 30}, 0),
    ("08:00:00", 0, {8: 0}, 1),
    ("08:30:00", -10, {8: -10}, 1),
    ("08:00:00", None, {8: 0}, None),
]


def build_roster(provider_ids: list[str]) -> dict:
    return {
        "providers": [(prov_id, None, None, None, 1, 1) for prov_id in provider_ids],
        "provider_specialties": [(prov_id, 1, None) for prov_id in provider_ids],
    }


@pytest.fixture
def one_slot_each(tmp_path) -> str:
    slots = [
        slot(f"2024-01-08 {case[0]}", case[1], f"{n:02}")
        for n, case in enumerate(SLOT_CASES)
    ]
    return write_extracts(
        tmp_path, slots=slots, **build_roster([row[0] for row in slots])
    )


def test_slot_minutes_are_bucketed_by_hour_of_day(spark, one_slot_each):
    assert collect_sorted(offered.scheduled_minutes(spark, one_slot_each)) == [
        (f"{n:02}", date(2024, 1, 8), hour, minutes)
        for n, case in enumerate(SLOT_CASES)
        for hour, minutes in case[2].items()
    ]


def test_open_slot_containment_flags(spark, one_slot_each):
    flags = collect_sorted(
        offered.open_slot_containment(spark, one_slot_each), "prov_id", "contained"
    )
    assert [flag for _, flag in flags] == [case[3] for case in SLOT_CASES]


def test_midnight_split_preserves_total_minutes(spark, one_slot_each):
    hourly_df = offered.scheduled_minutes_split_midnight(spark, one_slot_each)
    assert collect_sorted(hourly_df.groupBy("prov_id").sum("scheduled_minutes")) == [
        (f"{n:02}", case[1]) for n, case in enumerate(SLOT_CASES) if (case[1] or 0) > 0
    ]


def test_sums_overlapping_slots_and_excludes_blocked_or_booked_rows(spark, tmp_path):
    start = "2024-01-08 08:00"
    excluded = [
        slot(start, 40, held="Y"),
        slot(start, 40, held=None),
        slot(start, 40, appt=1),
    ]
    source = write_extracts(
        tmp_path, slots=[slot(start, 40)] * 2 + excluded, **ONE_PROVIDER
    )
    assert collect_sorted(offered.scheduled_minutes(spark, source)) == [
        ("P1", date(2024, 1, 8), 8, 80)
    ]


@pytest.fixture
def around_sixteen_hours(tmp_path) -> str:
    slots = [
        slot("2024-01-08 06:00", 960, "enough"),
        slot("2024-01-08 23:30", 60, "night"),
        slot("2024-01-08 06:00", 959, "short"),
    ]
    return write_extracts(
        tmp_path, slots=slots, **build_roster(["enough", "idle", "night", "short"])
    )


def test_clinic_flags(spark, around_sixteen_hours):
    flags_pdf = coverage.clinic_flags(
        spark, around_sixteen_hours, study=JANUARY_STUDY
    ).toPandas()
    flag_counts = (
        (flags_pdf.set_index("prov_id").filter(like="clinic_") == "Y")
        .groupby(level=0)
        .sum()
    )
    assert flag_counts.T.to_dict("list") == {
        "enough": [744, 168, 24, 16],
        "idle": [744, 0, 0, 0],
        "night": [0, 168, 0, 0],
        "short": [0, 168, 24, 16],
    }


@pytest.mark.parametrize(
    ("include_empty", "idle"), [(False, []), (True, [("idle", 0.0)])]
)
def test_low_volume_months_respects_include_empty(
    spark, around_sixteen_hours, include_empty, idle
):
    months_df = coverage.low_volume_months(
        spark, around_sixteen_hours, study=JANUARY_STUDY, include_empty=include_empty
    )
    assert collect_sorted(months_df, "prov_id", "monthly_hours") == [
        *idle,
        ("night", 1),
        ("short", 959 / 60),
    ]


def test_week_spanning_year_boundary_is_keyed_by_in_month_days(spark, tmp_path):
    source = write_extracts(tmp_path, **ONE_PROVIDER)
    weeks_df = coverage.unscheduled_weeks(spark, source, study=JANUARY_STUDY)
    assert collect_sorted(weeks_df)[0] == ("P1", "20241", date(2023, 12, 31))


def test_adjacent_slots_merge_into_one_session_without_overlap(spark, tmp_path):
    slots = [
        slot("2024-01-08 23:30:45", 30),
        slot("2024-01-09 00:00", 30),
        slot("2024-01-09 00:31", 60),
        slot("2024-01-09 00:40", 10),
    ]
    assert collect_sorted(
        capacity.clinic_sessions(spark, write_extracts(tmp_path, slots=slots))
    ) == [
        ("P1", datetime(2024, 1, 8, 23, 30), datetime(2024, 1, 9, 0, 30), 2, 60, 1),
        ("P1", datetime(2024, 1, 9, 0, 31), datetime(2024, 1, 9, 1, 31), 2, 70, 2),
    ]
