"""Hand-calculated test cases that catch logic errors shared by a query and its reference SQL."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import count

import pytest

from afterclinic.plans.adoption import persistence, uptake
from afterclinic.plans.closure import series
from afterclinic.plans.providers.identity import account_identity_groups
from afterclinic.plans.workload import outside
from tests.extracts import (
    ONE_PROVIDER,
    make_log_row,
    collect_sorted,
    slot,
    write_extracts,
)

FIRST_SUNDAY = date(2024, 3, 10)


def week(offset: int) -> date:
    return FIRST_SUNDAY + timedelta(weeks=offset)


def write_visit_extracts(output_dir, *visits: tuple[str, int, int, int]) -> str:
    """Write extracts from (provider, week offset, ambient encounters, total encounters) tuples."""
    encounters, sessions, id_counter = [], [], count()
    for provider, week_offset, ambient_count, total_count in visits:
        encounter_ids = [next(id_counter) for _ in range(total_count)]
        encounters += [
            (id_, provider, week(week_offset), 101, None) for id_ in encounter_ids
        ]
        sessions += [(id_, None) for id_ in encounter_ids[:ambient_count]]
    return write_extracts(output_dir, encounters=encounters, ambient_sessions=sessions)


def write_chart_closure_extracts(
    output_dir, mean_days_by_week: dict[date, float]
) -> str:
    return write_extracts(
        output_dir,
        metric_summaries=[(1, 50019, "3^5", None, "U1")],
        weekly_metrics=[
            (1, day, 86400.0 * mean, 1) for day, mean in mean_days_by_week.items()
        ],
    )


def test_drop_alert_requires_enough_recent_encounters_and_over_three_standard_errors(
    spark, tmp_path
):
    source = write_visit_extracts(
        tmp_path,
        *[("drops", 0, 16, 20), ("drops", 4, 7, 16)],
        *[("on the limit", 0, 16, 20), ("on the limit", 4, 8, 16)],
        *[("too long ago", 0, 16, 20), ("too long ago", 5, 0, 16)],
        *[("too few", 0, 19, 19), ("too few", 1, 0, 16)],
    )
    alerts = collect_sorted(persistence.utilization_drop_alerts(spark, source))
    assert alerts == [("drops", week(4), 16, 7 / 16, 20, 0.8, pytest.approx(0.5))]


@pytest.fixture
def three_adopters(tmp_path) -> str:
    return write_visit_extracts(
        tmp_path,
        ("once", 0, 1, 1),
        *[("pauses", 0, 1, 1), ("pauses", 1, 0, 1), ("pauses", 2, 1, 1)],
        ("late", 6, 1, 2),
    )


def test_censored_adopters_leave_the_risk_set_without_lowering_survival(
    spark, three_adopters
):
    curve = collect_sorted(persistence.discontinuation_survival(spark, three_adopters))
    assert curve == [(0, 3, 1, 1, pytest.approx(2 / 3)), (14, 1, 1, 0, 0.0)]


def test_adoption_curve_counts_new_returning_and_lapsed_users(spark, three_adopters):
    assert collect_sorted(uptake.adoption_curve(spark, three_adopters)) == [
        (week(0), 2, 2, 2, 0, 0, 2, 1.0),
        (week(1), 1, 0, 0, 0, 2, 2, 0.0),
        (week(2), 1, 1, 0, 1, 0, 2, 1.0),
        (week(6), 1, 1, 1, 0, 0, 3, 0.5),
    ]


def test_slow_closure_run_ends_on_missing_week_or_mean_of_exactly_three_days(
    spark, tmp_path
):
    means = {0: 4, 1: 4, 3: 4, 4: 9, 5: 4, 6: 3, 7: 4, 8: 4}
    source = write_chart_closure_extracts(
        tmp_path, {week(n): mean for n, mean in means.items()}
    )
    runs = collect_sorted(series.closure_slow_runs(spark, source))
    assert runs == [(1, week(3), week(5), "U1", 3, 3, 9)]


def test_trend_break_separates_slope_from_level_change(spark, tmp_path):
    means = {
        date(2024, 3, 5) + timedelta(weeks=t): 5 + t / 4 - 2 * (t >= 0)
        for t in range(-3, 4)
    }
    (fit,) = collect_sorted(
        series.closure_trend_break(spark, write_chart_closure_extracts(tmp_path, means))
    )
    assert fit == pytest.approx((1, 3, 4, 5, 0.25, -2, 0))


@pytest.fixture
def clinic_monday(tmp_path) -> str:
    slot_lengths = {"09:00": 15, "09:10": 10, "14:00": 60}
    slots = [
        slot(f"2024-01-08 {start}", length) for start, length in slot_lengths.items()
    ]
    minutes_by_hour = {
        "08 07": 1,
        "08 09": 30,
        "08 12": 2,
        "08 15": 3,
        "09 09": 4,
        "13 09": 5,
    }
    log_rows = [
        make_log_row(f"2024-01-{hour}:00", 1, 60 * minutes)
        for hour, minutes in minutes_by_hour.items()
    ]
    return write_extracts(tmp_path, slots=slots, activity_log=log_rows, **ONE_PROVIDER)


def test_outside_hours_split_into_before_between_after_clinic_and_days_off(
    spark, clinic_monday
):
    breakdown = collect_sorted(outside.outside_hours_breakdown(spark, clinic_monday))
    assert breakdown == [("P1", date(2024, 1, 7), 60, 120, 180, 240, 300)]


def test_outside_minutes_are_prorated_by_unscheduled_fraction_of_hour(
    spark, clinic_monday
):
    monday = collect_sorted(outside.outside_minutes_prorated(spark, clinic_monday))[0]
    assert monday == ("P1", date(2024, 1, 8), 36, 6, 26)


def test_account_and_provider_with_same_id_are_distinct_records(spark, tmp_path):
    source = write_extracts(
        tmp_path,
        providers=[("X", None, None, "U2", 1, 1), ("P2", None, None, "unknown", 1, 1)],
        employees=[("U2", "P2", None, None), ("X", "unknown", None, None)],
    )
    assert collect_sorted(account_identity_groups(spark, source)) == [
        ("account", "U2", "account:U2", 2, 1),
        ("account", "X", "account:X", 0, 1),
        ("provider", "P2", "account:U2", 2, 1),
        ("provider", "X", "account:U2", 2, 1),
    ]
