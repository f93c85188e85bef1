"""Hand-calculated edge cases for the provider-week panel, pilot estimates and reconciliations."""

from __future__ import annotations

from datetime import date

import pytest

from afterclinic.plans.adoption.uptake import utilization_cube
from afterclinic.plans.models.selection import matched_pilot_effect
from afterclinic.plans.pilot.changes import pilot_before_after
from afterclinic.plans.pilot.controls import (
    pilot_difference_in_differences,
    pilot_event_study,
)
from afterclinic.plans.pilot.panel import provider_week_panel
from afterclinic.plans.quality import reconciliation
from afterclinic.plans.quality.audit import source_quality_audit
from afterclinic.plans.workload.outside import workload_per_eight_hours
from afterclinic.plans.workload.specialties import specialty_peer_percentiles
from afterclinic.study import Period, Study
from tests.extracts import (
    ONE_PROVIDER,
    make_log_row,
    make_roster,
    collect_sorted,
    slot,
    write_extracts,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))
SECONDS_PER_DAY = 86400.0


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


def test_panel_weeks_at_month_boundary_and_pilot_start(spark, tmp_path):
    visits = [
        (1, 4, 101),
        (2, 5, 2561),
        (2, 5, 2561),
        (3, 9, 2562),
        (4, 9, 101),
        (5, 9, 50),
    ]
    source = write_extracts(
        tmp_path,
        slots=[slot("2024-02-29 09:00", 60), slot("2024-03-01 09:30", 60)],
        activity_log=[
            *[
                make_log_row("2024-02-29 10:00", 1, 600),
                make_log_row("2024-03-01 10:45", None, 300),
            ],
            *[
                make_log_row("2024-03-02 23:59", 1, None),
                make_log_row("2024-03-03 00:00", 1, 60),
            ],
        ],
        encounters=[
            (n, "P1", date(2024, 3, day), visit_type, None)
            for n, day, visit_type in visits
        ],
        ambient_sessions=[(n, None) for n in (1, 2, 2, 5)],
        metric_summaries=[(n, 50019, "3^5 ", None, "U1") for n in (1, 2, 3)],
        weekly_metrics=[
            (n, date(2024, 3, 2), seconds, count)
            for n, seconds, count in [
                (1, SECONDS_PER_DAY, 1),
                (1, SECONDS_PER_DAY, 1),
                (2, 9 * SECONDS_PER_DAY, 3),
                (3, SECONDS_PER_DAY, 0),
            ]
        ],
        **ONE_PROVIDER,
    )
    rows = collect_sorted(provider_week_panel(spark, source))
    adoption_week = date(2024, 3, 3)
    assert len(rows) == 29
    assert rows[9:12] == [
        (
            "P1",
            date(2024, 2, 25),
            120,
            900,
            600,
            60,
            40,
            0,
            0,
            None,
            adoption_week,
            2.5,
        ),
        (
            "P1",
            date(2024, 3, 3),
            0,
            60,
            60,
            None,
            None,
            4,
            1,
            0.25,
            adoption_week,
            None,
        ),
        ("P1", date(2024, 3, 10), 0, 0, 0, None, None, 0, 0, None, adoption_week, None),
    ]


def test_observation_period_is_derived_from_as_of_date(spark, tmp_path):
    assert Study().observed == Period(date(2023, 12, 24), date(2024, 7, 13))
    assert Study(date(2024, 7, 13)).observed.last == date(2024, 7, 6)
    source = write_extracts(
        tmp_path, activity_log=[make_log_row("2024-09-10", 1, 60)], **ONE_PROVIDER
    )
    panel_df = provider_week_panel(spark, source, study=Study(date(2024, 10, 15)))
    assert collect_sorted(panel_df.filter("active_seconds > 0"), "week_start") == [
        (date(2024, 9, 8),)
    ]


def test_clinic_month_requires_960_minutes_and_counts_only_scheduled_weeks(
    spark, tmp_path
):
    source = write_extracts(
        tmp_path,
        slots=[slot("2024-01-31 06:00", 959), slot("2024-02-05 06:00", 960)]
        + [slot("2024-02-12 06:00", None), slot("2024-02-19 06:00", 0)],
        activity_log=[
            make_log_row(f"2024-02-{day_and_time}", 1, 60 * minutes)
            for day_and_time, minutes in {
                "01 09:00": 1000,
                "05 21:00": 30,
                "05 22:00": 8,
                "12 09:00": 1000,
                "24 09:00": 2,
            }.items()
        ],
        **ONE_PROVIDER,
    )
    monthly_df = workload_per_eight_hours(spark, source)
    assert collect_sorted(monthly_df) == [("P1", FEBRUARY, 960, 40, 10, 20, 5)]


@pytest.fixture(scope="module")
def small_pilot(tmp_path_factory) -> str:
    """Write pilot extracts with after-hours activity on three Mondays with eight-hour schedules.

    Providers A1 and A2 adopt in the week of the second Monday.
    """
    outside_minutes = {
        "A1": (60, 99, 40),
        "A2": (80, 0, 50),
        "late": (None, None, 70),
        "C1": (50, 30, 55),
        "C2": (70, 50, 65),
    }
    workdays = [
        (provider, day, minutes)
        for provider, daily_minutes in outside_minutes.items()
        for day, minutes in zip(
            ("2024-02-26", "2024-03-18", "2024-03-25"), daily_minutes
        )
        if minutes is not None
    ]
    adoption_days = [("A1", 18), ("A2", 23), ("late", 24)]
    return write_extracts(
        tmp_path_factory.mktemp("pilot"),
        slots=[slot(f"{day} 08:00", 480, provider) for provider, day, _ in workdays],
        activity_log=[
            make_log_row(f"{day} 20:00", 1, 60 * minutes, None, p)
            for p, day, minutes in workdays
        ],
        encounters=[
            (n, p, date(2024, 3, day), 101, None)
            for n, (p, day) in enumerate(adoption_days)
        ],
        ambient_sessions=[(n, None) for n in range(3)],
        **make_roster(dict.fromkeys(outside_minutes, ("Family", "Physician"))),
    )


def test_before_after_excludes_adoption_week(spark, small_pilot, panel_of):
    assert collect_sorted(
        pilot_before_after(spark, small_pilot, panel=panel_of(small_pilot))
    ) == approx_rows(
        [
            ("active_per_8h", 2, 70, 45, -25, -25, 5),
            ("close_days", 0, None, None, None, None, None),
            ("outside_per_8h", 2, 70, 45, -25, -25, 5),
        ]
    )


def test_controls_are_aligned_to_cohort_adoption_week(spark, small_pilot, panel_of):
    effects_df = pilot_difference_in_differences(
        spark, small_pilot, panel=panel_of(small_pilot)
    )
    expected = date(2024, 3, 17), 2, 2, -25, 0, -25, 50**0.5
    assert collect_sorted(effects_df) == approx_rows(
        [("active_per_8h", *expected), ("outside_per_8h", *expected)]
    )


def test_event_study_subtracts_pre_adoption_difference(spark, small_pilot, panel_of):
    effects_df = pilot_event_study(spark, small_pilot, panel=panel_of(small_pilot))
    assert collect_sorted(effects_df) == approx_rows(
        [(-3, 2, 0, 0), (0, 2, -0.5, 59.5), (1, 2, -25, 5)]
    )


def test_control_matched_to_two_adopters_is_counted_once(spark, small_pilot, panel_of):
    effects_df = matched_pilot_effect(spark, small_pilot, panel=panel_of(small_pilot))
    assert collect_sorted(effects_df)[1:] == approx_rows(
        [
            ("close_days", 0, 0, None, None, None, None),
            ("outside_per_8h", 2, 2, -25, 0, -25, 5),
        ]
    )


def test_tied_peers_share_rank_and_null_specialty_forms_a_group(spark, tmp_path):
    outside_by_provider = {"P1": 0, "P2": 50, "P3": 50, "P4": 100, "lone": 20}
    labels = dict.fromkeys([*outside_by_provider, "idle"], (None, None)) | {
        "lone": ("Family", None)
    }
    source = write_extracts(
        tmp_path,
        slots=[
            slot("2024-01-08 09:00", 60, provider) for provider in outside_by_provider
        ],
        activity_log=[
            make_log_row(f"2024-01-08 {hour}", 1, seconds, None, provider)
            for provider, outside_seconds in outside_by_provider.items()
            for hour, seconds in (
                ("09:00", 100 - outside_seconds),
                ("20:00", outside_seconds),
            )
        ]
        + [make_log_row("2024-01-08 09:00", 1, 0, None, "idle")],
        **make_roster(labels),
    )
    peer_stats = 4, 0.375, 0.5, 0.625
    assert collect_sorted(specialty_peer_percentiles(spark, source)) == approx_rows(
        [
            ("P1", JANUARY, None, 0, *peer_stats, 0),
            ("P2", JANUARY, None, 0.5, *peer_stats, 1 / 3),
            ("P3", JANUARY, None, 0.5, *peer_stats, 1 / 3),
            ("P4", JANUARY, None, 1, *peer_stats, 1),
            ("lone", JANUARY, "Family", 0.2, 1, 0.2, 0.2, 0.2, 0),
        ]
    )


def test_cube_distinguishes_totals_from_null_specialty_and_counts_distinct_providers(
    spark, tmp_path
):
    visits = [
        ("P1", date(2024, 3, 4)),
        ("P1", date(2024, 3, 5)),
        ("P1", APRIL),
        ("X", APRIL),
    ]
    source = write_extracts(
        tmp_path,
        encounters=[
            (n, *visit, 101, None) for n, visit in enumerate([*visits, (None, APRIL)])
        ]
        * 2,
        ambient_sessions=[(n, None) for n in (0, 1, 1, 2, 4)],
        **make_roster({"P1": ("Family", None)}),
    )
    rows = collect_sorted(utilization_cube(spark, source))
    assert len(rows) == 16
    assert [row for row in rows if row[0] & 2] == [
        (2, MARCH, None, "Family", 1, 1, 1, 1, 1),
        (2, APRIL, None, None, 1, 0, 0, 1, 0),
        (2, APRIL, None, "Family", 1, 1, 1, 1, 1),
        (3, MARCH, None, None, 1, 1, 1, 1, 1),
        (3, APRIL, None, None, 2, 1, 0.5, 2, 1),
        (6, None, None, None, 1, 0, 0, 1, 0),
        (6, None, None, "Family", 2, 2, 1, 1, 1),
        (7, None, None, None, 3, 2, 2 / 3, 2, 1),
    ]


def test_audit_counts_every_duplicate_and_checks_range_boundaries(spark, tmp_path):
    source = write_extracts(
        tmp_path,
        slots=[
            slot("2024-01-08", duration) for duration in (0, 1, 1439, 1440, None, None)
        ],
        activity_log=[
            make_log_row("2024-01-08", 1, seconds, None, user)
            for user, seconds in [
                ("U1", -1),
                ("u1", 0),
                ("u1", 0),
                (None, 3600),
                ("U1", 3601),
            ]
        ],
        ambient_sessions=[(1, None)],
        **ONE_PROVIDER,
    )
    assert collect_sorted(source_quality_audit(spark, source)) == [
        ("activity_log", 5, 1, 1, 2, 2),
        ("ambient_sessions", 1, 0, 0, 1, 0),
        ("employees", 1, 0, 0, 0, 0),
        ("encounters", 0, 0, 0, 0, 0),
        ("metric_summaries", 0, 0, 0, 0, 0),
        ("provider_specialties", 1, 0, 0, 1, 0),
        ("providers", 1, 0, 0, 0, 0),
        ("slots", 6, 1, 0, 0, 4),
        ("weekly_metrics", 0, 0, 0, 0, 0),
    ]


def test_log_reconciliation_assigns_first_matching_category(spark, tmp_path):
    provider_by_user = {"U1": "P1", "staff": None, "gone": "P2", "unlisted": "P3"}
    source = write_extracts(
        tmp_path,
        providers=[
            (f"P{n}", None, None, None, None if n == 2 else 1, 1) for n in (1, 2, 3)
        ],
        provider_specialties=[("P1", 2, None), ("P3", 3, 7)],
        employees=[
            (user, provider, None, None) for user, provider in provider_by_user.items()
        ],
        activity_log=[
            ("nobody", None, 1, 1, None, APRIL),
            *[
                make_log_row("2024-01-31 23:59", None, 2, None, user)
                for user in [None, *provider_by_user]
            ],
            make_log_row("2024-01-31 23:59", 1, None, loaded_on=FEBRUARY),
            make_log_row("2024-01-31 23:59", 1, -4, loaded_on=date(2024, 2, 2)),
        ],
    )
    assert collect_sorted(
        reconciliation.activity_seconds_reconciliation(spark, source)
    ) == [
        (None, "no_time", 1, 1, 0),
        (JANUARY, "no_provider", 1, 2, 0),
        (JANUARY, "no_specialty", 1, 2, 0),
        (JANUARY, "not_active_internal", 1, 2, 0),
        (JANUARY, "reported", 2, -4, 1),
        (JANUARY, "totals_only", 1, 2, 0),
        (JANUARY, "unknown_user", 1, 2, 0),
    ]


def test_slot_ending_at_midnight_contributes_no_minutes(spark, tmp_path):
    start = "2024-01-31 23:00"
    slots = [slot(start, duration) for duration in (59, 60, 1440, None)]
    slots += [
        slot(start, 5, "P9", held="Y"),
        slot(start, 7, held=None),
        slot(start, 9, appt=1),
    ]
    source = write_extracts(
        tmp_path, slots=[*slots, ("P9", None, 3, 0, *"NNNN")], **ONE_PROVIDER
    )
    assert collect_sorted(
        reconciliation.slot_minutes_reconciliation(spark, source)
    ) == [
        (None, "no_start", 1, 3, 0),
        (JANUARY, "bad_length", 1, 0, 0),
        (JANUARY, "blocked", 1, 7, 0),
        (JANUARY, "counted", 1, 59, 59),
        (JANUARY, "off_roster", 1, 5, 0),
        (JANUARY, "reaches_midnight", 2, 1500, 1440),
    ]


def test_sessions_are_counted_from_pilot_start_date(spark, tmp_path):
    day_before_pilot = date(2024, 3, 4)
    visits = [
        (None, 101),
        (day_before_pilot, None),
        (day_before_pilot, 101),
        (date(2024, 3, 5), 101),
    ]
    source = write_extracts(
        tmp_path,
        encounters=[
            (n, None, *visit, None) for n, visit in enumerate([*visits, (APRIL, 101)])
        ]
        * 2,
        ambient_sessions=[(n, None) for n in (0, 1, 2, 3, 3, 9)],
    )
    assert collect_sorted(reconciliation.session_reconciliation(spark, source)) == [
        (None, "no_date", 1, 1),
        (None, "unknown_encounter", 1, 1),
        (MARCH, "before_pilot", 1, 1),
        (MARCH, "counted", 2, 1),
        (MARCH, "other_type", 1, 1),
    ]


def test_closure_reconciliation_assigns_first_matching_category(spark, tmp_path):
    summaries = [
        ("3", "1", "U1"),
        ("3^5", "x", None),
        ("3^5", "01", "u1"),
        ("3^5 ", " 1", "U1"),
    ]
    source = write_extracts(
        tmp_path,
        departments=[(1, None)],
        metric_summaries=[(n, 50019, *summary) for n, summary in enumerate(summaries)],
        weekly_metrics=[(n, MARCH, 1.0, 1) for n in (0, 1, 2, 3, 3, 9)]
        + [(3, APRIL, 1.0, 0)],
        **ONE_PROVIDER,
    )
    assert collect_sorted(reconciliation.closure_reconciliation(spark, source)) == [
        (MARCH, "counted", 2, 1),
        (MARCH, "other_series", 1, 0),
        (MARCH, "unknown_department", 1, 0),
        (MARCH, "unknown_series", 1, 0),
        (MARCH, "unknown_user", 1, 0),
        (APRIL, "unusable", 1, 0),
    ]
