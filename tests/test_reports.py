"""Example-based tests for the hourly, closure and utilization reports and the provider roster."""

from __future__ import annotations

from datetime import date

import pytest

from afterclinic.plans.providers.roster import provider_roster
from afterclinic.plans.reports.closure import chart_closure_weekly
from afterclinic.plans.reports.hourly import hourly_activity
from afterclinic.plans.reports.utilization import ambient_utilization_weekly
from afterclinic.sources.schemas import COLUMNS
from afterclinic.study import Study
from tests.compare import assert_same_rows, run_spec
from tests.extracts import (
    ONE_PROVIDER,
    make_log_row,
    collect_sorted,
    slot,
    write_extracts,
)

JANUARY_STUDY = Study(as_of=date(2024, 2, 15))


def test_hourly_report_for_single_day(spark, tmp_path):
    log = [
        make_log_row("2024-01-08 08:00", 1, 600, "AMB-visit"),
        make_log_row("2024-01-08 09:00", 1, 1800, "TEL-call"),
        make_log_row("2024-01-08 20:00", 2, 90),
        make_log_row("2024-01-08 20:00", None, 30),
        make_log_row("2024-01-08 21:00", 3, 120, "INP-ward"),
        make_log_row("2024-02-01 00:00", 3, 120),
    ]
    slots = [slot("2024-01-08 08:30", 40)]
    source = write_extracts(tmp_path, activity_log=log, slots=slots, **ONE_PROVIDER)
    report = hourly_activity(spark, source, study=JANUARY_STUDY)

    padding_rows = [(12, 0, "PAD")] * 2
    expected = {
        -999: [(8, 30, "AMB"), (9, 10, "AMB"), *padding_rows],
        -998: [
            (8, 10, "AMB"),
            (9, 30, "AMB"),
            *padding_rows,
            (20, 2, "AMB"),
            (21, 2, "OTHER"),
        ],
        -997: [*padding_rows, (20, 2, "AMB"), (21, 2, "OTHER")],
        1: [(8, 10, "AMB"), (9, 30, "AMB")],
        2: [(20, 1.5, "AMB")],
        3: [(21, 2, "OTHER")],
    }
    actual = collect_sorted(
        report, "activity_id", "activity_hour", "activity_minutes", "activity_type"
    )
    assert actual == [(id_, *row) for id_, rows in expected.items() for row in rows]


def test_split_midnight_attributes_overnight_slots_to_calendar_dates(spark, tmp_path):
    slots = [slot("2023-12-31 23:30", 45), slot("2024-01-31 23:30", 60)]
    log = [make_log_row("2024-01-01 00:00", None, 60)]
    source = write_extracts(tmp_path, slots=slots, activity_log=log, **ONE_PROVIDER)
    report = hourly_activity(spark, source, study=JANUARY_STUDY, split_midnight=True)
    assert collect_sorted(
        report.filter("activity_type <> 'PAD'").drop("activity_prov_id")
    ) == [
        (date(2024, 1, 1), 0, -999, 15, "AMB"),
        (date(2024, 1, 1), 0, -998, 1, "AMB"),
        (date(2024, 1, 31), 23, -999, 30, "AMB"),
    ]


@pytest.fixture
def closure_figures(tmp_path) -> str:
    metrics = [
        (1, 1),
        (172800, 2),
        (259200, 2),
        (259200, 1),
        (302400, 1),
        (None, 2),
        (100, 0),
    ]
    return write_extracts(
        tmp_path,
        weekly_metrics=[
            (1, date(2024, 1, n), *metric) for n, metric in enumerate(metrics, 1)
        ],
        metric_summaries=[(1, 50019, "3^5 ", " 007", "nobody")],
        metric_definitions=[(50019,)],
        departments=[(7, "North")],
    )


def test_closure_means_and_flags(spark, closure_figures):
    report = collect_sorted(
        chart_closure_weekly(spark, closure_figures, study=JANUARY_STUDY)
    )
    assert {row[1:7] for row in report} == {
        (7, "North", None, None, 50019, "Avg Time (sec) to Closed Enc")
    }
    assert [row[7:] for row in report] == [
        (86400, 1.0, 1, 1),
        (129600, 1.5, 0, 1),
        (259200, 3.0, 0, 1),
        (302400, 3.5, 0, 0),
        (None, None, 0, 0),
        (None, None, 0, 0),
    ]


def test_integer_division_inflates_closure_flags(spark, closure_figures):
    report = chart_closure_weekly(
        spark, closure_figures, study=JANUARY_STUDY, integer_division=True
    )
    assert [row[8:] for row in collect_sorted(report)[:4]] == [
        (1, 1, 1),
        (1, 1, 1),
        (3, 0, 1),
        (3, 0, 1),
    ]


def test_utilization_for_single_provider(spark, tmp_path):
    visits = [(4, 101), (5, 101), (9, 2561), (10, 2562), (11, 50), (18, 101)]
    source = write_extracts(
        tmp_path,
        encounters=[
            (day, "P1", date(2024, 3, day), encounter_type, None)
            for day, encounter_type in visits
        ],
        ambient_sessions=[
            (encounter_id, None) for encounter_id in (4, 5, 5, 10, 11, 99)
        ],
        **ONE_PROVIDER,
    )
    assert [
        tuple(row) for row in ambient_utilization_weekly(spark, source).collect()
    ] == [
        ("P1", "DOE, ALEX", date(2024, 3, 10), 1, 1, 1.0),
        ("P1", "DOE, ALEX", date(2024, 3, 3), 1, 2, 0.5),
    ]


def test_utilization_is_sorted_by_share_descending(cluster_like, sample):
    shares = [
        row.perc for row in ambient_utilization_weekly(cluster_like, sample).collect()
    ]
    assert shares == sorted(shares, reverse=True)


def test_accepts_extracts_as_dataframes(spark, tiny):
    dfs = {name: spark.read.parquet(f"{tiny}/{name}.parquet") for name in COLUMNS}
    assert_same_rows(hourly_activity(spark, dfs), run_spec(tiny, "hourly_activity"))


def test_roster_membership_and_labels(spark, tmp_path):
    specialty_lines = {
        "app": [1, 2, 3],
        "fellow": [1],
        "sub": [2],
        "third": [3],
        "inactive": [1],
    }
    source = write_extracts(
        tmp_path,
        providers=[
            ("app", None, "Nurse Practitioner", "U1", 1, 1),
            ("fellow", None, "fellow", "unknown", 1, 1),
            ("sub", None, None, None, 1, 1),
            ("third", None, None, None, 1, 1),
            ("inactive", None, None, None, None, 1),
        ],
        provider_specialties=[
            (id_, line, line)
            for id_, lines in specialty_lines.items()
            for line in lines
        ],
        specialties=[(1, "A"), (2, "B"), (3, "C")],
        employees=ONE_PROVIDER["employees"],
    )
    assert collect_sorted(
        provider_roster(spark, source).drop("prov_name", "user_id")
    ) == [
        ("app", "APP", "adoe", "A", "B"),
        ("fellow", "Fellow", None, "A", "(None Listed)"),
        ("sub", None, None, None, "B"),
    ]


def test_latest_roster_is_registered_as_local_and_global_temp_view(
    spark, tiny, tmp_path
):
    provider_roster(spark, tiny)
    provider_roster(spark, write_extracts(tmp_path, **ONE_PROVIDER))
    assert collect_sorted(spark.sql("SELECT prov_id FROM provider_roster")) == [("P1",)]
    assert spark.newSession().table("global_temp.provider_roster").count() == 1
