"""Tests that stopped, restarted and repeated jobs match an uninterrupted run."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from afterclinic.jobs.closure_history import (
    chart_closure_upsert,
    closure_history_table,
    upsert_closure_run,
)
from afterclinic.jobs.hourly_history import (
    hourly_activity_late_merge,
    hourly_activity_refresh,
    hourly_history_table,
    merge_late_loads,
    publish_months,
)
from afterclinic.jobs.monthly import monthly_report_run, write_reports
from afterclinic.jobs.utilization_history import utilization_incremental_merge
from afterclinic.plans.reports.utilization import weekly_adoption
from afterclinic.sources.extracts import InvalidExtracts
from afterclinic.study import PILOT, Study
from tests.compare import assert_same_rows, run_spec
from tests.extracts import (
    ONE_PROVIDER,
    to_arrow_table,
    make_log_row,
    collect_sorted,
    write_extracts,
)

JUNE = date(2024, 6, 1)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def list_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*"))


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda t: t.drop_columns("login"),
            "employees.login should be string but is missing",
        ),
        (
            lambda t: t.set_column(1, "prov_id", [[1]]),
            "prov_id should be string but is bigint",
        ),
        (lambda t: pa.concat_tables([t, t]), "employees repeats 1 value"),
    ],
)
def test_invalid_extracts_fail_run_before_writing(
    spark, tmp_path, output, damage, complaint
):
    source = write_extracts(tmp_path / "in", **ONE_PROVIDER)
    employees = damage(to_arrow_table("employees", ONE_PROVIDER["employees"]))
    pq.write_table(employees, f"{source}/employees.parquet")
    with pytest.raises(InvalidExtracts, match=complaint):
        monthly_report_run(spark, source, output=output)
    assert not Path(output).exists()


def test_successive_late_loads_sum_seconds_not_truncated_minutes(
    spark, tmp_path, output
):
    log = [
        make_log_row("2024-06-03 20:00", 1, 100, loaded_on=date(2024, 7, day))
        for day in (1, 2, 3)
    ]
    sources = [
        write_extracts(tmp_path / f"night{n}", activity_log=log[:n], **ONE_PROVIDER)
        for n in (1, 2, 3)
    ]
    publish_months(spark, sources[0], output, PILOT.report_month)
    merge_late_loads(spark, sources[1], output, JUNE)
    changes = merge_late_loads(spark, sources[2], output, JUNE).collect()
    assert [(str(row.old_minutes), row.new_minutes) for row in changes] == [
        ("3.333333", 5)
    ] * 3


@pytest.mark.parametrize("load", [None, date(2024, 7, 2)], ids=["undated", "in parts"])
def test_merges_new_rows_from_already_processed_load(spark, tmp_path, output, load):
    log = [
        make_log_row("2024-06-03 20:00", 1, seconds, loaded_on=load)
        for seconds in (120, 600, 600)
    ]
    sources = [
        write_extracts(tmp_path / f"{n}", activity_log=log[:n], **ONE_PROVIDER)
        for n in (1, 3)
    ]
    hourly_activity_late_merge(spark, sources[0], output=output)
    changes = merge_late_loads(spark, sources[1], output, JUNE)
    assert (
        collect_sorted(changes, "change_kind", "old_minutes", "new_minutes")
        == [("update", 2, 22)] * 3
    )
    stored_df = hourly_history_table(spark, output).read().drop("report_month")
    assert_same_rows(stored_df, run_spec(sources[1], "hourly_activity"))

    files_after_merge = list_files(output)
    assert merge_late_loads(spark, sources[1], output, JUNE).isEmpty()
    with pytest.raises(ValueError, match="has lost rows of June 2024"):
        merge_late_loads(spark, sources[0], output, JUNE)
    assert list_files(output) == files_after_merge


def test_late_load_merge_requires_published_month(spark, tiny, output):
    with pytest.raises(ValueError, match="June 2024 has not been published"):
        merge_late_loads(spark, tiny, output, JUNE)


def test_closure_upsert_keeps_latest_values_when_runs_are_out_of_order(
    spark, tmp_path, output
):
    june = date(2024, 6, 15)
    july = date(2024, 7, 15)
    week = date(2024, 6, 8)
    for as_of, seconds in ((july, None), (june, 60.0)):
        source = write_extracts(
            tmp_path / str(as_of),
            metric_summaries=[(1, 50019, "3^5", None, None)],
            weekly_metrics=[(1, week, seconds, 1)],
        )
        upsert_closure_run(spark, source, output, Study(as_of=as_of))
    assert collect_sorted(closure_history_table(spark, output).read()) == [
        (1, week, None, 0, 0, june, july)
    ]


# Synthetic test data with intentionally corrupt records.
HEADER = "user_id,activity_ts,activity_id,active_seconds,workspace,loaded_on\n"
VALID_LINES = (
    'U1,2024-03-10 02:30:00.000001,1,60," a,""b""\\\r\né ",2024-03-11\n'
    '"",2024-03-10 08:00:00,,-5,"",\n'
    "U2,2024-03-10 08:00:00,1,0,,2024-03-11\n"
)
INVALID_LINES = {
    "bad_date": "U1,2024-03-10 08:00:00,1,60,x,soon\n",
    "bad_number": ",,1,n/a,x,2024-03-11\n",
    "malformed": "U1,2024-03-10 08:00:00,1,60\n",
    "no_time": "U1,2024-13-40 08:00:00,1,60,x,2024-03-11\n",
    "no_user": ",,1,60,x,2024-03-11\n",
}
