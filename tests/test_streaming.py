"""Tests that streaming output is independent of batching, arrival order and restarts."""

from __future__ import annotations

import os
import shutil
import time
from datetime import date
from pathlib import Path

import duckdb
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from afterclinic.catalog import QUERIES
from afterclinic.sources.schemas import COLUMNS
from afterclinic.streaming.accounts import stream_log_dedup, stream_work_sessions
from afterclinic.streaming.activity import (
    stream_active_minutes,
    stream_outside_hours_alerts,
)
from afterclinic.streaming.closure_status import stream_closure_status
from tests.compare import assert_same_rows, run_spec
from tests.extracts import (
    ONE_PROVIDER,
    to_arrow_table,
    make_log_row,
    collect_sorted,
    write_extracts,
)

STREAMED_TABLES = {
    "stream_active_minutes": ["activity_log"],
    "stream_outside_hours_alerts": ["activity_log"],
    "stream_log_dedup": ["activity_log"],
    "stream_work_sessions": ["activity_log"],
    "stream_weekly_utilization": ["encounters", "ambient_sessions"],
    "stream_closure_status": ["weekly_metrics"],
}


def create_streaming_inbox(
    source: str, input_dir: Path, streamed_tables: list[str]
) -> str:
    """Copy static extracts to ``input_dir`` and create an empty directory per streamed table."""
    for table in streamed_tables:
        (input_dir / f"{table}.parquet").mkdir(parents=True)
    for table in COLUMNS.keys() - streamed_tables:
        shutil.copyfile(f"{source}/{table}.parquet", input_dir / f"{table}.parquet")
    return str(input_dir)


@pytest.mark.parametrize(
    "name", [name for name in STREAMED_TABLES if "closure" not in name]
)
def test_incremental_load_writes_small_fraction_of_backfill_rows(
    spark, sample, tmp_path, name
):
    input_dir = create_streaming_inbox(sample, tmp_path / "in", STREAMED_TABLES[name])
    output = tmp_path / "out"
    is_new = pc.field("loaded_on").isin([date(2024, 7, 10)])

    def load_and_count_output_rows(batch_name: str, predicate: pc.Expression) -> int:
        for table in STREAMED_TABLES[name]:
            batch = pq.read_table(f"{sample}/{table}.parquet").filter(predicate)
            pq.write_table(batch, f"{input_dir}/{table}.parquet/{batch_name}.parquet")
        QUERIES[name](spark, input_dir, output=str(output / "table"))
        return sum(pq.read_metadata(file).num_rows for file in output.rglob("part-*"))

    backfill_count = load_and_count_output_rows("months", ~is_new)
    assert (
        0
        < load_and_count_output_rows("night", is_new) - backfill_count
        < 0.08 * backfill_count
    )
    assert_same_rows(
        QUERIES[name](spark, input_dir, output=f"{output}/table"),
        run_spec(sample, name),
    )


@pytest.fixture
def after_load(spark, tmp_path):
    """Return a helper that writes any given log rows to a new file and runs a stream.

    Each file's modification time is set one year earlier than the previous file's.
    """
    source = write_extracts(tmp_path / "static", **ONE_PROVIDER)
    input_dir = create_streaming_inbox(source, tmp_path / "in", ["activity_log"])
    log_dir = Path(input_dir, "activity_log.parquet")

    def load_and_run(stream_fn, *rows: tuple):
        if rows:
            file_index = len(list(log_dir.iterdir()))
            file = log_dir / f"load-{file_index}.parquet"
            mtime = time.time() - file_index * 365 * 86400
            pq.write_table(to_arrow_table("activity_log", rows), file)
            os.utime(file, (mtime, mtime))
        return stream_fn(spark, input_dir, output=str(tmp_path / "out"))

    return load_and_run


def test_stream_returns_empty_table_without_input_and_resumes_on_new_files(after_load):
    assert after_load(stream_log_dedup).isEmpty()
    row = make_log_row("2024-01-08 20:00", None, 60)
    assert collect_sorted(after_load(stream_log_dedup, row, row), "kept_rows") == [(1,)]
    assert collect_sorted(after_load(stream_log_dedup), "kept_rows") == [(1,)]


def test_correction_retracts_alert(after_load):
    alerts_df = after_load(
        stream_outside_hours_alerts, make_log_row("2024-01-08 20:00", 1, 3600)
    )
    assert collect_sorted(alerts_df, "outside_seconds", "last_hour") == [(3600, 20)]
    assert after_load(
        stream_outside_hours_alerts, make_log_row("2024-01-08 06:00", 1, -1)
    ).isEmpty()


def test_late_row_merges_sessions_across_month_boundary(after_load):
    boundary_rows = [
        make_log_row("2024-01-31 22:30", 1, 10),
        make_log_row("2024-02-01 00:30", 1, 20),
    ]
    assert after_load(stream_work_sessions, *boundary_rows).count() == 2
    merged_df = after_load(
        stream_work_sessions, make_log_row("2024-01-31 23:30", 1, 30)
    )
    assert collect_sorted(merged_df) == [
        ("U1", boundary_rows[0][1], boundary_rows[1][1], 3, 60)
    ]
