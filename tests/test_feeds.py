"""Tests for the jobs that process versioned loads and for the panel release job."""

from __future__ import annotations

import hashlib
from datetime import date

import pyarrow.parquet as pq
import pytest

from afterclinic.cli import main
from afterclinic.jobs.closure_restatements import (
    closure_restatement_history,
)
from afterclinic.jobs.panel_release import study_panel_release
from afterclinic.jobs.schedule_changes import schedule_change_merge
from afterclinic.plans.reports.hourly import hourly_activity
from tests.extracts import make_log_row, make_roster, slot, write_extracts

MONDAY = date(2024, 6, 3)
TUESDAY = date(2024, 6, 4)
LOG = [
    make_log_row("2024-06-03 09:00", 1, 100),
    make_log_row("2024-06-04 09:00", 1, 60),
]


def version(
    row_id: int, version_number: int, load_day: int, start: str | None, length: int = 30
) -> tuple:
    slot_values = slot(start, length) if start else [None] * 8
    return row_id, version_number, start is None, *slot_values, date(2024, 7, load_day)


SLOT_LOADS = [
    *[version(1, 1, 1, "2024-06-03 09:00"), version(1, 2, 2, "2024-06-04 09:00", 60)],
    *[version(2, 1, 1, "2024-06-03 14:00"), version(2, 3, 7, None)],
    version(2, 2, 8, "2024-06-03 15:00"),
    *[version(3, 1, 1, "2024-06-05 08:00"), version(3, 2, 3, None)],
    version(3, 3, 9, "2024-06-05 08:00"),
]


@pytest.mark.usefixtures("spark")
def test_release_masks_small_groups_and_rerun_overwrites_output(tmp_path):
    labels = [(None, "Physician")] * 2 + [("Rare", "Physician"), ("Rare", "FELLOW")]
    labels += [(None, "FELLOW"), (None, None), ("Lone", None)]
    roster = make_roster(
        {f"P{n}": provider_labels for n, provider_labels in enumerate(labels)}
    )
    source = write_extracts(tmp_path / "in", **roster)
    # Dummy secret used only in this test.
    (tmp_path / "secret").write_text("hush-é\n", encoding="utf-8")

    def run_release(min_group: int) -> tuple[dict, dict]:
        options = ["--secret-file", f"{tmp_path}/secret", "--min-group", str(min_group)]
        path_args = ["--source", source, "--output", f"{tmp_path}/out"]
        assert main(["release", "--as-of", "2024-07-15", *path_args, *options]) == 0
        rows = pq.read_table(tmp_path / "out/release").to_pylist()
        counts = pq.read_table(tmp_path / "out/masking").to_pydict().values()
        return {row["study_id"]: tuple(row.values())[2:6] for row in rows}, dict(
            zip(*counts)
        )

    study_ids = [hashlib.sha256(f"hush-é:P{n}".encode()).hexdigest() for n in range(7)]
    groups, counts = run_release(3)
    assert (groups[study_ids[0]], groups[study_ids[2]]) == (
        (None, None, "type", 4),
        (None, None, "both", 3),
    )
    assert counts == {"none": 0, "type": 4, "both": 3, "withheld": 0}
    groups, counts = run_release(2)
    assert [groups.get(study_id) for study_id in study_ids[::2]] == [
        (None, "Physician", "none", 2),
        ("Rare", None, "type", 2),
        (None, None, "type", 2),
        None,
    ]
    assert counts == {"none": 2, "type": 4, "both": 0, "withheld": 1}
    link_table = pq.read_table(tmp_path / "out/link").sort_by("prov_id")
    assert link_table.to_pydict() == {
        "study_id": study_ids[:6],
        "prov_id": [f"P{n}" for n in range(6)],
    }
    files = [file for file in (tmp_path / "out").rglob("*") if file.is_file()]
    assert not any(b"hush" in file.read_bytes() for file in files)
