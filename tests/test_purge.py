"""Tests that a purge matches a pure Python reference, even when interrupted or rerun."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from afterclinic.cli import main
from afterclinic.jobs.purge import ExtractStore, departed_providers
from afterclinic.sources.schemas import COLUMNS
from tests.extracts import make_log_row, slot, write_extracts

DAY = date(2024, 6, 1)


@pytest.fixture
def source(tmp_path) -> str:
    """Write extracts with nulls and orphans, where departed provider P1 owns P2's login, U1."""
    providers = ["P1", "P1", "p1", "P2", "P3", None]
    users = ["U1", "U1", "U1 ", "U2", "U3", None]
    slots = [slot("2024-06-03 09:00", 30, prov_id) for prov_id in providers]
    tiers = [("7", "U1"), ("U1", None), ("7", "U2"), (None, None)]
    return write_extracts(
        tmp_path / "in",
        providers=[
            (f"P{n}", None, None, "U1", status, 1)
            for n, status in enumerate([None, 2, 1])
        ],
        employees=[
            ("U1", "P1", None, None),
            ("U2", "P2", None, None),
            ("U3", None, None, None),
        ],
        provider_specialties=[("P1", 1, 7), ("P2", 1, 7)],
        slots=slots,
        slot_loads=[
            (1, version, False, *slot_row, DAY)
            for version, slot_row in enumerate(slots[::-1])
        ],
        activity_log=[
            make_log_row("2024-06-03 09:00", 1, 60, user_id=user) for user in users
        ],
        encounters=[
            (max(n, 1), prov_id, DAY, 101, DAY) for n, prov_id in enumerate(providers)
        ],
        ambient_sessions=[(n, DAY) for n in (1, 1, 3, 5, 99)],
        metric_summaries=[(n, 1, "any", *targets) for n, targets in enumerate(tiers)],
        weekly_metrics=[(n, DAY, 1.0, 1) for n in range(6)],
        weekly_metric_loads=[(n, DAY, 1, 1.0, 1, DAY) for n in range(6)],
    )


@pytest.fixture
def store(spark, source, tmp_path) -> ExtractStore:
    store = ExtractStore(spark, f"{tmp_path}/store")
    store.copy_from(source)
    return store


def expected_rows_after_purge(source: str, prov_ids: set[str]) -> dict[str, Counter]:
    source_rows = {
        name: pq.read_table(f"{source}/{name}.parquet").to_pylist() for name in COLUMNS
    }
    remaining_rows = {}

    def delete_rows(name: str, ids: set, *columns: str) -> set:
        remaining_rows[name] = [
            row
            for row in source_rows[name]
            if not {row[column] for column in columns} & ids
        ]
        return {
            next(iter(row.values()))
            for row in source_rows[name]
            if row not in remaining_rows[name]
        }

    user_ids = delete_rows("employees", prov_ids, "prov_id")
    summary_ids = delete_rows(
        "metric_summaries", user_ids, "tier1_target", "tier2_target"
    )
    delete_rows(
        "ambient_sessions",
        delete_rows("encounters", prov_ids, "visit_prov_id"),
        "encounter_id",
    )
    delete_rows("activity_log", user_ids, "user_id")
    for name in ("providers", "provider_specialties", "slots"):
        delete_rows(name, prov_ids, "prov_id")
    for name in ("weekly_metrics", "weekly_metric_loads"):
        delete_rows(name, summary_ids, "summary_id")
    delete_rows("slot_loads", set())
    for row in remaining_rows["slot_loads"]:
        if row["prov_id"] in prov_ids:
            row |= {"deleted": True, **dict.fromkeys(COLUMNS["slots"])}
    for row in remaining_rows["providers"]:
        if row["user_id"] in user_ids:
            row["user_id"] = None
    return {
        name: Counter(tuple(row.values()) for row in rows)
        for name, rows in remaining_rows.items()
    }


def list_data_files(store: ExtractStore) -> set[Path]:
    return {
        file
        for file in Path(store.path).rglob("*.parquet")
        if "receipts" not in file.parts
    }


def read_rows_from_all_files(store: ExtractStore) -> dict[str, Counter]:
    rows_by_table = {}
    for file in list_data_files(store):
        rows = (tuple(row.values()) for row in pq.ParquetFile(file).read().to_pylist())
        rows_by_table.setdefault(
            file.relative_to(store.path).parts[0], Counter()
        ).update(rows)
    return rows_by_table


def test_new_request_completes_interrupted_purge_first(source, store, tmp_path, capsys):
    assert next(store.purge_stepwise(["P1", None])) == "activity_log"
    (tmp_path / "ids").write_text("P2\nP3\n")
    assert main(["purge", store.path, "--ids-file", f"{tmp_path}/ids"]) == 0
    assert store.history in capsys.readouterr().out
    assert read_rows_from_all_files(store) == expected_rows_after_purge(
        source, {"P1", "P2", "P3"}
    )
    receipts = pq.read_table(f"{store.path}/receipts")
    assert Counter(receipts["purge"].to_pylist()) == {1: 11, 2: 11}
