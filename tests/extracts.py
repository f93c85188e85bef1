"""Helpers for building small test extracts. All people, IDs and events in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from afterclinic.sources.schemas import COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# A roster of one provider with one account.
ONE_PROVIDER = {
    "providers": [("P1", "DOE, ALEX", "Physician", "U1", 1, 1)],
    "provider_specialties": [("P1", 1, 7)],
    "employees": [("U1", "P1", "DOE, ALEX", "adoe")],
}


def make_roster(
    providers: dict[str, tuple[str | None, str | None]],
) -> dict[str, list[tuple]]:
    """Build roster extracts from `{prov_id: (specialty, type)}`, reusing each ID as the account ID."""
    specialties = list(dict.fromkeys(specialty for specialty, _ in providers.values()))
    return {
        "providers": [
            (p, None, prov_type, p, 1, 1) for p, (_, prov_type) in providers.items()
        ],
        "provider_specialties": [
            (p, 1, specialties.index(name)) for p, (name, _) in providers.items()
        ],
        "specialties": list(enumerate(specialties)),
        "employees": [(p, p, None, None) for p in providers],
    }


def to_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in COLUMNS[name].items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_extracts(output_dir: Path, **rows_by_extract: Sequence[tuple]) -> str:
    """Write all extracts, leaving unspecified ones empty, and return the output directory."""
    output_dir.mkdir(exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            to_arrow_table(name, rows_by_extract.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def slot(
    start: str, length: int | None, prov_id: str = "P1", appt: int = 0, held="N"
) -> tuple:
    return prov_id, datetime.fromisoformat(start), length, appt, held, "N", "N", "N"


def make_log_row(
    activity_ts: str,
    activity_id: int | None,
    active_seconds: int | None,
    workspace: str | None = None,
    user_id: str = "U1",
    loaded_on: date | None = None,
) -> tuple:
    return (
        user_id,
        datetime.fromisoformat(activity_ts),
        activity_id,
        active_seconds,
        workspace,
        loaded_on,
    )


def collect_sorted(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples, sorted with nulls first."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]
