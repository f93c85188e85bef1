"""Extract schemas. Timestamps are wall-clock times without a time zone."""

COLUMNS: dict[str, dict[str, str]] = {
    "providers": {
        "prov_id": "string",
        "prov_name": "string",
        "prov_type": "string",
        "user_id": "string",
        "active_status": "int",
        "source_type": "int",
    },
    "employees": {
        "user_id": "string",
        "prov_id": "string",
        "name": "string",
        "login": "string",
    },
    "provider_specialties": {
        "prov_id": "string",
        "line": "int",
        "specialty_code": "bigint",
    },
    "specialties": {"specialty_code": "bigint", "name": "string"},
    "departments": {"department_id": "bigint", "department_name": "string"},
    "slots": {
        "prov_id": "string",
        "slot_start": "timestamp_ntz",
        "slot_length": "int",
        "appt_number": "int",
        "day_held": "string",
        "time_held": "string",
        "day_unavailable": "string",
        "time_unavailable": "string",
    },
    "activity_log": {
        "user_id": "string",
        "activity_ts": "timestamp_ntz",
        "activity_id": "bigint",
        "active_seconds": "int",
        "workspace": "string",
        "loaded_on": "date",
    },
    "encounters": {
        "encounter_id": "bigint",
        "visit_prov_id": "string",
        "encounter_date": "date",
        "encounter_type": "int",
        "loaded_on": "date",
    },
    "ambient_sessions": {"encounter_id": "bigint", "loaded_on": "date"},
    "metric_definitions": {"definition_id": "bigint"},
    "metric_summaries": {
        "summary_id": "bigint",
        "definition_id": "bigint",
        "summary_level": "string",
        "tier1_target": "string",
        "tier2_target": "string",
    },
    "weekly_metrics": {
        "summary_id": "bigint",
        "week_dt": "date",
        "sum_seconds": "double",
        "sample_size": "int",
    },
}

# Change feeds with every row version from the nightly loads of two extracts. Few jobs need them.
FEEDS: dict[str, dict[str, str]] = {
    "slot_loads": {
        "slot_row_id": "bigint",
        "version": "int",
        "deleted": "boolean",
        **COLUMNS["slots"],
        "loaded_on": "date",
    },
    "weekly_metric_loads": {
        "summary_id": "bigint",
        "week_dt": "date",
        "version": "int",
        "sum_seconds": "double",
        "sample_size": "int",
        "loaded_on": "date",
    },
}
COLUMNS |= FEEDS

# These keys must be unique, since a duplicate would fan out every fact row joined to it.
DIMENSION_KEYS: dict[str, tuple[str, ...]] = {
    "providers": ("prov_id",),
    "employees": ("user_id",),
    "provider_specialties": ("prov_id", "line"),
    "specialties": ("specialty_code",),
    "departments": ("department_id",),
    "metric_definitions": ("definition_id",),
    "metric_summaries": ("summary_id",),
}


def get_schema_ddl(table_name: str) -> str:
    """Return an extract's schema as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in COLUMNS[table_name].items()
    )
