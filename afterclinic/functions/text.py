"""Parse coded string columns in the extracts, where case and trailing spaces are insignificant."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, regexp_extract, rtrim, when

# Workspace prefixes that identify ambulatory work.
AMBULATORY_PREFIXES = ("AMB-", "TEL-", "NONE-")

# Maps source provider types to reporting labels. APP stands for advanced practice provider.
PROVIDER_TYPE_LABELS = {
    "Physician Assistant": "APP",
    "Nurse Practitioner": "APP",
    "FELLOW": "Fellow",
}


def is_no(flag: str) -> Column:
    """Check whether a Y/N flag is 'N', propagating nulls."""
    return rtrim(flag).isin("N", "n")


def yes_no(condition: Column) -> Column:
    """Return 'Y' if the condition is true, and 'N' if it is false or null."""
    return when(condition, "Y").otherwise("N")


def is_ambulatory(workspace: str) -> Column:
    """Check whether a workspace is ambulatory. A null workspace counts as ambulatory."""
    name = col(workspace)
    # Fast path: nearly all names are uppercase, so a byte comparison short-circuits the regex.
    has_exact_prefix = reduce(
        operator.or_, (name.startswith(p) for p in AMBULATORY_PREFIXES)
    )
    return (
        name.isNull()
        | has_exact_prefix
        | name.rlike(f"^(?i:{'|'.join(AMBULATORY_PREFIXES)})")
    )


def activity_type(workspace: str) -> Column:
    """Classify a workspace as 'AMB' (ambulatory) or 'OTHER' (e.g. inpatient or emergency)."""
    return when(is_ambulatory(workspace), "AMB").otherwise("OTHER")


def provider_type(column: str) -> Column:
    """Map a provider type to its reporting label. Unmapped types pass through unchanged."""
    raw_type = col(column)
    labels = [
        when(raw_type.rlike(rf"^(?i:{source}) *\z"), label)
        for source, label in PROVIDER_TYPE_LABELS.items()
    ]
    return coalesce(*labels, raw_type)


def parse_id(column: str) -> Column:
    """Parse a bigint, allowing a sign, leading zeros and outer whitespace; null if invalid."""
    return regexp_extract(column, r"^\s*([+-]?[0-9]+)\s*\z", 1).try_cast("bigint")
