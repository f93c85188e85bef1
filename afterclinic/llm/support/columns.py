"""Column expressions for words, arrays and keys."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    inline,
    isnull,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    to_json,
    transform,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_INPUT_PREFIX = "given_"


def empty_if_null(text_col: str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(col(text_col), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using `lower` as a fast path for pure ASCII text."""
    lowered = when(octet_length(text) == length(text), lower(text))
    return lowered.otherwise(translate(text, ascii_uppercase, ascii_lowercase))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words, in order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return size(words(text)).cast("long")


def char_count(text: Column, char_class: str) -> Column:
    """Count the code points that match the regular expression `[char_class]`."""
    return (length(text) - length(regexp_replace(text, f"[{char_class}]+", ""))).cast(
        "long"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan in log n passes. `combine` must be associative."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    def scan_levels(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return let(values, lambda array: aggregate(scan_levels(array), array, scan_step))


def group_key(*columns: str | Column) -> Column:
    """Build a null-safe composite join key: one non-null string per combination of values."""
    values = [col(column) if isinstance(column, str) else column for column in columns]
    return to_json(F.array(*[value.cast("string") for value in values]))


def doc_id_sort_key(doc_id_col: str, *tiebreak_cols: str) -> Column:
    """Build a struct that sorts by `doc_id_col`, nulls last, and then by `tiebreak_cols`."""
    return struct(
        isnull(doc_id_col).alias("unnamed"),
        col(doc_id_col).alias("doc_id"),
        *tiebreak_cols,
    )


def prefix_input_columns(df: DataFrame) -> DataFrame:
    """Rename each column to `given_<name>` to avoid collisions with intermediate columns."""
    return df.toDF(*[_INPUT_PREFIX + name for name in df.columns])


def restore_input_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Select the input columns under their original names, followed by `added_cols`.

    An added column replaces any input column of the same name, ignoring case.
    """
    replaced_cols = {_INPUT_PREFIX + name.lower() for name in added_cols}
    input_cols = [
        n
        for n in df.columns
        if n.startswith(_INPUT_PREFIX) and n.lower() not in replaced_cols
    ]
    selected_df = df.select(
        *[f"`{name.replace('`', '``')}`" for name in input_cols], *added_cols
    )
    return selected_df.toDF(
        *[name.removeprefix(_INPUT_PREFIX) for name in input_cols], *added_cols
    )


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Expand a struct into columns that downstream filters can read without recomputing it."""
    return df.select("*", inline(F.array(fields)))
