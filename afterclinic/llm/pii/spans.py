"""Find PII spans in text: high-confidence matches and lower-confidence candidates.

A span is a struct of `kind` (an index into `KINDS`), `start` and `end`. Offsets are zero-based code
point positions, and `end` is exclusive. The patterns do not retry within a run of characters of the
same class, so matching time is linear in the text length.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from afterclinic.llm.support.columns import char_count, let, prefix_scan

KINDS = ["email", "ip", "card", "phone"]
CONTEXT_CHARS = 32

_MAILBOX = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_DOTTED_QUAD = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"


def passes_luhn(value: Column) -> Column:
    """Return whether the digits in a string pass the Luhn checksum."""

    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.try_cast("int") * (1 + index_from_right % 2)
        return weighted % 10 + (weighted > 9).cast("int")

    digits = split(reverse(regexp_replace(value, "[^0-9]+", "")), "")
    return (
        aggregate(transform(digits, luhn_term), lit(0), lambda acc, x: acc + x) % 10
        == 0
    )


def is_ipv4(value: Column) -> Column:
    """Return whether a string is four dot-separated octets, each at most 255."""
    return value.rlike(rf"^(?=[0-9]){_OCTET}(?:\.(?=[0-9]){_OCTET}){{3}}$")


# For each PII kind, the regex for its standard format and the validator a match must pass.
_STRICT_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        _MAILBOX + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (_DOTTED_QUAD, is_ipv4),
    "card": (
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        lambda value: (char_count(value, "0-9") <= 19) & passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: char_count(value, "0-9").between(9, 15),
    ),
}

# Looser patterns, whose matches may overlap and are often false positives.
_SPELT_AT = r" ?[\[({<] ?(?i:at) ?[\])}>] ?"
_SPELT_DOT = r" ?[\[({<] ?(?i:dot) ?[\])}>] ?| (?i:dot) "
_CANDIDATE_PATTERNS = [
    (
        "email",
        rf"{_MAILBOX}(?: ?@ ?|{_SPELT_AT}| (?i:at) )[\w-]++(?:(?:\.|{_SPELT_DOT})[\w-]++)++",
    ),
    ("ip", r"(?<![0-9])[0-9]{1,3}+(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}+){3}"),
    ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])"),
    ("card", r"(?<![0-9])[0-9]{4}(?:[ ./-]?[0-9]{4}){3}(?![0-9])"),
    ("card", r"(?<![0-9])[0-9]{4}[ ./-]?[0-9]{6}[ ./-]?[0-9]{5}(?![0-9])"),
    ("phone", r"(?<![0-9])\+?\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+"),
    ("phone", r"(?<![0-9])\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
]

# A necessary condition for any pattern of a kind to match. Lets most texts skip the full patterns.
_PREFILTER_PATTERNS = {
    "email": rf"@|[\[({{<] ?(?i:at)| (?i:at) [\w-]++(?:\.|{_SPELT_DOT})[\w-]",
    "ip": r"[0-9][.\[(]|:[0-9A-Fa-f]",
    "card": r"[0-9][ -]?[0-9]",
    "phone": r"[0-9]",
}


def certain_spans(text: Column) -> Column:
    """Return each kind's leftmost non-overlapping strict matches that pass validation."""

    def find_valid_matches(kind: str) -> Column:
        pattern, is_valid = _STRICT_RULES[kind]
        return F.filter(
            _find_match_spans(text, kind, pattern),
            lambda match: is_valid(match["value"]),
        )

    return transform(concat(*map(find_valid_matches, KINDS)), span_of)


def candidates(text: Column) -> Column:
    """Return loose-pattern matches as spans with their `value` and `before`/`after` context."""
    return concat(
        *[
            _find_match_spans(text, kind, pattern)
            for kind, pattern in _CANDIDATE_PATTERNS
        ]
    )


def span_of(match: Column) -> Column:
    """Return the span of a match, dropping its text fields."""
    return struct(*[match[name].alias(name) for name in ("kind", "start", "end")])


def sort_distinct_spans(spans: Column) -> Column:
    """Sort spans by kind and start, then deduplicate. `array_distinct` is quadratic for structs."""

    def deduplicate(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: ~span.eqNullSafe(get(sorted_spans, i - 1))
        )

    return let(sort_array(spans), deduplicate)


def drop_nested_spans(spans: Column) -> Column:
    """Sort spans by start and drop those contained in another. Keep the first of equal ranges."""

    def drop_contained(sorted_spans: Column) -> Column:
        def filter_by_end(running_max_end: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: (i == 0) | (span["end"] > get(running_max_end, i - 1)),
            )

        return let(prefix_scan(sorted_spans["end"], greatest), filter_by_end)

    def add_sort_key(span: Column, i: Column) -> Column:
        return struct(
            span["start"], (-span["end"]).alias("back"), i, span.alias("span")
        )

    return let(sort_array(transform(spans, add_sort_key))["span"], drop_contained)


def redact(text: Column, spans: Column) -> Column:
    """Replace the text covered by each span with a tag for its kind, such as `[EMAIL]`."""
    tags = lit([f"[{kind.upper()}]" for kind in KINDS])

    def replace_spans(characters: Column, sorted_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0))
            return array_join(F.slice(characters, start + 1, length), "")

        def redact_segment(span: Column, i: Column) -> Column:
            start = zeroifnull(get(sorted_spans, i - 1)["end"])
            return concat(slice_text(start, span["start"]), tags[span["kind"]])

        suffix = slice_text(element_at(sorted_spans, -1)["end"], size(characters))
        return concat(array_join(transform(sorted_spans, redact_segment), ""), suffix)

    redacted = let(
        split(text, ""),
        lambda chars: let(drop_nested_spans(spans), lambda s: replace_spans(chars, s)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""

    def format_span(span: Column) -> Column:
        return concat_ws(":", lit(KINDS)[span["kind"]], span["start"], span["end"])

    return array_join(transform(spans, format_span), ",")


def _find_match_spans(text: Column, kind: str, pattern: str) -> Column:
    """Find a pattern's matches, deriving offsets from the cumulative match and gap lengths."""

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                lit(KINDS.index(kind)).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(prefix_scan(segment_lengths, operator.add), build_match)

    def locate_matches(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(split(text, pattern), lambda gaps: build_matches(values, gaps)),
        )

    matches = let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
    return coalesce(when(text.rlike(_PREFILTER_PATTERNS[kind]), matches), array())
