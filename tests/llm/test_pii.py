"""Tests for PII detection. All addresses and numbers in this module are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import regex
from pyspark.sql.functions import array_contains, avg, col, crc32, explode

from afterclinic.llm.pii.detector import (
    _CONTEXT_KEYWORDS,
    _NON_PII_KEYWORDS,
    _FORMAT_PATTERNS,
    Detector,
    fit_detector,
)
from afterclinic.llm.pii.examples import template_examples
from afterclinic.llm.pii.spans import (
    _CANDIDATE_PATTERNS,
    CONTEXT_CHARS,
    KINDS,
    candidates,
    span_of,
)
from afterclinic.llm.support.trees import sigmoid
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    uses_python_udf,
    with_conflicting_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def has_valid_checksum(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return luhn_sum % 10 == 0


def is_card(value: str) -> bool:
    return 13 <= len(extract_digits(value)) <= 19 and has_valid_checksum(value)


REFERENCE_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) < 256,
    ),
    (r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


def plain_spans(text: str | None) -> list[tuple[int, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_features(kind: str, value: str, before: str, after: str) -> list[float]:
    def has_match(pattern: str, text: str) -> bool:
        return bool(regex.search(pattern, text))

    digit_run_lengths = [len(run) for run in re.findall("[0-9]+", value)]
    unbracketed = re.sub(r"[][()]", "", value)
    keyword_patterns = _CONTEXT_KEYWORDS[kind], _NON_PII_KEYWORDS
    return [
        *[kind == name for name in KINDS],
        *[has_match(pattern, value) for pattern in _FORMAT_PATTERNS],
        *[
            len(re.findall(f"[{chars}]", value))
            for chars in ("0-9", "A-Za-z", " ", ".", "/-", ":")
        ],
        len(digit_run_lengths),
        min(digit_run_lengths, default=0),
        max(digit_run_lengths, default=0),
        bool(digit_run_lengths) and has_valid_checksum(value),
        [octet.isdigit() and int(octet) < 256 for octet in unbracketed.split(".")]
        == [True] * 4,
        *[
            has_match(rf"(?i)\b(?:{keywords})\b\W*+(?:\w++\W*+){{0,2}}$", before)
            for keywords in keyword_patterns
        ],
        has_match(r"[\p{L}\p{Sc}\d#=_/.-]\Z", before),
        has_match(r"^(?:[\p{L}\d%_]|[./-]\w| ?\p{Sc})", after),
    ]


def reference_detection(detector: Detector, text: str) -> list[tuple[int, int, int]]:
    spans = plain_spans(text)
    for kind, pattern in _CANDIDATE_PATTERNS:
        gaps = regex.split(pattern, text)
        for match, before, after in zip(regex.finditer(pattern, text), gaps, gaps[1:]):
            context = before[-CONTEXT_CHARS:], after[:CONTEXT_CHARS]
            features = np.array([reference_features(kind, match[0], *context)], float)
            (raw_score,) = sum(tree.predict(features) for tree in detector.trees)
            probability = sigmoid(detector.intercept + detector.slope * raw_score)
            if probability >= detector.thresholds[KINDS.index(kind)]:
                spans.append((KINDS.index(kind), *match.span()))

    def is_nested(i: int, start: int, end: int) -> bool:
        enclosing = [
            (j, a, b) for j, (_, a, b) in enumerate(spans) if a <= start and end <= b
        ]
        return any(j < i or b - a > end - start for j, a, b in enclosing)

    outermost_spans = [
        span for i, span in enumerate(spans) if not is_nested(i, *span[1:])
    ]
    return sorted({*plain_spans(text), *outermost_spans})


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(template_examples(spark))


def test_rule_based_spans_match_reference_and_are_always_retained(spark, detector):
    fragments = [
        *"..  -+@(_a😀\n0",
        "b.c",
        "1.",
        "255.",
        "256",
        "007.",
        "+1",
        "4111",
        "1111 ",
        "18",
    ]
    fragments += ["a@b.c", "4111111111111111", "9" * 25]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=60)) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    rows = detector.detect(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [list(map(tuple, row.certain_spans)) for row in rows] == list(
        map(plain_spans, texts)
    )
    assert {span.kind for row in rows for span in row.certain_spans} == {0, 1, 2, 3}
    assert all(set(row.certain_spans) <= set(row.spans) for row in rows)
    assert all(row.spans == sorted(set(row.spans)) for row in rows)


def test_model_spans_match_python_reference(spark, detector):
    rng = random.Random(0)
    fragments = [row.text for row in template_examples(spark, 600, seed=2).collect()]
    texts = [
        rng.choice(["", " ", " 😀\n"]).join(rng.sample(fragments, 4))
        for _ in range(250)
    ]
    rows = detector.detect(make_documents(spark, texts)).orderBy("doc_id").collect()
    expected = [reference_detection(detector, text) for text in texts]
    assert [list(map(tuple, row.spans)) for row in rows] == expected
    assert sum(len(row.spans) - len(row.certain_spans) for row in rows) > 200


def test_detector_generalises_to_held_out_templates(spark):
    examples = template_examples(spark)
    is_held_out = crc32("template") % 4 == 0
    holdout = examples.filter(is_held_out).withColumnRenamed("spans", "truth")
    rows = fit_detector(examples.filter(~is_held_out)).detect(holdout).collect()
    is_correct = [
        span in row.truth
        for row in rows
        for span in {*row.spans} - {*row.certain_spans}
    ]
    is_detected = [span in row.spans for row in rows for span in row.truth]
    assert np.mean(is_correct) >= 0.9 and np.mean(is_detected) >= 0.8


def test_redaction_depends_on_context_and_format(spark, detector):
    expected = {
        "😀 kim [at] example [dot] org wrote": "😀 [EMAIL] wrote",
        "Please call 212-555-0147 now": "Please call [PHONE] now",
        "Your order 212-555-0147 is late": "Your order 212-555-0147 is late",
        "+1 (212) 555-0147, a@example.com": "[PHONE], [EMAIL]",
        "card 4111.1111.1111.1111 or 2001:db8::ff00:42": "card [CARD] or [IP]",
        "seen at 192[.]0[.]2[.]17.": "seen at [IP].",
    }
    expected |= {
        text: text
        for text in ["On 2024-03-15 at 10:30:45, pi was 3.14159265", "", None]
    }
    expected |= {
        code: code for code in ["a::b", "call Face::add(x[1::2], f64::E, ::dec)"]
    }
    actual = detector.detect(
        with_conflicting_columns(
            make_documents(spark, list(expected), [None] * len(expected))
        )
    )
    assert {row.text: row.redacted for row in actual.collect()} == expected
    assert not uses_python_udf(actual)


def test_precision_recall_and_calibration_on_held_out_examples(spark, detector):
    examples = template_examples(spark, 3000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = detector.detect(examples).collect()
    true_positives = sum(len(set(row.truth) & set(row.spans)) for row in rows)
    assert true_positives >= 0.95 * sum(len(row.truth) for row in rows)
    is_correct = [
        span in row.truth
        for row in rows
        for span in {*row.spans} - {*row.certain_spans}
    ]
    assert len(is_correct) > 1000 and sum(is_correct) >= 0.97 * len(is_correct)

    exploded = examples.select("truth", explode(candidates(col("text"))).alias("one"))
    label = array_contains("truth", span_of(exploded.one)).cast("int")
    mean_probability, positive_rate = exploded.agg(
        avg(detector.probability(exploded.one)), avg(label)
    ).first()
    assert mean_probability == pytest.approx(positive_rate, abs=0.02)


def test_handles_very_long_tokens_and_many_matches(spark, detector):
    texts = [
        "a" * 300_000 + " @ x@y.z",
        "1-" * 150_000,
        "a@" + "b." * 100_000,
        "é a@b.c " * 20_000,
    ]
    docs = make_documents(spark, texts * 2, [0, 1, 2, 3] * 2)
    rows = detector.detect(docs).orderBy("doc_id").collect()
    assert [len(row.certain_spans) for row in rows[::2]] == [1, 0, 1, 20_000]
    assert rows[-1].redacted == rows[-2].redacted == "é [EMAIL] " * 20_000


def test_detects_only_rule_based_spans_without_training_examples(spark):
    detector = fit_detector(template_examples(spark, 0))
    (row,) = detector.detect(
        make_documents(spark, ["call 212-555-0147 or a@b.c"])
    ).collect()
    assert row.redacted == "call 212-555-0147 or [EMAIL]"
    assert detector.detect(make_documents(spark, [])).collect() == []
