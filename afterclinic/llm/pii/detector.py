"""Classify candidate spans as PII using boosted trees over format and context features."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    exp,
    explode,
    length,
    lit,
    pmod,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    xxhash64,
    zeroifnull,
)

from afterclinic.llm.pii import spans
from afterclinic.llm.pii.spans import KINDS
from afterclinic.llm.support.columns import (
    char_count,
    let,
    empty_if_null,
    restore_input_columns,
    prefix_input_columns,
    with_fields,
)
from afterclinic.llm.support.logistic import fit_lasso_logistic
from afterclinic.llm.support.tables import read_json, write_json
from afterclinic.llm.support.trees import Tree, fit_boosted_trees, sigmoid

# Keywords that typically precede each kind of PII, and those that precede non-PII values.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach|send|courriel|correo",
    "ip": "ip|ipv6|host|server|address|client|gateway|from",
    "card": "card|visa|mastercard|amex|credit|debit|paid|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|dial|text|telefon|téléphone|teléfono",
}
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|serial|version|release|build|ref|part|tracking|ticket|total|price|page"
    "|pages|section|sku|id|mac"
)

# Value formats, in order: date, year range, thousands separators, decimal, time of day, hex pairs,
# North American phone number, trunk prefix, area code, card issuer prefix, first group of an in-use
# IPv6 range, literal or obfuscated separator, bare "at", and common top-level domain.
_FORMAT_PATTERNS = [
    r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b",
    r"^\(?(?:1[89]|20)\d\d ?[/-] ?(?:1[89]|20)\d\d$",
    r"^[1-9]\d{0,2}(?:[ .]\d{3})++$",
    r"^\d++\.\d++$",
    r"^\d\d?(?::\d\d)++$",
    r"^\p{XDigit}{2}(?::\p{XDigit}{2})++$",
    r"^(?:1[ .-])?\(?[2-9]\d\d\)?[ .-]?[2-9]\d\d[ .-]\d{4}$",
    r"^\(?0",
    r"\(\d{2,5}\)",
    r"^(?:4|5[1-5]|3[47]|6011)",
    r"^(?i:[23]\p{XDigit}|f[c-f])\p{XDigit}{2}:",
    r"[\[({<]\D|@| (?i:dot) ",
    r" (?i:at) ",
    r"(?i)\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
]


@dataclass(frozen=True)
class Detector:
    """Boosted trees with Platt scaling coefficients and a decision threshold per PII kind."""

    trees: list[Tree]
    intercept: float
    slope: float
    thresholds: list[float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Detector:
        """Load a detector written by `save`."""
        params = read_json(spark, path)
        return cls(
            **params | {"trees": [Tree.from_dict(tree) for tree in params["trees"]]}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save as JSON to a new directory. The model is only valid for this version's features."""
        write_json(spark, path, asdict(self))

    def probability(self, candidate: Column) -> Column:
        """Return the calibrated probability that a candidate from `spans.candidates` is PII."""
        feature_cols = _extract_features(candidate)

        def score(vector: Column) -> Column:
            features = [vector[i] for i in range(len(feature_cols))]
            raw_score = sum((tree.column(features) for tree in self.trees), lit(0.0))
            return 1 / (1 + exp(-self.intercept - self.slope * raw_score))

        return let(array(feature_cols), score)

    def detect(self, docs: DataFrame) -> DataFrame:
        """Detect PII in the full `text` of each row, in a single scan with no shuffle.

        Returns:
            Every input row with `certain_spans`, `spans` and the `redacted` text. `spans` holds the
            certain spans plus accepted candidates not nested in another span. Both arrays are
            sorted by kind, then start. These overwrite input columns of the same name; other
            columns pass through. Null and empty texts have no spans and are left unchanged. Rows
            are processed independently, so null ids, duplicate rows and empty input need no special
            handling.
        """
        text = empty_if_null("given_text")

        def is_accepted(candidate: Column) -> Column:
            return (
                self.probability(candidate) >= lit(self.thresholds)[candidate["kind"]]
            )

        def combine_spans(certain_spans: Column) -> Column:
            accepted_spans = transform(
                F.filter(spans.candidates(text), is_accepted), spans.span_of
            )
            all_spans = spans.sort_distinct_spans(
                concat(
                    certain_spans,
                    spans.drop_nested_spans(concat(certain_spans, accepted_spans)),
                )
            )
            return struct(
                certain_spans.alias("certain_spans"), all_spans.alias("spans")
            )

        detected_df = with_fields(
            prefix_input_columns(docs), let(spans.certain_spans(text), combine_spans)
        )
        detected_df = detected_df.withColumn(
            "redacted", spans.redact(col("given_text"), col("spans"))
        )
        return restore_input_columns(detected_df, "certain_spans", "spans", "redacted")


def fit_detector(
    examples: DataFrame,
    precision: float = 0.98,
    max_candidates: int = 20_000,
    trees: int = 30,
    depth: int = 4,
) -> Detector:
    """Train a detector on labelled rows, each with a `text` and all its ground-truth `spans`.

    The trees are fitted on two thirds of the texts. The held-out third is used to calibrate their
    output and to select, for each kind, the lowest threshold of at least 0.5 that meets the target
    precision. If no threshold qualifies, only certain spans are reported for that kind.

    Args:
        max_candidates: The maximum number of candidates sampled for training and calibration.
    """
    exploded_candidates = explode(spans.candidates(empty_if_null("text"))).alias(
        "candidate"
    )
    candidates_df = examples.select(
        xxhash64("text").alias("draw"), "spans", exploded_candidates
    )
    candidate = col("candidate")
    is_pii = coalesce(array_contains("spans", spans.span_of(candidate)), lit(False))
    metadata_cols = [pmod("draw", lit(3)), is_pii.cast("int"), candidate["kind"]]
    sampled_df = candidates_df.orderBy("draw", "candidate").limit(max_candidates)
    columns = [*metadata_cols, *_extract_features(candidate)]
    sample = np.array(sampled_df.select(array(columns)).collect(), float).reshape(
        -1, len(columns)
    )
    (fold, labels, kind), features = (
        sample[:, : len(metadata_cols)].T,
        sample[:, len(metadata_cols) :],
    )

    train_mask = fold > 0
    ensemble = fit_boosted_trees(
        features[train_mask], labels[train_mask], trees, depth, rate=0.4
    )
    features, labels, kind = (
        features[~train_mask],
        labels[~train_mask],
        kind[~train_mask],
    )
    raw_scores = sum(tree.predict(features) for tree in ensemble)
    intercept, (slope,) = fit_lasso_logistic(raw_scores[:, None], labels, penalty=0.0)
    probs = sigmoid(intercept + slope * raw_scores)
    thresholds = [
        _threshold_for_precision(probs[kind == i], labels[kind == i], precision)
        for i in range(len(KINDS))
    ]
    return Detector(ensemble, intercept, float(slope), thresholds)


def _threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in [0.5, *np.unique(probs[probs > 0.5])]:
        accepted_labels = labels[probs > threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return float(threshold) + 1e-9
    return math.inf


def _extract_features(candidate: Column) -> list[Column]:
    kind, value, before, after = (
        candidate[field] for field in ("kind", "value", "before", "after")
    )
    digit_group_lengths = transform(
        regexp_extract_all(value, lit("[0-9]+"), 0), lambda g: length(g)
    )

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iU)\b(?:{keywords})\b\W*+(?:\w++\W*+){{0,2}}$")

    format_features = [
        *[kind == i for i in range(len(KINDS))],
        *[value.rlike(pattern) for pattern in _FORMAT_PATTERNS],
        *[
            char_count(value, char_class)
            for char_class in ("0-9", "A-Za-z", " ", ".", "/-", ":")
        ],
        size(digit_group_lengths),
        array_min(digit_group_lengths),
        array_max(digit_group_lengths),
        spans.passes_luhn(value),
        spans.is_ipv4(translate(value, "[]()", "")),
    ]
    context_features = [
        array([is_preceded_by(_CONTEXT_KEYWORDS[name]) for name in KINDS])[kind],
        is_preceded_by(_NON_PII_KEYWORDS),
        before.rlike(r"[\p{L}\p{Sc}\d#=_/.-]\z"),
        after.rlike(r"^(?:[\p{L}\d%_]|[./-]\w| ?\p{Sc})"),
    ]
    return [
        zeroifnull(feature.cast("double"))
        for feature in format_features + context_features
    ]
