"""Test the license scanner against a brute-force comparison of every block with every template."""

from __future__ import annotations

import random
import re
from itertools import pairwise

import pytest

from afterclinic.llm.license_templates import TEMPLATES, LicenseText
from afterclinic.llm.licenses import LicenseScanner
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", ascii_lower(text))


def get_all_matches(scanner: LicenseScanner, text: str | None) -> list[tuple]:
    words, matches = tokenize(text), []
    for template_id, (label, template_text) in enumerate(scanner.templates):
        bigrams = set(pairwise(tokenize(template_text)))
        stride = scanner.half_block
        while stride < len(tokenize(template_text)) - 1:
            stride *= 2
        for start in range(0, max(len(words) - 1 - stride, 1), stride):
            block = words[start : start + 2 * stride + 1]
            overlap = len(bigrams & set(pairwise(block)))
            if 100 * overlap >= scanner.percent * len(bigrams):
                matches.append(
                    (
                        start,
                        start + len(block),
                        template_id,
                        label,
                        overlap / len(bigrams),
                    )
                )
    return sorted(matches)


def brute_force_scan(scanner: LicenseScanner, text: str | None) -> tuple:
    words, matches, phrase_hits = tokenize(text), get_all_matches(scanner, text), []
    for label, phrase in (
        (label, tokenize(phrase_text)) for label, phrase_text in scanner.phrases
    ):
        phrase_hits += [
            (i, label)
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        ]
    starts = [i for i, _ in phrase_hits]
    phrase_labels = {label for _, label in phrase_hits}
    labels = (
        ",".join(sorted(label_set))
        for label_set in (
            phrase_labels,
            phrase_labels | {match[3] for match in matches},
        )
    )
    start_bounds = min(starts, default=None), max(starts, default=None)
    score = max([float(bool(phrase_hits)), *[match[4] for match in matches]])
    return len(words), len(phrase_hits), *start_bounds, *labels, score


@pytest.mark.parametrize(
    ("percent", "half_block"), [(35, 8), (60, 8), (100, 8), (50, 1), (80, 3)]
)
def test_filters_do_not_drop_or_duplicate_matches(cluster_like, percent, half_block):
    rng = random.Random(percent)

    def make_text(length: int) -> str:
        return " ".join(rng.choices("aBcdé", [8, 4, 2, 1, 1], k=length))

    templates = [
        LicenseText(f"label{n % 7}", make_text(rng.randrange(2, 10))) for n in range(25)
    ]
    phrases = [
        LicenseText("twice", "a a"),
        LicenseText("thrice", "a-a-a"),
        LicenseText("once", "é"),
    ]
    scanner = LicenseScanner(templates, phrases, percent, half_block)
    texts = [make_text(length % 45) for length in range(135)] + EDGE_CASE_TEXTS
    docs = make_documents(cluster_like, texts)

    expected = [
        (i, *match)
        for i, text in enumerate(texts)
        for match in get_all_matches(scanner, text)
    ]
    assert expected and sorted(map(tuple, scanner.matches(docs).collect())) == expected
    rows = scanner.scan(docs).orderBy("doc_id").collect()
    assert [row[1:] for row in rows] == [
        brute_force_scan(scanner, text) for text in texts
    ]


def test_detects_notices_in_any_format_without_false_positives(spark):
    cases = {
        " * Permission is HEREBY granted, free of charge, to any person\n * obtaining a copy of"
        " this program and associated documentation\n * files (the 'Software'), to deal in the"
        " Software without restriction.": "mit",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "under the terms of the GNU Lesser General Public License": "lgpl",
        "MIT license; the GNU General\nPublic License; mit_license": "gpl,mit",
        f"{generate_text(0, 100_000)} All rights reserved.": "all-rights-reserved",
        "The general public may admit licenses; all seats are reserved by rights.": "",
        "MİT License, APACHE LİCENSE, cc\xa0by": "",
    } | dict.fromkeys(EDGE_CASE_TEXTS, "")
    texts, scanner = list(cases), LicenseScanner()
    result = scanner.scan(make_documents(spark, texts))
    rows = result.orderBy("doc_id").collect()
    assert [row.labels for row in rows] == list(cases.values())
    assert [row[1:] for row in rows] == [
        brute_force_scan(scanner, text) for text in texts
    ]
    assert (
        0.8 < rows[0].score < 1
        and rows[0].base_labels == ""
        and not uses_python_udf(result)
    )


def test_detects_full_license_text_alongside_short_notices(spark):
    # Use a synthetic license text.
    terms = [f"term{n}" for n in range(1500)]
    reworded = ["changed" if n % 20 == 0 else term for n, term in enumerate(terms)]
    cases = {
        f"{generate_text(0, 3333)} {' '.join(terms)} All rights reserved.": "all-rights-reserved,own",
        f"{generate_text(1, 2500)} {' '.join(reworded)} {generate_text(2, 9000)}": "own",
        " ".join(terms[:1100]): "",
        f"{' '.join(terms[:750])} {generate_text(3, 6000)} {' '.join(terms[750:])}": "",
        f"all rights {generate_text(4, 200)} rights reserved": "",
    }
    texts = list(cases)
    scanner = LicenseScanner([*TEMPLATES, LicenseText("own", " ".join(terms))])
    result = scanner.scan(make_documents(spark, texts))
    rows = result.orderBy("doc_id").collect()
    assert [row.labels for row in rows] == list(cases.values()) and not uses_python_udf(
        result
    )
    assert [row[1:] for row in rows] == [
        brute_force_scan(scanner, text) for text in texts
    ]


def test_templates_do_not_match_unrelated_licenses():
    for label, text in TEMPLATES:
        matched_labels = {match[3] for match in get_all_matches(LicenseScanner(), text)}
        assert label in matched_labels and all(
            label.startswith(other) for other in matched_labels
        )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    texts = [
        "Apache License",
        "Apache License",
        "All rights reserved",
        "CC BY-SA",
        "none",
    ]
    docs = with_conflicting_columns(make_documents(spark, texts, [1, 1, 1, None, None]))
    rows = LicenseScanner().scan(docs).orderBy("doc_id", "labels").collect()
    expected = ["", "cc-by,cc-by-sa", "all-rights-reserved", "apache", "apache"]
    assert [row.labels for row in rows] == expected


def test_empty_input_returns_no_rows(spark):
    assert LicenseScanner().scan(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("words", "reason"), [(1, "two words or more"), (50_002, "50000 tokens")]
)
def test_rejects_templates_without_bigrams_or_too_large_to_broadcast(words, reason):
    with pytest.raises(ValueError, match=reason):
        LicenseScanner([LicenseText("own", "word " * words)])
