"""Test license scanning on injected notices and on similar text that must not match."""

import re
from random import Random

import pyarrow as pa
import pytest

from sessionbook.llm.alignment import patience_alignment
from sessionbook.llm.license_templates import TEMPLATES, LicenseTemplate
from sessionbook.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_order,
    random_text,
    words,
)

SCANNER = LicenseScanner(TEMPLATES, 0.8, 100)
FULL_TEXT_TEMPLATES = [template for template in TEMPLATES if template.whole]


def find_licenses(text):
    [matches] = SCANNER.scan(pa.array([text]))["matches"]
    return matches


def tokenize(text):
    return re.findall(r"[a-z0-9]+", text.lower())


def edited(random, terms, edit_rate):
    """Delete, replace or insert a word after each term with probability ``edit_rate``."""
    edits = ([[], words(random, 1), [term, *words(random, 1)]] for term in terms)
    parts = (
        random.choice(e) if random.random() < edit_rate else [t]
        for t, e in zip(terms, edits)
    )
    return [word for part in parts for word in part]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_distinguishes_template_from_similar_licenses_even_when_repeated(template):
    random = Random(0)
    text = " ".join(
        [
            random_text(random, 500),
            template.text.upper(),
            template.text,
            random_text(random, 500),
        ]
    )
    matches = find_licenses(text)
    assert [match[:3] for match in matches] == [
        (template.license, template.category, 1.0)
    ] * 2
    assert (matches[0].start, matches[0].end) == (500, matches[1].start)


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("Licensed under the MIT license.", [("MIT", 0.8)]),
        (
            "licensed under the terms of the Apache License, Version 2.0",
            [("Apache-2.0", 1.0)],
        ),
        ("// SPDX-License-Identifier: MIT", [("MIT", 1.0)]),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later", [("LGPL-2.1", 1.0)]),
        ("Licensed under CC BY-SA 3.0", [("CC-BY-SA-3.0", 1.0)]),
        ("Released under the Artistic License.", []),
        ("Licensed under the Apache License, Version 1.0", []),
        ("licensed under the GNU General Public License, version 1", []),
        ("Reserved rights, all of them.", []),
        ("All of us have rights, and some seats are reserved.", []),
    ],
)
def test_matches_edited_notices_without_false_positives(text, wanted):
    assert [(match.license, match.coverage) for match in find_licenses(text)] == wanted


@pytest.mark.parametrize(
    "template", FULL_TEXT_TEMPLATES, ids=lambda template: template.license
)
def test_edited_license_coverage_matches_full_alignment(template):
    random, terms = Random(0), tokenize(template.text)
    tokens = [*words(random, 300), *edited(random, terms, 0.1), *words(random, 300)]
    [match] = find_licenses(" ".join(tokens))
    assert match.license == template.license
    assert match.coverage == pytest.approx(
        len(patience_alignment(terms, tokens)) / len(terms), 0.01
    )


@pytest.mark.parametrize(
    "name", ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "MPL-1.1"]
)
def test_half_of_license_text_has_half_coverage(name):
    [terms] = (
        tokenize(template.text)
        for template in FULL_TEXT_TEMPLATES
        if template.license == name
    )
    for half in (terms[: len(terms) // 2], terms[len(terms) // 2 :]):
        [match] = find_licenses(" ".join(half))
        assert (match.license, match.coverage) == (name, pytest.approx(0.5, abs=0.01))


def test_notice_detection_matches_brute_force_sliding_window_alignment():
    random, outcomes = Random(2), set()
    for template in [template for template in TEMPLATES if not template.whole] * 2:
        terms, required = tokenize(template.text), set(tokenize(template.required))
        tokens = [
            *random.choices(terms, k=3),
            *words(random, 3),
            *edited(random, terms, 0.25),
        ]
        windows = (
            tokens[start : start + 3 * len(terms) // 2] for start in range(len(tokens))
        )
        matched = (
            [terms[i] for i, _ in patience_alignment(terms, window)]
            for window in windows
        )
        should_match = any(
            len(m) >= 0.8 * len(terms) - 1e-9 and required <= set(m) for m in matched
        )
        [matches] = LicenseScanner([template], 0.8, 100).scan(
            pa.array([" ".join(tokens)])
        )["matches"]
        assert bool(matches) == should_match
        outcomes.add(should_match)
    assert outcomes == {False, True}


def test_ties_resolve_to_first_template():
    templates = [
        LicenseTemplate(name, "permissive", "free for all to use")
        for name in ("B", "A")
    ]
    [[match]] = LicenseScanner(templates, 0.8, 100).scan(
        pa.array(["Free for all to use"])
    )["matches"]
    assert match.license == "B"


def test_edge_cases_have_no_license_and_long_texts_are_fully_scanned(spark):
    long_text = (
        random_text(Random(1), 100_000)
        + "\nAll rights reserved. Licensed under CC BY-NC 4.0."
    )
    docs = documents(spark, [(1, text) for text in (*EDGE_CASE_TEXTS, long_text)])
    result = scan_licenses(docs)
    *edge_case_rows, (best_license, coverage, matches) = collect_in_order(
        result, "license", "coverage", "matches"
    )
    assert edge_case_rows == [(None, 0.0, [])] * len(EDGE_CASE_TEXTS)
    assert (best_license, coverage, len(matches)) == ("CC-BY-NC-4.0", 1.0, 2)
