"""Tests for license signatures, keyword prefiltering and match suppression. All notices are synthetic."""

import random
import re

import pytest

from plangap.llm.licenses import rules, scan_licenses, scan_text
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

NOTICES = {
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
    "This work is under the GNU General Public License, version 3.": {"gpl-3.0"},
    "See the GNU Lesser General Public License for details.": {"lgpl"},
    "GNU Lesser General Public License v2.1": {"lgpl-2.1"},
    "the GNU General Public License as published by the Free Software Foundation; either"
    " version 2 of the License": {"gpl-2.0"},
    "// SPDX-License-Identifier: MIT-0": {"mit-0"},
    "Dual: GPLv3 or BSD-3-Clause. All rights reserved.": {
        "gpl-3.0",
        "bsd-3-clause",
        "all-rights-reserved",
    },
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
    "Creative Commons Attribution-NonCommercial-ShareAlike": {"cc-by-nc-sa"},
    "https://creativecommons.org/licenses/by-sa/4.0/": {"cc-by-sa"},
    "This is free and unencumbered software released into the public domain.": {
        "unlicense"
    },
    "Tous droits réservés": {"all-rights-reserved"},
    "It is not licensed under the Apache License 2.0, but the MIT license applies.": {
        "mit"
    },
    "Please submit licenses to the apache licensee, cc by Friday.": set(),
}


@pytest.mark.parametrize(("text", "labels"), NOTICES.items())
def test_most_specific_signature_takes_precedence(text, labels):
    assert {
        detection.label for detection in scan_text(text)[1] if not detection.suppressed
    } - {None} == labels


def test_defines_hundreds_of_distinct_rules_that_each_require_their_keyword():
    assert len({rule.pattern for rule in rules()}) == len(rules()) > 250
    for rule in rules():
        outer_pattern = rule.pattern.pattern.removeprefix("(?:").removesuffix(")(?= )")
        n_groups = 1
        while n_groups:
            outer_pattern, n_groups = re.subn(r"\([^()]*\)", "#", outer_pattern)
        assert (
            outer_pattern.startswith(rule.keyword)
            and len(rule.keyword) >= 3
            and "|" not in outer_pattern
        )


def test_scan_matches_brute_force():
    rng = random.Random(6)
    phrases = [
        *NOTICES,
        *(rule.keyword for rule in rules()),
        *["license", "2.0", "v3"] * 40,
    ]
    text = " ".join(rng.choices(phrases, k=600))
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    matches = [
        (start, start + len(regex_match[0].split()), rule)
        for start, window in (
            (n, " ".join(words[n : n + 40]) + " ") for n in range(len(words))
        )
        for rule in rules()
        if (regex_match := rule.pattern.match(window))
    ]

    def suppresses(match, other) -> bool:
        if match[:2] == other[:2]:
            return (match[2].priority, -match[2].order) > (
                other[2].priority,
                -other[2].order,
            )
        return (
            match[0] <= other[0]
            and other[1] <= match[1]
            and match[2].priority >= other[2].priority
        )

    expected = [
        (*match[:2], any(suppresses(other, match) for other in matches))
        for match in matches
    ]
    actual = [
        (detection.first_word, detection.end_word, detection.suppressed)
        for detection in scan_text(text)[1]
    ]
    assert sorted(actual) == sorted(expected) and len(actual) > 200


def test_handles_edge_case_rows_and_notice_at_end_of_text(spark):
    long_text = generate_text(random.Random(0), 80_000) + "\nMIT\tLICENSE"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    scanned_df = scan_licenses(documents(spark, rows)).sort("doc_id")
    actual = collect_rows(
        scanned_df, "n_words", "labels", "score", "detections.first_word"
    )
    assert actual[:4] == [(80_002, ["mit"], 0.7, [80_000])] * 2 + [(0, [], 0.0, [])] * 2
    assert len(actual) == len(rows) and not any(row[1] for row in actual[2:])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
