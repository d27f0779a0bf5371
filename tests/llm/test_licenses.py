"""Tests for license scanning, checked against labelled synthetic notices and a naive search."""

import re
import string

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from closecall.llm import queries
from closecall.llm.license_rules import RULES, make_phrase_rule
from closecall.llm.licenses import Detection, LicenseScanner, resolve_overlaps
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    to_multiset,
    documents,
    read_sample_rows,
)

FSF_CLAUSE = "as published by the Free Software Foundation; either version"

NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2",
    "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3-or-later",
    "# SPDX-License-Identifier: MIT-0": "mit-0",
    "under the GNU General Public License, version 3.": "gpl-3",
    "the GNU Lesser General\n * Public License, version 3": "lgpl-3",
    "the GNU Lesser General Public License": "lgpl",
    "the GNU Affero General Public License v3.0": "agpl-3",
    f"the GNU General Public License {FSF_CLAUSE} 2 of the License": "gpl-2-or-later",
    f"the GNU Lesser General Public License {FSF_CLAUSE} 2.1 of the License": "lgpl-2.1-or-later",
    "Dual: GPLv2 or the 3-clause BSD license": "bsd-3-clause,gpl-2",
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa-4",
    "a Creative Commons Attribution-ShareAlike licence": "cc-by-sa",
    "https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "subject to the Mozilla Public License, v. 2.0.": "mpl-2",
    "Copyright © 2021 Example Ltd. Tous droits réservés.": "all-rights-reserved,copyright",
    "Er kam mit Lizenz und mit Hut. An Apache helicopter. A driving license.": "",
}

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner(RULES)


def reference_base_columns(doc_id: int | None, text: str | None) -> tuple:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = {
        i: label
        for phrase, label in BASE_PHRASES.items()
        for i in range(len(words))
        if " ".join(words[i : i + phrase.count(" ") + 1]) == phrase
    }
    first_pos = min(matches, default=None)
    last_pos = max(matches, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        first_pos,
        last_pos,
        ",".join(sorted({*matches.values()})),
    )


@pytest.mark.parametrize(("text", "labels"), NOTICES.items())
def test_reports_only_most_specific_labels(scanner, text, labels):
    _, detections = scanner.scan(text.encode())
    assert ",".join(sorted({detection.label for detection in detections})) == labels


@settings(deadline=None, max_examples=8, suppress_health_check=list(HealthCheck))
@given(st.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 20))
def test_prefilter_has_no_false_negatives(first, data):
    for rule in RULES[first : first + 20]:
        text = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert any(f" {keyword}" in f" {text}" for keyword in rule.keywords), rule


def test_overlaps_are_resolved_by_priority_then_containment():
    detections = [
        Detection(2, 2, "inside", 3, False),
        Detection(1, 4, "outer", 3, False),
        Detection(1, 4, "later twin", 3, False),
        Detection(4, 3, "crossing", 3, False),
        Detection(6, 3, "weaker", 2, False),
        Detection(8, 2, "only meets a suppressed one", 1, False),
        Detection(2, 1, "pinned", 1, True),
    ]
    resolved_labels = [
        detection.label for detection in resolve_overlaps(detections, 10)
    ]
    assert resolved_labels == [
        "outer",
        "pinned",
        "crossing",
        "only meets a suppressed one",
    ]


def test_finds_overlapping_matches_of_same_phrase():
    n_words, detections = LicenseScanner([make_phrase_rule("echo", "la la")]).scan(
        b"La, la; LA la-di la"
    )
    assert (n_words, [detection.first_word for detection in detections]) == (
        6,
        [0, 1, 2],
    )


def test_edge_case_documents(spark, tmp_path):
    rows = [
        (1, "CC_BY_NC-SA 4.0, cc by nc; under\nthe MIT licenses; écc by nc"),
        (2, f"{VERY_LONG_TEXT} Apache License (version 2)"),
        *EDGE_CASE_ROWS,
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.license_scan(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        reference_base_columns(*row) for row in rows
    )
    labelled = {
        row.doc_id: (row.labels, row.score) for row in actual if row.labels or row.score
    }
    assert labelled == {1: ("cc-by-nc,cc-by-nc-sa-4", 0.8), 2: ("apache-2", 0.8)}


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.license_scan(spark, str(tmp_path)).collect() == []


def test_query_finds_every_base_phrase(spark, sample_tables):
    rows = read_sample_rows(sample_tables, "documents", "doc_id", "text")
    actual = queries.license_scan(spark, sample_tables).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        reference_base_columns(*row) for row in rows
    )
