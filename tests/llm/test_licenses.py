"""Tests for license signatures: keyword prefiltering, overlap resolution and real-world notices."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from chargesift.llm import licenses, queries
from chargesift.llm.license_rules import SIGNATURES, LicenseSignature
from chargesift.llm.licenses import Detection, resolve
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
)
from tests.support import records, collect_tuples

LICENSES_BY_NOTICE = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License,\n * Version 2.0": ["apache-2"],
    "GNU General Public License, version 3.": ["gpl-3"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": [
        "lgpl-2.1"
    ],
    "GNU Affero General Public License v3": ["agpl-3"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc/4.0/": ["cc-by-nc"],
    "Copyright (c) 2020 Nobody. All rights reserved. 3-Clause BSD License": [
        "all-rights-reserved",
        "bsd-3-clause",
        "copyright",
    ],
    "Tous droits réservés": ["all-rights-reserved"],
    "Sie kam mit dem Zug. The general public may submit licenses for the Apache trail.": [],
}


@pytest.mark.parametrize(
    "priority", sorted({signature.priority for signature in SIGNATURES})
)
def test_keyword_prefilter_has_no_false_negatives(priority):
    for signature in (
        candidate for candidate in SIGNATURES if candidate.priority == priority
    ):

        @settings(max_examples=12)
        @given(st.from_regex(signature.pattern, fullmatch=True))
        def assert_contains_keyword(match):
            assert set(match.split()) & set(signature.keywords.split()), signature

        assert_contains_keyword()


def test_resolves_overlaps_by_containment_then_priority():
    def resolve_labels(*spans):
        return "".join(
            detection.label
            for detection in resolve(
                [Detection(*span, span[0].isupper()) for span in spans]
            )
        )

    assert resolve_labels(("a", 0, 5, 10), ("b", 1, 5, 90)) == "a"
    assert resolve_labels(("a", 0, 5, 10), ("b", 0, 5, 90)) == "b"
    assert resolve_labels(("a", 0, 5, 50), ("b", 0, 5, 50)) == "a"
    assert resolve_labels(("a", 0, 3, 50), ("b", 2, 5, 50)) == "ab"
    assert resolve_labels(("a", 0, 3, 90), ("b", 2, 5, 50), ("c", 4, 7, 10)) == "ac"
    assert resolve_labels(("a", 0, 3, 90), ("b", 3, 5, 10)) == "ab"
    assert resolve_labels(("a", 0, 5, 90), ("P", 1, 2, 10)) == "aP"


def test_scan_handles_notices_edge_cases_and_long_texts(spark):
    cases = [
        *LICENSES_BY_NOTICE.items(),
        *((text, []) for text in EDGE_CASE_TEXTS),
        (generate_text(200_000, 1) + " ISC license", ["isc"]),
    ] * 2
    docs = documents(spark, [text for text, _ in cases], [None] * 99).withColumn(
        "labels", lit(1)
    )
    rows = records(licenses.scan_licenses(docs))
    assert [(row["text"], row["labels"]) for row in rows] == cases
    assert all(
        0 < row["score"] <= 1 if row["labels"] else row["score"] == 0 for row in rows
    )
    assert [
        (detection["first_word"], detection["end_word"])
        for detection in rows[-1]["detections"]
    ] == [(200_000, 200_002)]
    assert licenses.scan_licenses(docs.limit(0)).collect() == []


def test_reports_every_occurrence_of_pinned_phrase(spark):
    scanned = licenses.scan_licenses(
        documents(spark, ["No, no, no-no."]),
        [LicenseSignature.of_phrase("no", "no no")],
    )
    assert collect_tuples(scanned.select("detections.first_word")) == [([0, 1, 2],)]


def test_license_phrases_match_sql_on_full_corpus(spark, corpus_dir):
    result = queries.find_license_notices(spark, corpus_dir)
    assert_matches_sql(result, corpus_dir, queries.LICENSE_PHRASES_SQL)
    rows = collect_tuples(result.select("base_labels", "labels"))
    label_sets = [[set(labels.split(",")) - {""} for labels in row] for row in rows]
    assert all(base <= labels for base, labels in label_sets) and any(
        base < labels for base, labels in label_sets
    )
