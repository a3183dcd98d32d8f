"""Test license detection against hand-computed results, using synthetic notices."""

import re

from pollhouse.llm import queries
from pollhouse.llm.licenses import Rule, scan_licenses, load_signature_rules
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, plain_words, read_rows
from tests.support import collect_sorted

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "Shared as CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa"],
    "the GNU Lesser General Public License, version 2.1": ["gpl", "lgpl-2.1"],
    "This file is not licensed under the MIT License.": ["denied"],
    "MIT License or https://www.mozilla.org/MPL/2.0/": ["mit", "mpl-2.0"],
    "© 2020 Quelqu'un. Tous droits réservés.": ["copyright", "reserved"],
    "Er kam mit dem Zug, took artistic license, and saw an Apache helicopter.": [],
    "acc by, cc bye, all rights reservedly": [],
    "word " * 100_000 + "ALL rights\nreserved": ["reserved"],
}


def test_overlapping_detections_resolve_to_highest_priority(spark):
    scans_df = scan_licenses(make_corpus(spark, enumerate(NOTICES)))
    assert [
        labels for _, labels in collect_sorted(scans_df, "doc_id", "labels")
    ] == list(NOTICES.values())


def test_overlaps_resolve_by_priority_then_containment_then_rule_order(spark):
    rules = [
        Rule("first", "a", "a b", 50),
        Rule("same", "a", "a b", 50),
        Rule("inside", "b", "b", 50),
        Rule("overlapping", "c", "b c", 50),
        Rule("weaker", "d", "c d e", 10),
        Rule("gated", "absent", "e", 90),
    ]
    (scan,) = scan_licenses(make_corpus(spark, [(1, "é A, b c d e")]), rules).collect()
    unsuppressed = [
        (match.label, match.start, match.end)
        for match in scan.detections
        if not match.is_suppressed
    ]
    assert (unsuppressed, len(scan.detections), scan.score) == (
        [("first", 1, 3), ("overlapping", 2, 4)],
        5,
        0.5,
    )


def test_every_rule_compiles_and_contains_its_keyword():
    rules = load_signature_rules()
    assert len(set(rules)) == len(rules) > 200
    assert [
        rule for rule in rules if rule.keyword not in re.compile(rule.pattern).pattern
    ] == []


def test_edge_case_rows_have_no_detections(spark):
    scans_df = scan_licenses(
        make_corpus(spark, [(0, None), *enumerate(EDGE_CASE_TEXTS), (None, "cc by")])
    )
    expected = [
        (doc_id, len(plain_words(text)), [], [], 0)
        for doc_id, text in [(0, None), *enumerate(EDGE_CASE_TEXTS)]
    ]
    assert collect_sorted(scans_df) == expected
    assert scan_licenses(make_corpus(spark, [])).collect() == []


def test_query_finds_all_base_phrases_in_sample(spark, sample_dir):
    phrases = {(b"cc", b"by"): "cc-by", (b"general", b"public", b"license"): "gpl"}
    phrases[b"all", b"rights", b"reserved"] = "reserved"
    actual = collect_sorted(queries.license_notices(spark, sample_dir))
    for row, (doc_id, text) in zip(
        actual,
        sorted(read_rows(sample_dir, "documents", "doc_id", "text")),
        strict=True,
    ):
        words = tuple(plain_words(text))
        matches = {
            i: phrases[key]
            for key in phrases
            for i in range(len(words))
            if words[i : i + len(key)] == key
        }
        first = min(matches, default=None)
        last = max(matches, default=None)
        labels = sorted(set(matches.values()))
        assert row[:6] == (
            doc_id,
            len(words),
            len(matches),
            first,
            last,
            ",".join(labels),
        )
        assert set(labels) <= set(row[6].split(",")) and 0 <= row[7] <= 1
    assert any(row[2] for row in actual)
