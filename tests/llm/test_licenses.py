import random
import re

from modelyard.llm.license_rules import CONTEXT_WORDS, RULES
from modelyard.llm.licenses import scan_licenses
from modelyard.llm.reports import license_report
from tests.llm.support import (
    assert_no_python_udfs,
    make_documents_df,
    make_edge_case_rows,
    split_words,
    run_duckdb_query,
    sort_rows,
)
from tests.support import index_by_key, to_records

LICENSE_NOTICES = {
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License, Version 2.0.": {"apache-2"},
    "Licensed under CC BY-NC-SA 4.0.": {"cc-by-nc", "cc-by-nc-sa-4"},
    "Creative Commons Attribution-ShareAlike 3.0": {"cc-by-sa-3"},
    "under the GNU General Public License, version 3.": {"gpl-3"},
    "GNU Lesser General Public License v2.1": {"lgpl-2.1"},
    "GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version.": {"gpl-2-or-later"},
    "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "GPLv3 or the Mozilla Public License": {"gpl-3", "mpl"},
    "Copyright (c) 2020. Tous droits réservés.": {"copyright", "all-rights-reserved"},
    "Er fährt mit dem Zug, and the Apache helicopter needs a license.": set(),
}


def reference_license_matches(text):
    """Match every rule at every word position, then apply pairwise suppression."""
    words, matches = split_words(text), []
    for rule_index, rule in enumerate(RULES):
        for position in (
            position for position, word in enumerate(words) if word == rule.keyword
        ):
            marked_text = " ".join(
                [
                    "",
                    *words[:position],
                    f"@{words[position]}",
                    *words[position + 1 :],
                    "",
                ]
            )
            if match := re.search(f"(?<= )(?:{rule.signature})(?= )", marked_text):
                start = marked_text[: match.start()].count(" ") - 1
                matches.append(
                    (
                        start,
                        start + match[0].count(" ") + 1,
                        rule.priority,
                        -rule_index,
                        rule,
                    )
                )

    def suppresses(a, b):
        return (
            a[0] <= b[0]
            and a[1] >= b[1]
            and a[2] >= b[2]
            and (a[:2] != b[:2] or a[2:4] > b[2:4])
        )

    retained_matches = (
        m
        for m in matches
        if m[4].binding or not any(suppresses(other, m) for other in matches)
    )
    return sorted((start, end, rule.label) for start, end, *_, rule in retained_matches)


def test_rule_count_and_signature_lengths_are_within_bounds():
    assert len(RULES) > 300
    assert all(
        part.count(" ") <= 2 * CONTEXT_WORDS
        for rule in RULES
        for part in rule.signature.split("@")
    )


def test_detects_common_license_notices(spark):
    results = index_by_key(
        scan_licenses(make_documents_df(spark, LICENSE_NOTICES)), "doc_id"
    )
    for doc_id, labels in enumerate(LICENSE_NOTICES.values()):
        assert {
            detection["label"] for detection in results[doc_id]["detections"]
        } == labels
        assert (results[doc_id]["score"] > 0) == bool(labels)


def test_prefilter_and_suppression_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        *LICENSE_NOTICES,
        "cc by",
        "nc",
        "cc by nc",
        "under the",
        "mit license",
        "2",
        "version",
        "apache",
    ]
    texts = [" ".join(rng.choices(fragments, k=5)) for _ in range(150)]
    rows = [*enumerate(texts), *make_edge_case_rows("CC-BY-NC cc by nc")]
    scanned_df = scan_licenses(make_documents_df(spark, rows))
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            [(d["start"], d["end"], d["label"]) for d in row["detections"]],
        )
        for row in to_records(scanned_df)
    ]
    assert sort_rows(actual) == sort_rows(
        (i, len(split_words(t)), reference_license_matches(t)) for i, t in rows
    )
    assert_no_python_udfs(scanned_df)
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_report_matches_reference_on_sample_corpus(spark, medium):
    phrase_labels = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    report = index_by_key(license_report(spark, medium), "doc_id")
    for doc in to_records(run_duckdb_query(medium, "FROM documents")):
        words, row = split_words(doc["text"]), report[doc["doc_id"]]
        matches = [
            (start, label)
            for start in range(len(words))
            for phrase, label in phrase_labels.items()
            if f"{' '.join(words[start : start + 4])} ".startswith(f"{phrase} ")
        ]
        assert (row["n_base"], row["first_word"]) == (
            len(matches),
            matches[0][0] if matches else None,
        )
        assert row["base_labels"] == ",".join(sorted({label for _, label in matches}))
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
