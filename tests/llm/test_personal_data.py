"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from dataclasses import replace

import pytest

from modelyard.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from modelyard.llm.reports import personal_data_report
from tests.llm.support import (
    assert_preserves_columns,
    assert_no_python_udfs,
    make_documents_df,
    make_edge_case_rows,
    collect_id_text_pairs,
    run_duckdb_query,
    sort_rows,
)
from tests.support import index_by_key, to_records


def passes_luhn_check(digits):
    return (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


PII_FORMATS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn_check(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def find_seed_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def get_spans(row, is_seed):
    return [
        (s["kind"], s["start"], s["end"]) for s in row["spans"] if s["seed"] == is_seed
    ]


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "1",
        "255",
        "256",
        "007",
        " ",
        "-",
        "+1",
        "(",
        "😀",
        "1.2.3.4",
    ]
    fragments += ["4111 1111 1111 1111", "4111111111111112", "+44 20 7946 0000", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(600)]
    rows = [*enumerate(texts), *make_edge_case_rows("😀 x@example.com")]
    detections_df = find_personal_data(make_documents_df(spark, rows))
    actual = sort_rows(
        (row["doc_id"], get_spans(row, True)) for row in to_records(detections_df)
    )
    assert actual == sort_rows((doc_id, find_seed_spans(text)) for doc_id, text in rows)
    assert_no_python_udfs(detections_df)


def test_long_inputs_avoid_overflow_and_excessive_backtracking(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " 1",
        "x@" + "b." * 100_000 + "c",
        "1.2.3.4, " * 20_000,
    ]
    results = index_by_key(
        find_personal_data(make_documents_df(spark, texts)), "doc_id"
    )
    assert [len(results[doc_id]["spans"]) for doc_id in range(4)] == [0, 0, 1, 20_000]


def test_bootstrap_learns_new_patterns_from_discovered_identifiers(spark):
    local_numbers = [f"0555-{1000 + n}" for n in range(20)]
    texts = [f"Please ring +1 202 555 {1000 + n} now" for n in range(100)]
    texts += [f"Please ring {number} now" for number in local_numbers]
    texts += [f"Our hotline {number} helps" for number in local_numbers]
    texts += ["Our hotline 0555-9999 helps", "Order 0555-4242 shipped in 2024"]
    docs_df = make_documents_df(spark, texts)
    for rounds, expected_spans in ((1, []), (3, [("phone", 12, 21)])):
        results = index_by_key(
            find_personal_data(docs_df, BootstrapConfig(rounds=rounds)), "doc_id"
        )
        assert (
            get_spans(results[100], False)
            == [("phone", 12, 21)]
            == get_spans(results[120], False)
        )
        assert get_spans(results[140], False) == expected_spans
        assert results[141]["spans"] == [] == get_spans(results[0], False)


def reference_bootstrap(edges, seeds, config):
    """Return each identifier's confidence and kind by iterating over the pattern graph."""
    labels = seeds
    for _ in range(config.rounds):
        next_labels = dict(seeds)
        for identifiers in edges.values():
            for kind in PII_FORMATS:
                known_labels = (
                    labels[identifier] for identifier in identifiers & labels.keys()
                )
                support = sum(
                    confidence
                    for confidence, label_kind in known_labels
                    if label_kind == kind
                )
                pattern_confidence = support / (len(identifiers) + config.doubt)
                for identifier in (
                    identifiers if pattern_confidence >= config.threshold else ()
                ):
                    next_labels[identifier] = max(
                        next_labels.get(identifier, (0, "")),
                        (pattern_confidence * config.decay, kind),
                    )
        labels = next_labels
    return labels


def test_confidences_match_reference_bootstrap(spark):
    rng = random.Random(4)
    words = "ask call fax host mail node ping ring see text use via".split()
    seeds = {f"+1 202 555 01{n:02d}": (1.0, "phone") for n in range(25)}
    seeds |= {f"192.0.2.{n}": (1.0, "ip") for n in range(25)}
    unlabeled = [f"ref-{7000 + n}" for n in range(30)]
    texts = []
    identifiers = []
    edges = defaultdict(set)
    for doc_id, identifier in enumerate(
        [*list(seeds)[:25], *unlabeled, *list(seeds)[25:]] * 2
    ):
        context_words = words[max(0, doc_id % 80 // 7 - 2) : doc_id % 80 // 7 + 2]
        first_word, previous_word, next_word = rng.choices(context_words, k=3)
        texts.append(f"{first_word} {previous_word} {identifier} {next_word}")
        identifiers.append(identifier)
        for pattern in (
            (previous_word,),
            (first_word, previous_word),
            (previous_word, "_", next_word),
        ):
            edges[pattern].add(identifier)
    config = BootstrapConfig(rounds=3, threshold=0.31)
    expected = reference_bootstrap(edges, seeds, config)
    assert (
        len(expected)
        > len(reference_bootstrap(edges, seeds, replace(config, rounds=1)))
        > 50
    )
    for row in to_records(find_personal_data(make_documents_df(spark, texts), config)):
        actual = [
            value
            for span in row["spans"]
            for value in (span["confidence"], span["kind"])
        ]
        assert actual == pytest.approx(
            list(expected.get(identifiers[row["doc_id"]], ()))
        )


def test_duplicates_of_one_seed_do_not_establish_a_pattern(spark):
    docs_df = make_documents_df(
        spark, ["see 10.0.0.1 here"] * 50 + ["see 2024-01-02 here"]
    )
    assert index_by_key(find_personal_data(docs_df), "doc_id")[50]["spans"] == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        "😀 a@b.io, 10.0.0.1.",
        "x 1.2.3.4@example.com y",
        "Nothing in 2024.",
        None,
    ]
    redacted_df = redact_personal_data(make_documents_df(spark, texts))
    assert collect_id_text_pairs(redacted_df) == list(
        enumerate(["😀 <EMAIL>, <IP>.", "x <EMAIL> y", *texts[2:]])
    )
    assert_preserves_columns(redacted_df)
    assert redact_personal_data(make_documents_df(spark, [])).isEmpty()


def test_report_matches_reference_on_sample_corpus(spark, medium):
    report = index_by_key(personal_data_report(spark, medium), "doc_id")
    for doc in to_records(run_duckdb_query(medium, "FROM documents")):
        seeds, row = find_seed_spans(doc["text"]), report[doc["doc_id"]]
        serialized_spans = ",".join(":".join(map(str, seed)) for seed in seeds)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["n_ip"] == sum(kind == "ip" for kind, *_ in seeds)
        assert set(serialized_spans.split(",")) - {""} <= set(row["spans"].split(","))
