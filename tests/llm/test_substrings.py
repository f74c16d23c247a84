import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, xxhash64

from modelyard.llm.batches import lengths_to_offsets
from modelyard.llm.fm_index import FmIndex, WaveletTree
from modelyard.llm.reports import repeated_passage_report
from modelyard.llm.substrings import (
    SubstringDedupConfig,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.support import (
    assert_preserves_columns,
    make_documents_df,
    make_edge_case_rows,
    collect_id_text_pairs,
    generate_text,
    run_duckdb_query,
    sort_rows,
)
from tests.support import to_records

SEQUENCES = st.lists(st.lists(st.integers(0, 3), max_size=40), min_size=1, max_size=6)


def reference_substring_dedup(texts, window_size):
    """Yield each text's words before and after removing previously seen windows."""
    seen = set()
    for text in texts:
        words, removed_positions = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        yield words, [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def flat(sequences):
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int32
    )
    return symbols, lengths_to_offsets([len(sequence) for sequence in sequences])


@given(st.lists(st.integers(0, 10), min_size=1, max_size=200), st.integers(0, 10))
@settings(deadline=None)
def test_wavelet_tree_lf_mapping_matches_brute_force(sequence, symbol):
    positions = np.arange(len(sequence) + 1)
    actual = WaveletTree(np.array(sequence), 11).last_to_first(
        np.full(len(positions), symbol), positions
    )
    n_smaller = sum(other < symbol for other in sequence)
    assert actual.tolist() == [
        n_smaller + sequence[:position].count(symbol) for position in positions
    ]


@given(SEQUENCES, SEQUENCES, st.randoms())
@settings(deadline=None, max_examples=150)
def test_matching_statistics_match_brute_force(passages, texts, rng):
    def common_prefix_length(a, b):
        return next(
            (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )

    texts = texts + passages[:1]
    indexed_suffixes, query_suffixes = (
        [s[i:] for s in sequences for i in range(len(s))]
        for sequences in (passages, texts)
    )
    upper_bounds = [rng.randint(0, len(indexed_suffixes)) for _ in query_suffixes]
    # A match allowed at one position must still be allowed at the next, minus its first symbol.
    upper_bounds = np.maximum.accumulate(np.array(upper_bounds, int)) + np.arange(
        len(upper_bounds)
    )
    match_lengths = FmIndex(*flat(passages), 4).matching_statistics(
        *flat(texts), upper_bounds
    )
    for suffix, bound, length in zip(
        query_suffixes, upper_bounds, match_lengths, strict=True
    ):
        assert length == max(
            (common_prefix_length(suffix, other) for other in indexed_suffixes[:bound]),
            default=0,
        )


def make_duplicated_corpus():
    """Generate exact duplicates, edited excerpts, boilerplate in varying contexts, and repetitive texts."""
    rng = random.Random(0)
    boilerplate = generate_text(1, 14)
    passage = generate_text(2, 70).split()
    texts = [generate_text(3, 45)] * 40 + [
        "a " * 300,
        "a b c\n" * 50,
        generate_text(4, 30) + "\t" + generate_text(4, 30),
    ]
    texts += [
        f"{generate_text(n % 7, 9)} {boilerplate} {generate_text(100 + n % 11, n % 13)}"
        for n in range(150)
    ]
    for n in range(60):
        start = rng.randrange(50)
        excerpt = " \r\n".join(passage[start : start + rng.choice([19, 20, 21, 55])])
        texts.append(
            f"{generate_text(200 + n, n)} {excerpt.upper() if n % 9 == 0 else excerpt} ü{n}"
        )
    texts += [generate_text(300 + n, 80, vocabulary=2) for n in range(20)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "repeats",
    [
        SubstringDedupConfig(20),
        SubstringDedupConfig(20, crowd_bits=3),
        SubstringDedupConfig(1),
        SubstringDedupConfig(),
    ],
)
def test_repeated_passages_match_brute_force(spark, repeats):
    docs_df = make_documents_df(
        spark,
        [
            *enumerate(make_duplicated_corpus()),
            *make_edge_case_rows(generate_text(3, 60)),
        ],
    )
    sorted_df = docs_df.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    rows = [(row["doc_id"], row["text"]) for row in sorted_df.collect()]
    distinct_rows = list(dict.fromkeys(rows))
    reference_by_row = dict(
        zip(
            distinct_rows,
            reference_substring_dedup(
                (text for _, text in distinct_rows), repeats.window_words
            ),
        )
    )
    expected = [
        (row[0], len(words), len(words) - len(retained_words), " ".join(retained_words))
        for row in rows
        for words, retained_words in [reference_by_row[row]]
    ]
    actual = find_repeated_passages(docs_df, repeats).collect()
    assert sort_rows((row[0], *row[2:]) for row in actual) == sort_rows(expected)
    assert all(
        sum(end - start for start, end in row.ranges) == row.n_removed for row in actual
    )


def test_only_texts_with_removed_passages_are_rewritten(spark):
    passage = generate_text(1, 50)
    rows = [
        (2, f"x\n{passage}\ny"),
        (1, f" {passage}\n\nz"),
        (3, None),
        (4, passage),
        (5, ""),
    ]
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert collect_id_text_pairs(deduplicated_df) == sort_rows(
        [(2, "x y"), rows[1], (3, None), (4, ""), (5, "")]
    )
    assert_preserves_columns(deduplicated_df)
    assert find_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_report_matches_reference_on_sample_corpus(spark, medium):
    docs = to_records(run_duckdb_query(medium, "FROM documents ORDER BY doc_id"))
    expected = [
        (
            doc["doc_id"],
            len(words),
            len(words) - len(retained_words),
            digest.hexdigest(),
        )
        for doc, (words, retained_words) in zip(
            docs, reference_substring_dedup((doc["text"] for doc in docs), 20)
        )
        for digest in [hashlib.sha256(" ".join(retained_words).encode())]
    ]
    assert (
        sorted(map(tuple, repeated_passage_report(spark, medium).collect())) == expected
    )
