"""Tests for grouping spelling variants. All misspellings are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from modelyard.llm.kd_forest import KdForest
from modelyard.llm.spelling import SpellingConfig, count_spellings, group_spellings
from modelyard.session import create_local_dataframe
from tests.llm.support import (
    ASCII_LOWERCASE_TABLE,
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
)


def is_one_insertion_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def reference_spelling_corrections(counts, config=SpellingConfig()):
    words = [
        w
        for w in counts
        if len(w) >= config.min_length and counts[w] >= config.min_count
    ]
    neighbors = {
        word: [other for other in words if is_one_insertion_apart(word, other)]
        for word in words
    }
    corrections = {}
    for word in filter(neighbors.get, words):
        best_candidate = min(neighbors[word], key=lambda other: (-counts[other], other))
        if counts[best_candidate] >= config.factor * counts[word]:
            corrections[word] = best_candidate
    for word in words:
        root, correction = word, corrections.get(word)
        while root in corrections:
            root = corrections[root]
        yield word, correction, root, counts[word], len(
            neighbors[word]
        ), correction and counts[correction]


def make_word_counts_df(spark, word_counts):
    return create_local_dataframe(
        spark, ({"word": w, "n": n} for w, n in word_counts), "word string, n bigint"
    )


@pytest.mark.parametrize("radius", [0, 1, 2])
def test_range_search_matches_brute_force_within_each_tree(radius):
    rng = np.random.default_rng(0)
    points, queries = (rng.integers(0, 3, (n, 6), np.uint8) for n in (700, 90))
    points[600:] = points[600]
    offsets = np.array([0, 1, 400, 700])
    tree_ids = np.arange(90) % 3
    pair_batches = KdForest(points, offsets).within(queries, tree_ids, radius)
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == [
        (query, point)
        for query, tree_id in enumerate(tree_ids)
        for point in range(*offsets[tree_id : tree_id + 2])
        if np.abs(points[point].astype(int) - queries[query]).sum() <= radius
    ]


@pytest.mark.parametrize(
    "variants",
    [SpellingConfig(), SpellingConfig(block_words=4), SpellingConfig(1, 1, 3, 40)],
)
def test_spelling_groups_match_brute_force(spark, variants):
    rng = random.Random(1)
    spellings = ["".join(rng.choices("abzé", k=rng.randint(1, 7))) for _ in range(900)]
    spellings += [f"commonbeginning{word}" for word in spellings[:150]]
    counts = {word: rng.choice([1, 3, 3, 6, 7, 12, 50]) for word in spellings}
    counts |= {"x" * length: 2 ** (length - 250) for length in range(252, 275)}
    grouped_df = group_spellings(make_word_counts_df(spark, counts.items()), variants)
    assert sort_rows(map(tuple, grouped_df.collect())) == sort_rows(
        reference_spelling_corrections(counts, variants)
    )


def test_words_are_tokenized_as_runs_of_latin_letters(spark):
    rows = [
        (1, "endsin"),
        (2, "aletter"),
        *make_edge_case_rows("Café CAFÉ a×b don't x9y ÿĀÀ¿z"),
    ]
    tokenized_docs = (re.findall("[A-Za-zÀ-ÿ]+", text or "") for _, text in rows)
    expected = Counter(
        word.translate(ASCII_LOWERCASE_TABLE)
        for words in tokenized_docs
        for word in words
    )
    assert dict(count_spellings(make_documents_df(spark, rows)).collect()) == expected


def test_grouping_handles_nulls_duplicates_and_empty_input(spark):
    word_counts = [
        ("spelt", 2),
        ("spelt", 2),
        ("spell", 8),
        (None, 9),
        ("spelz", None),
        ("", 5),
    ]
    assert sorted(
        map(tuple, group_spellings(make_word_counts_df(spark, word_counts)).collect())
    ) == [
        ("spell", None, "spell", 8, 1, None),
        ("spelt", "spell", "spell", 4, 1, 8),
    ]
    assert group_spellings(count_spellings(make_documents_df(spark, []))).isEmpty()
