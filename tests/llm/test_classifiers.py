"""Tests for the quality and toxicity classifiers on held-out labels.

The junk text and the toxic word in these tests are synthetic.
"""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from modelyard.llm import quality, toxicity
from modelyard.llm.reports import quality_report, toxicity_report
from modelyard.session import create_local_dataframe
from tests.llm.support import (
    assert_preserves_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    run_duckdb_query,
)
from tests.support import index_by_key, to_records, get_sample_data_dir


def make_labels_df(spark, pairs):
    rows = ({"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs)
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


def test_em_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    n_labeling_fns = len(quality.LABELING_FUNCTIONS)
    accuracies = np.linspace(0.7, 0.97, n_labeling_fns)
    is_good = rng.random(50_000) < 0.8
    predicted_good = (
        rng.random((n_labeling_fns, 50_000)) < accuracies[:, None]
    ) == is_good
    votes = np.where(predicted_good, quality.GOOD, quality.BAD)
    patterns = np.ravel_multi_index(votes, (3,) * n_labeling_fns)
    model = quality.fit_label_model(*np.unique(patterns, return_counts=True))
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.015)
    assert np.mean((model.posterior(patterns) > 0.5) == is_good) > 0.99


def make_junk_texts():
    rng = random.Random(0)
    consonant_words = (
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=n % 7 + 3)) for n in range(200)
    )
    return [
        "we sell fine hats\n" * 200,
        "The quick brown fox jumps over the lazy dog near our house.\n" * 200,
        " ".join(consonant_words),
        " ".join(str(rng.randrange(10 ** rng.randint(1, 7))) for _ in range(200)),
    ]


def reference_labeller_ratios(text):
    """Compute each labeling function's input ratio for ASCII text, one word at a time."""
    words, totals = text.split(), Counter()
    for i, word in enumerate(words):
        n_letters = sum(map(str.isalpha, word))
        n_digits = sum(map(str.isdigit, word))
        n_punct = (
            0 if n_digits else sum(c in quality.PUNCTUATION.decode() for c in word)
        )
        n_symbols = 0 if n_digits else len(word) - n_letters - n_punct
        consonant_mask = "".join(
            "c" if c.isalpha() and c not in "aeiouy" else " " for c in word.lower()
        )
        is_all_caps = n_letters > 1 and word.isupper()
        recent_matches = [j for j in range(max(i - 8, 0), i) if words[j] == word]
        totals.update(
            symbol_bytes=n_symbols,
            sign_bytes=n_punct + n_symbols,
            digit_bytes=n_digits,
            other_than_letter_bytes=len(word) - n_letters,
            consonant_bytes=consonant_mask.count("c"),
            decorated_words=n_symbols > 0 or n_punct > 1,
            bare_signs=not n_letters + n_digits,
            capital_words=is_all_caps,
            other_than_plain_words=n_punct + n_symbols > 0 or is_all_caps,
            other_than_short_words=not 1 <= n_letters <= 3,
            numeric_words=n_digits > n_letters,
            words_without_vowels=consonant_mask.count("c") == n_letters,
            consonant_run_words="ccccc" in consonant_mask,
            stuttered_words=i - 1 in recent_matches,
            recent_words=bool(recent_matches),
            recent_pairs=any(
                j and words[j - 1] == words[i - 1] for j in recent_matches
            ),
            even_lengths=i > 1 and len(words[i - 2]) == len(word),
        )
    for n in (2, 4, 8, 16):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        totals[f"repeated_{n}_words"] = len(ngrams) - len(set(ngrams))
    n_bytes = sum(map(len, words))
    return {
        name: n / (n_bytes if "bytes" in name else len(words))
        for name, n in totals.items()
    }


def test_votes_match_reference_implementation(small):
    texts = run_duckdb_query(small, "SELECT text FROM documents")["text"].to_pylist()
    texts = [
        text for text in texts if text.isascii() and text.strip()
    ] + make_junk_texts()
    for text, pattern in zip(
        texts, quality._TextFeatures(pa.array(texts)).votes(), strict=True
    ):
        ratios = reference_labeller_ratios(text)
        expected = 0
        for labeling_fn in quality.LABELING_FUNCTIONS:
            vote = quality.ABSTAIN
            ratio = ratios[labeling_fn.share]
            if len(text.split()) >= labeling_fn.min_words:
                vote += (ratio < labeling_fn.good_below) - (
                    ratio > labeling_fn.bad_above
                )
            expected = 3 * expected + vote
        assert pattern == expected


def test_em_matches_reference_implementation():
    rng = random.Random(1)
    fn_indices = range(len(quality.LABELING_FUNCTIONS))
    label_matrix = [
        rng.choices(range(3), [n % 4, 6, 14], k=len(fn_indices)) for n in range(60)
    ]
    prior = [[0.45, 0.2, 0.35], [0.02, 0.2, 0.78]]
    p_good = [float(votes.count(quality.BAD) < 2) for votes in label_matrix]

    def compute_likelihood(is_good, fn_index, vote):
        class_probs = [p if is_good else 1 - p for p in p_good]
        weighted_count = sum(
            p for p, votes in zip(class_probs, label_matrix) if votes[fn_index] == vote
        )
        return (weighted_count / 60 + 0.005 * prior[is_good][vote]) / (
            sum(class_probs) / 60 + 0.005
        )

    def compute_posterior(votes):
        non_abstain_votes = (
            (fn_index, vote)
            for fn_index, vote in enumerate(votes)
            if vote != quality.ABSTAIN
        )
        odds = (sum(p_good) / 60 + 0.005) / (1 - sum(p_good) / 60 + 0.005)
        odds *= math.prod(
            compute_likelihood(1, *pair) / compute_likelihood(0, *pair)
            for pair in non_abstain_votes
        )
        return odds / (1 + odds)

    for _ in range(4):
        p_good = list(map(compute_posterior, label_matrix))
    patterns = np.array([int("".join(map(str, votes)), 3) for votes in label_matrix])
    model = quality.fit_label_model(patterns, np.ones(60), n_steps=4)
    assert model.posterior(patterns) == pytest.approx(p_good)


def test_quality_rejects_out_of_distribution_junk(spark, medium):
    model = quality.train_quality_model(
        spark.read.parquet(f"{medium}/documents.parquet")
    )
    scores = to_records(
        quality.score_quality(make_documents_df(spark, make_junk_texts()), model)
    )
    assert max(row["score"] for row in scores) < 0.1


def test_quality_meets_per_class_recall_thresholds(spark, medium):
    report = index_by_key(quality_report(spark, medium), "doc_id")
    for label, min_recall in ((0, 0.95), (1, 0.99)):
        labeled_rows = to_records(
            run_duckdb_query(medium, f"FROM labels WHERE quality = {label}")
        )
        assert (
            np.mean([report[row["doc_id"]]["keep"] == label for row in labeled_rows])
            >= min_recall
        )


def test_quality_filter_keeps_all_documents_in_clean_corpus(spark, medium):
    clean_texts = run_duckdb_query(
        medium,
        "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1",
    )
    docs_df = make_documents_df(spark, clean_texts["text"].to_pylist())
    assert quality.filter_by_quality_score(
        docs_df, quality.train_quality_model(docs_df)
    ).count() == len(clean_texts)


def test_quality_handles_edge_case_rows_with_bounded_sample(spark, small):
    texts = run_duckdb_query(small, "SELECT text FROM documents")["text"].to_pylist()
    docs_df = make_documents_df(
        spark,
        [*enumerate(texts), *make_edge_case_rows("A plain sentence of a few words.")],
    )
    model = quality.train_quality_model(docs_df, sample_size=150)
    repartitioned_model = quality.train_quality_model(
        docs_df.repartition(7), sample_size=150
    )
    assert model.coefficients == pytest.approx(repartitioned_model.coefficients)
    scores = to_records(quality.score_quality(docs_df, model))
    assert len(scores) == docs_df.count() and all(
        0 <= row["score"] <= 1 for row in scores
    )
    assert {row["score"] for row in scores if row["doc_id"] in (-1, -2, -3)} == {0}
    assert_preserves_columns(quality.filter_by_quality_score(docs_df, model))


def test_quality_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert quality.score_quality(
        empty_df, quality.train_quality_model(empty_df)
    ).isEmpty()


def test_language_model_probabilities_sum_to_one():
    texts = toxicity._Texts.of(
        pa.array([generate_text(seed, 40, 30) for seed in range(20)])
    )
    models = toxicity.LanguageModels.fit(texts, np.arange(20) < 5)
    oov_hash = np.uint64(7)
    word_hashes = np.append(models.shared_words, oov_hash)
    for previous in (toxicity.START_TOKEN_HASH, word_hashes[3], oov_hash):
        totals = models.probabilities(
            np.full(len(word_hashes), previous), word_hashes
        ).sum(axis=2)
        assert totals == pytest.approx(np.ones((2, 2)))


def test_kneser_ney_probabilities_match_reference_implementation():
    corpus = [generate_text(seed, 25, 12 + seed) for seed in range(14)]
    models = toxicity.LanguageModels.fit(
        toxicity._Texts.of(pa.array(corpus)), np.arange(14) >= 9
    )
    bigram_counts_by_class = [
        Counter(
            bigram for text in texts for bigram in set(pairwise([None, *text.split()]))
        )
        for texts in (corpus[:9], corpus[9:])
    ]
    shared_counts = Counter(
        word
        for bigram_counts in bigram_counts_by_class
        for word in {word for _, word in bigram_counts}
    )

    def compute_probability(bigram_counts, previous, word):
        continuation_counts = Counter(last for _, last in bigram_counts)
        base_prob = (shared_counts[word] + 1) / (
            shared_counts.total() + len(shared_counts) + 1
        )
        lower_order_prob = (
            max(continuation_counts[word] - 0.9, 0)
            + 0.9 * len(continuation_counts) * base_prob
        ) / continuation_counts.total()
        successor_counts = [
            n for (first, _), n in bigram_counts.items() if first == previous
        ]
        discounted_count = max(bigram_counts[previous, word] - 1, 0)
        return (
            (discounted_count + len(successor_counts) * lower_order_prob)
            / sum(successor_counts)
            if successor_counts
            else lower_order_prob
        )

    text = generate_text(99, 200, 40)
    hashed = toxicity._Texts.of(pa.array([text]))
    for bigram_counts, (_, actual) in zip(
        bigram_counts_by_class, models.probabilities(hashed.previous(), hashed.words)
    ):
        bigrams = pairwise([None, *text.split()])
        assert actual == pytest.approx(
            [compute_probability(bigram_counts, *bigram) for bigram in bigrams]
        )


def test_toxicity_meets_recall_thresholds_on_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.1")
    report = index_by_key(toxicity_report(spark, data_dir).where("held_out"), "doc_id")
    for label, min_recall in ((0, 0.99), (1, 0.85)):
        doc_ids = run_duckdb_query(data_dir, f"FROM labels WHERE toxic = {label}")[
            "doc_id"
        ].to_pylist()
        assert (
            np.mean(
                [
                    report[doc_id]["predicted"] == label
                    for doc_id in doc_ids
                    if doc_id in report
                ]
            )
            >= min_recall
        )


def test_toxicity_handles_edge_case_rows_and_labels(spark):
    def make_text(seed, is_toxic):
        return " Grobnik! ".join(
            [generate_text(seed, 30, 200), generate_text(-seed, 30, 200)][
                : 1 + is_toxic
            ]
        )

    rows = [(doc_id, make_text(doc_id, doc_id % 4 == 0)) for doc_id in range(1, 200)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    labels += [(4, 0), (None, 1), (5, None), (6, 9), (-1, 0), (12_345, 1)]
    docs_df = make_documents_df(spark, [*rows, *make_edge_case_rows("calm")])
    model = toxicity.train_toxicity_model(
        docs_df, make_labels_df(spark, labels), 100, 5_000
    )
    unseen_df = make_documents_df(
        spark, [make_text(500, False), make_text(501, True), None]
    )
    scores = index_by_key(toxicity.score_toxicity(unseen_df, model), "doc_id")
    assert [scores[doc_id]["score"] > 0.5 for doc_id in range(3)] == [
        False,
        True,
        False,
    ]
    assert (
        toxicity.score_toxicity(docs_df, model).where("score BETWEEN 0 AND 1").count()
        == docs_df.count()
    )


@pytest.mark.parametrize(("labels", "side"), [([], 0), ([(0, 0)], -1), ([(0, 1)], 1)])
def test_toxicity_handles_missing_classes(spark, labels, side):
    docs_df = make_documents_df(spark, ["some words", None])
    model = toxicity.train_toxicity_model(docs_df, make_labels_df(spark, labels))
    assert {
        np.sign(row["score"] - 0.5)
        for row in to_records(toxicity.score_toxicity(docs_df, model))
    } == {side}
    assert toxicity.score_toxicity(make_documents_df(spark, []), model).isEmpty()
