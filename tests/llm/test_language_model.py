import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from modelyard.llm import attention, language_model
from modelyard.llm.attention import (
    Blocks,
    AttentionNetwork,
    ForwardPass,
    NetworkConfig,
    fast_exp,
)
from modelyard.llm.corpus import is_in_fold, read_corpus_table
from modelyard.llm.language_model import (
    encode_texts,
    score_documents,
    train_language_model,
)
from modelyard.llm.reports import language_model_report
from modelyard.llm.word_counts import count_words, score_unigram
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    run_duckdb_query,
    split_on_whitespace,
    sort_rows,
)
from tests.support import index_by_key, to_records

TINY_SHAPE = NetworkConfig(n_rows=12, width=4, n_classes=5, stride=3)
RNG = np.random.default_rng(0)
WEIGHTS = {
    name: RNG.normal(size=w.shape) for name, w in TINY_SHAPE.initial_weights(0).items()
}
START_OFFSETS = np.array([0, 1, 12, 18])
ROWS = RNG.integers(1, 12, 18)
CLASSES = RNG.integers(0, 5, 18)


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def reference_forward_pass(embedding_rows, classes):
    inputs = WEIGHTS["embedding"][[0, *embedding_rows]]
    for position, target in enumerate(classes):
        window_start = (position // TINY_SHAPE.stride - 1) * TINY_SHAPE.stride
        window = np.arange(max(window_start, 0), position + 1)
        bias = WEIGHTS["position"][position % TINY_SHAPE.stride, window - window_start]
        context = (
            softmax(inputs[window] @ (inputs[position] @ WEIGHTS["query"]) + bias)
            @ inputs[window]
        )
        logits = (
            inputs[position] @ WEIGHTS["direct"]
            + context @ WEIGHTS["attended"]
            + WEIGHTS["bias"]
        )
        yield math.log(softmax(logits)[target])


@pytest.mark.parametrize("n_blocks", [1, 2, 100])
def test_batched_forward_pass_matches_causal_reference(n_blocks):
    batches = Blocks.of(ROWS, CLASSES, START_OFFSETS, TINY_SHAPE.stride).batches(
        n_blocks
    )
    network = AttentionNetwork(WEIGHTS, np.exp)
    actual = np.concatenate(
        [ForwardPass(network, batch).log_probabilities() for batch in batches]
    )
    doc_slices = [slice(*bounds) for bounds in zip(START_OFFSETS, START_OFFSETS[1:])]
    assert actual == pytest.approx(
        [p for s in doc_slices for p in reference_forward_pass(ROWS[s], CLASSES[s])]
    )


def test_fast_exp_approximates_exact_exp():
    logits = np.linspace(-30, 30, 100_001, dtype=np.float32)
    assert np.abs(fast_exp(logits.copy()) / np.exp(logits) - 1).max() < 0.03
    blocks = Blocks.of(ROWS, CLASSES, START_OFFSETS, TINY_SHAPE.stride)
    approximate, exact = (
        ForwardPass(AttentionNetwork(WEIGHTS, exp), blocks)
        for exp in (fast_exp, np.exp)
    )
    assert approximate.log_probabilities().sum() == pytest.approx(
        exact.log_probabilities().sum(), 0.01
    )


def test_gradients_match_finite_differences():
    blocks = Blocks.of(ROWS, CLASSES, START_OFFSETS, TINY_SHAPE.stride)
    for name, gradient in (
        ForwardPass(AttentionNetwork(WEIGHTS, np.exp), blocks).gradients().items()
    ):
        step = RNG.normal(size=gradient.shape) * 1e-6
        perturbed_networks = (
            AttentionNetwork(WEIGHTS | {name: WEIGHTS[name] + s}, np.exp)
            for s in (step, -step)
        )
        plus_pass, minus_pass = (
            ForwardPass(network, blocks) for network in perturbed_networks
        )
        loss_delta = (
            minus_pass.log_probabilities().sum() - plus_pass.log_probabilities().sum()
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4), name


def test_micro_batches_match_full_batch(monkeypatch):
    monkeypatch.setattr(attention, "PASS_BLOCKS", 2)
    blocks = Blocks.of(ROWS, CLASSES, START_OFFSETS, TINY_SHAPE.stride)
    network = AttentionNetwork(WEIGHTS, np.exp)
    full_pass = ForwardPass(network, blocks)
    accumulated_gradients = network.gradients(blocks)
    assert network.log_probabilities(blocks) == pytest.approx(
        full_pass.log_probabilities()
    )
    for name, gradient in full_pass.gradients().items():
        assert accumulated_gradients[name] == pytest.approx(gradient), name


@pytest.mark.parametrize("logit", [-1e30, -200, 200, 1e30])
def test_fast_exp_clips_extreme_logits(logit):
    bound = math.exp(math.copysign(attention.MAX_LOGIT, logit))
    assert fast_exp(np.array([logit, 0], np.float32)) / [bound, 1] == pytest.approx(
        1, 0.03
    )


def reference_unigram_score(train_texts, text):
    counts = Counter(
        token
        for train_text in train_texts
        for token in [*split_on_whitespace(train_text), None]
    )
    token_counts = [counts[token] for token in [*split_on_whitespace(text), None]]
    total = counts.total() + len(counts) + 1
    return (
        len(token_counts),
        sum(c > 0 for c in token_counts),
        sum(math.log10((c + 1) / total) for c in token_counts),
    )


@pytest.mark.parametrize("broadcast_words", [0, 20, 10**6])
def test_unigram_scores_match_reference_for_any_broadcast_size(spark, broadcast_words):
    train_texts = [
        generate_text(1, 300, 50),
        generate_text(2, 300, 400),
        None,
        "Éa ÉA éa",
    ]
    rows = make_edge_case_rows(f"ÉA {generate_text(3, 30, 100)}")
    counts = count_words(make_documents_df(spark, train_texts))
    scored_df = score_unigram(
        make_documents_df(spark, rows), counts, broadcast_words
    ).drop("row_key")
    expected = sort_rows(
        (doc_id, *reference_unigram_score(train_texts, text)) for doc_id, text in rows
    )
    for row, expected_row in zip(
        sort_rows(map(tuple, scored_df.collect())), expected, strict=True
    ):
        assert row == pytest.approx(expected_row)


def test_model_learns_context_beyond_previous_word(spark):
    rng = random.Random(0)
    pairs = [("red", "one"), ("blue", "two"), ("green", "six")]

    def make_text(n, match_pairs=True):
        samples = [(rng.choice(pairs), rng.choice(pairs)) for _ in range(n)]
        return " ".join(
            f"{a[0]} and {(a if match_pairs else b)[1]}" for a, b in samples
        )

    docs_df = make_documents_df(spark, [make_text(600) for _ in range(2_500)])
    model = train_language_model(encode_texts(docs_df))
    held_out_df = encode_texts(
        make_documents_df(spark, [make_text(100), make_text(100, False)])
    )
    scores = index_by_key(score_documents(held_out_df, model), "doc_id")
    matched_score, random_score = (
        scores[doc_id]["log10_probability"] for doc_id in (0, 1)
    )
    assert (
        matched_score > -100 * math.log10(3) * 1.5 and random_score < matched_score - 50
    )

    vocab_size = len(model.vocabulary.rows)
    ids = np.column_stack([np.full(vocab_size, 5), np.arange(vocab_size)]).ravel()
    next_token_log_probs = model.log_probabilities(ids, np.arange(vocab_size + 1) * 2)[
        1::2
    ]
    assert np.exp(next_token_log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_model_handles_edge_cases_and_empty_training_set(spark):
    rows = make_edge_case_rows("some words")
    empty_df = encode_texts(make_documents_df(spark, []))
    encoded_df = encode_texts(make_documents_df(spark, rows))
    for train_df in (empty_df, encoded_df):
        model = train_language_model(train_df)
        scores = [
            row["log10_probability"]
            for row in to_records(score_documents(encoded_df, model))
        ]
        assert len(scores) == len(rows) and all(
            -math.inf < score < 0 for score in scores
        )
    assert score_documents(empty_df, model).isEmpty()


def test_report_fits_on_training_split_only(spark, small):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in to_records(run_duckdb_query(small, "FROM documents"))
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    report = index_by_key(language_model_report(spark, small), "doc_id")
    assert {doc_id for doc_id, row in report.items() if row["held_out"]} == held_out_ids
    for doc_id in sorted(held_out_ids)[:5]:
        row = report[doc_id]
        baseline = (row["n_tokens"], row["n_known"], row["base_score"])
        assert baseline == pytest.approx(
            reference_unigram_score(train_texts, texts[doc_id])
        )
        assert row["train_tokens"] == sum(
            len(split_on_whitespace(text)) + 1 for text in train_texts
        )


def test_model_is_partition_invariant_and_outperforms_subword_unigram_baseline(
    spark, medium, monkeypatch
):
    monkeypatch.setattr(language_model, "SHARD_IDS", 60_000)
    docs_df = read_corpus_table(spark, medium, "documents")
    scores = []
    for n_partitions in (211, 4):
        encoded_df = encode_texts(docs_df.repartition(n_partitions))
        model = train_language_model(encoded_df.where(~is_in_fold(7, 2)))
        held_out_df = encoded_df.where(is_in_fold(7, 2))
        scores.append(
            dict(score_documents(held_out_df, model).drop("row_key").collect())
        )
    assert scores[0] == pytest.approx(scores[1], rel=1e-6)

    counts = (
        language_model._count_token_ids(encoded_df.where(~is_in_fold(7, 2)))
        + language_model.UNSEEN_PSEUDOCOUNT
    )
    baseline_weights = {name: 0 * values for name, values in model.weights.items()}
    baseline_weights["bias"] += np.log(np.bincount(model.vocabulary.classes, counts))
    baseline_scores = score_documents(
        held_out_df, replace(model, weights=baseline_weights)
    ).collect()
    assert sum(scores[1].values()) > 0.95 * sum(
        row["log10_probability"] for row in baseline_scores
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows("some words"), []])
def test_report_preserves_edge_case_rows(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    train_texts = [
        text for i, text in rows if i is None or zlib.crc32(str(i).encode()) % 7 != 2
    ]
    report_df = language_model_report(spark, str(tmp_path)).where("score < 0")
    actual = report_df.select("doc_id", "n_tokens", "n_known", "base_score").collect()
    expected = sort_rows(
        (doc_id, *reference_unigram_score(train_texts, text)) for doc_id, text in rows
    )
    for row, expected_row in zip(sort_rows(map(tuple, actual)), expected, strict=True):
        assert row == pytest.approx(expected_row)
