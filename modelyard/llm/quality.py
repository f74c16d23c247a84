"""A weakly supervised text quality classifier that needs no ground-truth labels.

Heuristic labeling functions vote on every document. Expectation-maximisation estimates the accuracy
of each one from their agreement (Dawid and Skene, 1979). The posterior of each vote pattern then
provides soft labels for a sample, on which a linear scorer over hashed features is trained. The
scorer also classifies the documents on which the labeling functions abstain or conflict.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from modelyard.llm.batches import (
    Words,
    hash_strings,
    make_list_array,
    map_texts,
    combine_hashes,
    get_string_buffers,
    release_memory,
    lengths_to_offsets,
    sum_segments,
    make_text_udf,
)
from modelyard.llm.logistic import fit_logistic, sigmoid

SAMPLE_SIZE = 12_000
QUALITY_THRESHOLD = 0.5

BAD, ABSTAIN, GOOD = range(3)
PUNCTUATION = b".,;:!?'\"()-"
LOOKBACK_WINDOW = 8
N_BUCKETS = 1024


@dataclass(frozen=True)
class LabelingFunction:
    """A threshold rule on the text ratio named by ``share``.

    Votes bad above ``bad_above`` and good below ``good_below``. Abstains in between, and on texts
    with fewer than ``min_words`` words.
    """

    share: str
    good_below: float
    bad_above: float
    min_words: int = 1


# Several labeling functions cover each common defect, because accuracy is estimated from agreement.
# The later ones never vote good, because most low-quality text lacks their particular defect too.
LABELING_FUNCTIONS = (
    LabelingFunction("symbol_bytes", 0.03, 0.10),
    LabelingFunction("sign_bytes", 0.12, 0.22, min_words=8),
    LabelingFunction("decorated_words", 0.08, 0.25),
    LabelingFunction("bare_signs", 0.12, 0.28, min_words=4),
    LabelingFunction("capital_words", 0.20, 0.50, min_words=3),
    LabelingFunction("other_than_plain_words", 0.45, 0.62, min_words=12),
    LabelingFunction("other_than_short_words", 0.85, 0.96, min_words=25),
    LabelingFunction("stuttered_words", 0.10, 0.30, min_words=5),
    LabelingFunction("recent_words", 0.25, 0.42, min_words=8),
    LabelingFunction("recent_pairs", 0.05, 0.25, min_words=8),
    LabelingFunction("even_lengths", 0.25, 0.42, min_words=12),
    LabelingFunction("repeated_2_words", 0.0, 0.80, min_words=20),
    LabelingFunction("repeated_4_words", 0.0, 0.70, min_words=20),
    LabelingFunction("repeated_8_words", 0.0, 0.65, min_words=20),
    LabelingFunction("repeated_16_words", 0.0, 0.60, min_words=20),
    LabelingFunction("numeric_words", 0.0, 0.60, min_words=20),
    LabelingFunction("digit_bytes", 0.0, 0.50, min_words=20),
    LabelingFunction("other_than_letter_bytes", 0.0, 0.60, min_words=20),
    LabelingFunction("words_without_vowels", 0.0, 0.50, min_words=12),
    LabelingFunction("consonant_bytes", 0.0, 0.78, min_words=20),
    LabelingFunction("consonant_run_words", 0.0, 0.50, min_words=20),
)


def _build_byte_lookup(*byte_groups: bytes | range) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for group in byte_groups:
        table[list(group)] = 1
    return table


# Every non-ASCII character counts as one letter, identified by its UTF-8 lead byte.
_LETTER = _build_byte_lookup(range(65, 91), range(97, 123), range(192, 256))
_LOWER = _build_byte_lookup(range(97, 123))
_UPPER = _build_byte_lookup(range(65, 91))
_DIGIT = _build_byte_lookup(b"0123456789")
_CONSONANT = (_LOWER | _UPPER) - _build_byte_lookup(b"aeiouyAEIOUY")
_PUNCTUATION_MARK = _build_byte_lookup(PUNCTUATION)
_SYMBOL = _build_byte_lookup(range(128)) - (
    _LOWER | _UPPER | _DIGIT | _PUNCTUATION_MARK
)


class _TextFeatures:
    """Word-level features of a batch of texts, used by the labeling functions and the scorer."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.of(texts)
        data, offsets = get_string_buffers(words.spellings)
        letters, consonants, lower, upper, digits, punct, symbols = (
            sum_segments(table[data], offsets).astype(np.int64)
            for table in (
                _LETTER,
                _CONSONANT,
                _LOWER,
                _UPPER,
                _DIGIT,
                _PUNCTUATION_MARK,
                _SYMBOL,
            )
        )
        non_letters = digits + punct + symbols
        # Ignore punctuation and symbols in words with digits, such as numbers, addresses and keys.
        punct, symbols = (np.where(digits > 0, 0, count) for count in (punct, symbols))
        self.n_bytes = np.diff(offsets)
        self.n_others = punct + symbols
        self.byte_counts = {
            "symbol_bytes": symbols,
            "sign_bytes": self.n_others,
            "digit_bytes": digits,
            "other_than_letter_bytes": non_letters,
            "consonant_bytes": consonants,
        }
        consonant_run = pc.match_substring_regex(
            words.spellings, "(?i)[b-df-hj-np-tv-xz]{5}"
        )
        is_all_caps = (upper > 1) & (lower == 0)
        is_symbol_only = letters + digits == 0
        self.kinds = {
            "decorated_words": (symbols > 0) | (punct > 1),
            "bare_signs": is_symbol_only,
            "capital_words": is_all_caps,
            "other_than_plain_words": (self.n_others > 0) | is_all_caps,
            "other_than_short_words": (letters == 0) | (letters > 3),
            "numeric_words": digits > letters,
            "words_without_vowels": letters == consonants,
            "consonant_run_words": np.asarray(consonant_run, bool),
        }
        case = np.where(is_all_caps, 2, upper > 0)
        length_bin = np.searchsorted([1, 4, 9, 20], letters, side="right")
        parts = (
            case,
            length_bin,
            digits > 0,
            np.minimum(punct, 2),
            np.minimum(symbols, 2),
        )
        self.shape = np.ravel_multi_index(parts, (3, 5, 2, 3, 3)).astype(np.uint64)[
            words.index
        ]

        self.has_previous = np.arange(len(words.index)) > words.starts[words.text]
        self.repeat_distance = np.zeros(len(words.index), np.uint8)
        self.is_recent_pair = np.zeros(len(words.index), bool)
        word_keys = words.text << 32 | words.index
        for distance in range(LOOKBACK_WINDOW, 0, -1):
            is_repeat = word_keys[distance:] == word_keys[:-distance]
            self.repeat_distance[distance:][is_repeat] = distance
            self.is_recent_pair[distance + 1 :] |= is_repeat[1:] & is_repeat[:-1]

    @cached_property
    def shares(self) -> dict[str, np.ndarray]:
        words = self.words
        word_flags = {name: flag[words.index] for name, flag in self.kinds.items()} | {
            "stuttered_words": self.repeat_distance == 1,
            "recent_words": self.repeat_distance > 0,
            "recent_pairs": self.is_recent_pair,
            "even_lengths": self._repeats_length(),
        }
        totals = {
            name: words.total(flag) for name, flag in word_flags.items()
        } | self._repeats()
        n_words = np.maximum(words.lengths, 1)
        n_bytes = np.maximum(words.total(self.n_bytes[words.index]), 1)
        return {name: total / n_words for name, total in totals.items()} | {
            name: words.total(n[words.index]) / n_bytes
            for name, n in self.byte_counts.items()
        }

    def _repeats(self) -> dict[str, np.ndarray]:
        """Count the word n-grams (n = 2, 4, 8, 16) that occurred earlier in the same text."""
        words, repeats = self.words, {}
        hashes = words.hashes[words.index]
        text_keys = words.text.astype(np.uint64) << np.uint64(48)
        for half_n in (1, 2, 4, 8):
            hashes = combine_hashes(hashes[:-half_n], hashes[half_n:])
            prefix = text_keys[: len(hashes)]
            keys = np.sort(
                (prefix | hashes >> np.uint64(16))[
                    prefix == text_keys[2 * half_n - 1 :]
                ]
            )
            repeat_text_idx = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(48)
            counts = np.bincount(
                repeat_text_idx.view(np.int64), minlength=len(words.lengths)
            )
            repeats[f"repeated_{2 * half_n}_words"] = counts
        return repeats

    def _repeats_length(self) -> np.ndarray:
        """Flag words with the same byte length as the word two back, as in lists and tables."""
        size = self.n_bytes[self.words.index]
        return (
            (size == np.roll(size, 2))
            & self.has_previous
            & np.roll(self.has_previous, 1)
        )

    @cached_property
    def ballots(self) -> np.ndarray:
        """The vote matrix, with one row per labeling function and one column per text."""
        rows = []
        for lf in LABELING_FUNCTIONS:
            ratio = self.shares[lf.share]
            conditions = [ratio > lf.bad_above, ratio < lf.good_below]
            vote = np.select(conditions, [BAD, GOOD], ABSTAIN)
            rows.append(np.where(self.words.lengths < lf.min_words, ABSTAIN, vote))
        return np.array(rows)

    def votes(self) -> np.ndarray:
        """Encode each text's votes as a base-3 integer, with one digit per labeling function."""
        return np.ravel_multi_index(self.ballots, (3,) * len(LABELING_FUNCTIONS))

    def features(self) -> np.ndarray:
        """Return one feature row per text: the fraction of its words in each hash bucket.

        The last buckets hold the labeling functions' ratios and the number of bad votes. That
        count helps the scorer generalise to kinds of low-quality text that are absent from the
        training corpus.
        """
        words = self.words
        previous_shape = np.where(
            self.has_previous, np.roll(self.shape, 1), np.uint64(1 << 20)
        )
        repetition = (self.repeat_distance * 2 + self.is_recent_pair).astype(np.uint64)
        feature_groups = (
            hash_strings(pc.ascii_lower(words.spellings))[words.index],
            self.shape,
            previous_shape << np.uint64(32) | self.shape,
            repetition,
        )
        # Each group has its own buckets, so a frequent word never collides with a word shape.
        width = (N_BUCKETS - len(LABELING_FUNCTIONS) - 1) // len(feature_groups)
        counts = []
        for group in feature_groups:
            bucket = (combine_hashes(group, np.uint64(1)) % np.uint64(width)).astype(
                np.int64
            )
            flat_counts = np.bincount(
                words.text * width + bucket, minlength=len(words.lengths) * width
            )
            counts.append(flat_counts.reshape(-1, width))
        # Smooth the denominator, because very short texts provide only weak evidence.
        features = np.zeros((len(words.lengths), N_BUCKETS), np.float32)
        features[:, : width * len(feature_groups)] = np.hstack(counts) / (
            words.lengths[:, None] + 3
        )
        lf_features = [*self.shares.values(), (self.ballots == BAD).sum(axis=0)]
        features[:, -len(lf_features) :] = np.column_stack(lf_features)
        return features


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: ``vote_rates[is_good, lf, vote]`` is P(vote | class) for a function."""

    good_share: float
    vote_rates: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for each vote pattern."""
        log_ratios = np.log(self.vote_rates[1] / self.vote_rates[0])
        # Ignore abstentions: they mostly signal a short text, which every function would recount.
        log_ratios[:, ABSTAIN] = 0
        prior = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior + np.einsum("plv,lv->p", _one_hot_encode(patterns), log_ratios)
        )

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labeling function, excluding abstentions."""
        joint = (
            self.vote_rates
            * np.array([1 - self.good_share, self.good_share])[:, None, None]
        )
        correct = joint[0, :, BAD] + joint[1, :, GOOD]
        coverage = joint[:, :, [BAD, GOOD]].sum(axis=(0, 2))
        return {
            lf.share: float(accuracy)
            for lf, accuracy in zip(LABELING_FUNCTIONS, correct / coverage)
        }


def _one_hot_encode(patterns: np.ndarray) -> np.ndarray:
    votes = np.column_stack(np.unravel_index(patterns, (3,) * len(LABELING_FUNCTIONS)))
    return votes[:, :, None] == np.arange(3)


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, n_steps: int = 50
) -> LabelModel:
    """Fit the label model by expectation-maximisation over vote pattern counts.

    Texts with at least two bad votes are initialised as bad. A prior weighted at 1% of the corpus
    assumes that labeling functions are better than chance, which keeps the two classes
    identifiable even if one of them does not occur.
    """
    votes = _one_hot_encode(patterns)
    weights = counts / max(counts.sum(), 1)
    prior = 0.005 * np.array([[0.45, 0.2, 0.35], [0.02, 0.2, 0.78]])[:, None, :]
    p_good = (votes[:, :, BAD].sum(axis=1) < 2).astype(float)
    for _ in range(n_steps):
        mass = (
            np.einsum("cp,plv->clv", np.stack([1 - p_good, p_good]) * weights, votes)
            + prior
        )
        class_mass = mass.sum(axis=2, keepdims=True)
        model = LabelModel(
            float(class_mass[1].sum() / class_mass.sum()), mass / class_mass
        )
        p_good = model.posterior(patterns)
    return model


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    coefficients: np.ndarray
    intercept: float

    def scorer(self, spark: SparkSession) -> Callable[[Column | str], Column]:
        """Return a UDF for the probability that a text is good. Texts without words score 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            extractor = _TextFeatures(texts)
            score = sigmoid(
                (extractor.features() * self.coefficients).sum(axis=1) + self.intercept
            )
            return pa.array(np.where(extractor.words.lengths > 0, score, 0.0))

        return make_text_udf(spark, score_batch, "double")


def _compute_votes(texts: pa.Array) -> list[pa.Array]:
    return [pa.array(_TextFeatures(texts).votes())]


def _extract_votes_and_features(texts: pa.Array) -> list[pa.Array]:
    """Return the vote patterns and sparse features (non-zero bucket indices and their values)."""
    extractor = _TextFeatures(texts)
    features = extractor.features()
    text_idx, bucket = np.nonzero(features)
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    buckets = bucket.astype(np.int16)
    values = features[text_idx, bucket]
    return [
        pa.array(extractor.votes()),
        make_list_array(offsets, buckets),
        make_list_array(offsets, values),
    ]


def _fit_scorer(sample: pa.Table, label_model: LabelModel) -> tuple[np.ndarray, float]:
    features = np.zeros((len(sample), N_BUCKETS), np.float32)
    row_offset = 0
    for batch in sample.to_batches(max_chunksize=N_BUCKETS):
        text_idx = pc.list_parent_indices(batch["buckets"]).to_numpy()
        bucket, value = (
            batch[name].flatten().to_numpy() for name in ("buckets", "values")
        )
        features[row_offset + text_idx, bucket] = value
        row_offset += len(batch)
    return fit_logistic(
        features, label_model.posterior(sample["votes"].to_numpy()), penalty=0.02
    )


def train_quality_model(
    docs: DataFrame, sample_size: int = SAMPLE_SIZE
) -> QualityModel:
    """Fit the label model on all of ``docs``, and the scorer on at most ``sample_size`` rows.

    Sampling is hash-based, so it does not depend on row order or partitioning. Texts without words
    are excluded from both steps. If none remain, the model scores every text with words as 0.5.
    """
    docs = docs.where(col("text").rlike(r"\S"))
    votes_df = map_texts(docs.select("text"), _compute_votes, "votes long")
    pattern_counts = votes_df.groupBy("votes").count().toArrow().sort_by("votes")
    patterns, counts = (pattern_counts[name].to_numpy() for name in ("votes", "count"))
    label_model = fit_label_model(patterns, counts)

    # Extract features only for sample candidates; the limit enforces the exact upper bound.
    sample_key = xxhash64("doc_id", "text") / 2.0**64 + 0.5
    candidates_df = docs.select(sample_key.alias("draw"), "text")
    candidates_df = candidates_df.where(
        col("draw") <= sample_size / max(int(counts.sum()), 1)
    )
    features_df = map_texts(
        candidates_df,
        _extract_votes_and_features,
        "votes long, buckets array<short>, values array<float>",
    )
    sample_df = features_df.distinct().orderBy("draw").limit(sample_size)
    model = QualityModel(label_model, *_fit_scorer(sample_df.toArrow(), label_model))
    release_memory()
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and a ``keep`` flag for each document."""
    scored_df = docs.select(
        "doc_id", model.scorer(docs.sparkSession)("text").alias("score")
    )
    return scored_df.withColumn("keep", col("score") >= threshold)


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows of ``docs`` that score at least ``threshold``. Texts without words score 0."""
    return docs.where(model.scorer(docs.sparkSession)("text") >= threshold)
