"""Toxicity classification using the likelihood ratio of two Kneser-Ney language models.

One model is trained on toxic documents and the other on non-toxic ones. Each backs off from bigrams
to its own continuation counts, and then to counts shared by both models, so an expression that is
merely rare has a similar probability under either. A text is scored by its per-word log-likelihood
ratio between the toxic and non-toxic models.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from modelyard.llm.batches import (
    Words,
    find,
    hash_strings,
    make_list_array,
    map_texts,
    combine_hashes,
    lengths_to_offsets,
    sum_segments,
    ship_package,
    make_text_udf,
)
from modelyard.llm.logistic import fit_logistic, sigmoid
from modelyard.session import checkpoint_dataframe

MAX_DOCUMENTS = 4_000
MAX_WORDS = 2_000_000

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»¿¡“”„‘’…"
START_TOKEN_HASH = np.uint64(0)
WORD_DISCOUNT = 0.9
N_FOLDS = 4
# A log-likelihood ratio of only a few nats may be due to chance. The threshold is selected from
# these candidates by cross-validation on the training labels.
EVIDENCE_THRESHOLDS = (1.0, 2.0, 3.0, 4.0, 5.0, 6.0)


@dataclass(frozen=True)
class _Texts:
    """Texts as word hashes, computed after lowercasing and stripping surrounding punctuation."""

    words: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Texts":
        words = Words.of(texts)
        normalised = pc.utf8_trim(pc.utf8_lower(words.spellings), PUNCTUATION)
        is_word = (pc.binary_length(normalised).to_numpy() > 0)[words.index]
        return cls(
            hash_strings(normalised)[words.index[is_word]],
            lengths_to_offsets(is_word)[words.starts],
        )

    def pick(self, mask: np.ndarray) -> "_Texts":
        lengths = np.diff(self.starts)
        return _Texts(
            self.words[np.repeat(mask, lengths)], lengths_to_offsets(lengths[mask])
        )

    def previous(self) -> np.ndarray:
        prev_words = np.roll(self.words, 1)
        prev_words[self.starts[:-1][np.diff(self.starts) > 0]] = START_TOKEN_HASH
        return prev_words


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in arbitrary order and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


@dataclass(frozen=True)
class _ClassCounts:
    """N-gram counts for one class. Bigrams count once per document so no document dominates.

    The bigram discount is 1, so only bigrams that occur in at least two documents are stored.
    """

    pairs: np.ndarray
    pair_counts: np.ndarray
    contexts: np.ndarray
    context_totals_and_types: np.ndarray
    words: np.ndarray
    continuations: np.ndarray

    @classmethod
    def of(cls, texts: _Texts) -> "_ClassCounts":
        prev_words = texts.previous()
        lengths = np.diff(texts.starts)
        doc_idx = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
        bigram_hashes = combine_hashes(prev_words, texts.words)
        dedup_idx = np.unique(
            combine_hashes(bigram_hashes, doc_idx), return_index=True
        )[1]
        bigrams, first_idx, counts = np.unique(
            bigram_hashes[dedup_idx], return_index=True, return_counts=True
        )
        contexts, context_idx = np.unique(
            prev_words[dedup_idx[first_idx]], return_inverse=True
        )
        words, continuations = np.unique(
            texts.words[dedup_idx[first_idx]], return_counts=True
        )
        context_stats = np.column_stack(
            [np.bincount(context_idx, counts), np.bincount(context_idx)]
        )
        keep_mask = counts > 1
        return cls(
            bigrams[keep_mask],
            counts[keep_mask] - 1,
            contexts,
            context_stats,
            words,
            continuations,
        )

    def word_probability(
        self, words: np.ndarray, backoff_probs: np.ndarray
    ) -> np.ndarray:
        if not len(self.words):
            return backoff_probs
        discounted_counts = np.maximum(
            find(self.words, self.continuations, words) - WORD_DISCOUNT, 0
        )
        return (
            discounted_counts + WORD_DISCOUNT * len(self.words) * backoff_probs
        ) / self.continuations.sum()


@dataclass(frozen=True)
class LanguageModels:
    """The non-toxic and toxic language models, plus the number of classes each word occurs in."""

    classes: tuple[_ClassCounts, _ClassCounts]
    shared_words: np.ndarray
    shared_counts: np.ndarray

    @classmethod
    def fit(cls, texts: _Texts, is_toxic: np.ndarray) -> "LanguageModels":
        classes = (
            _ClassCounts.of(texts.pick(~is_toxic)),
            _ClassCounts.of(texts.pick(is_toxic)),
        )
        words = np.concatenate([counts.words for counts in classes])
        return cls(classes, *np.unique(words, return_counts=True))

    def probabilities(self, prev_words: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by ``[is_toxic, order, word]``; order 0 is unigram, 1 bigram.

        All out-of-vocabulary words are treated as a single extra vocabulary entry.
        """
        vocabulary, vocab_idx = _factorize(np.concatenate([prev_words, words]))
        context_idx, word_idx = np.split(vocab_idx, 2)
        bigrams, bigram_idx = _factorize(combine_hashes(prev_words, words))
        backoff_probs = find(self.shared_words, self.shared_counts, vocabulary) + 1.0
        backoff_probs /= self.shared_counts.sum() + len(self.shared_words) + 1
        result = np.empty((2, 2, len(words)))
        for counts, (unigram_probs, bigram_probs) in zip(self.classes, result):
            unigram_probs[:] = counts.word_probability(vocabulary, backoff_probs)[
                word_idx
            ]
            context_stats = find(
                counts.contexts, counts.context_totals_and_types, vocabulary
            )
            totals, n_types = np.maximum(context_stats, 1).T
            discounted_counts = find(counts.pairs, counts.pair_counts, bigrams)[
                bigram_idx
            ]
            bigram_probs[:] = (
                discounted_counts + n_types[context_idx] * unigram_probs
            ) / totals[context_idx]
        return result

    def evidence(self, texts: _Texts, thresholds: Sequence[float]) -> np.ndarray:
        """Return features per text: the per-word log-likelihood ratio and its excess over each threshold.

        Benign words have small ratios but are so numerous that their noise would mask a few slurs.
        A word exceeds a threshold only if both its unigram and bigram ratios do, which a passage
        shared between documents cannot cause on its own.
        """
        non_toxic_probs, toxic_probs = self.probabilities(texts.previous(), texts.words)
        log_ratios = np.log(toxic_probs / non_toxic_probs)
        min_log_ratios = log_ratios.min(axis=0)
        smoothed_lengths = (
            np.diff(texts.starts) + 10.0
        )  # Short texts provide weak evidence.
        excess_sums = (
            sum_segments(np.maximum(min_log_ratios - threshold, 0), texts.starts)
            for threshold in thresholds
        )
        mean_log_ratio = sum_segments(log_ratios[1], texts.starts) / smoothed_lengths
        return (
            np.column_stack(
                [
                    mean_log_ratio,
                    *(np.sqrt(excess / smoothed_lengths) for excess in excess_sums),
                ]
            )
            * 10
        )


@dataclass(frozen=True)
class ToxicityModel:
    models: LanguageModels
    clear_level: float
    coefficients: np.ndarray
    intercept: float

    def scorer(self, spark: SparkSession) -> Callable[[Column | str], Column]:
        """Return a UDF that computes the probability that a text is toxic."""
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            features = model.models.evidence(_Texts.of(texts), [model.clear_level])
            return pa.array(
                sigmoid((features * model.coefficients).sum(axis=1) + model.intercept)
            )

        return make_text_udf(spark, score_batch, "double")


def _tokenize_and_hash(texts: pa.Array) -> list[pa.Array]:
    hashed = _Texts.of(texts)
    return [make_list_array(hashed.starts, hashed.words.view(np.int64))]


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_words: int
) -> pa.Table:
    """Sample ``toxic`` and ``words`` for distinct texts, applying both limits to each class."""
    sample_key = xxhash64("doc_id").alias("draw")
    non_toxic, toxic = (
        labels.where(col("toxic") == label)
        .select("*", sample_key)
        .orderBy("draw")
        .limit(max_documents)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(non_toxic.unionByName(toxic)), "doc_id"
    )
    hashed = map_texts(
        texts.select("toxic", "draw", "text"), _tokenize_and_hash, "words array<long>"
    )
    deduplicated = hashed.groupBy("words").agg(
        F.max("toxic").alias("toxic"), F.min("draw").alias("draw")
    )
    cumulative_words = F.sum(size("words")).over(
        Window.partitionBy("toxic").orderBy("draw", "words")
    )
    eligible = deduplicated.where(size("words") <= max_words).withColumn(
        "so_far", cumulative_words
    )
    sample = eligible.where(col("so_far") <= max_words).toArrow()
    return sample.sort_by([("toxic", "ascending"), ("so_far", "ascending")])


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative coefficients.

    Without this constraint, noise could cause evidence of toxicity to lower the score.
    """
    active_mask = np.ones(features.shape[1], bool)
    while True:
        coefficients, intercept = fit_logistic(
            features * active_mask, is_toxic, 0.05, weights
        )
        if not (coefficients[active_mask] < 0).any():
            return coefficients * active_mask, intercept
        active_mask &= coefficients >= 0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_words: int = MAX_WORDS,
) -> ToxicityModel:
    """Fit both language models on a sample of at most ``max_documents`` and ``max_words`` per class.

    ``labels`` has columns ``doc_id`` and ``toxic``. Null ids and labels other than 0 or 1 are
    ignored, and a document or text with conflicting labels is treated as toxic. Likelihood ratios
    are calibrated to probabilities by logistic regression on held-out texts, weighted to match the
    class distribution of the labels. With no labels, every text scores 0.5. If one class is
    missing, scores are biased towards the other.
    """
    valid_labels = labels.where(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = checkpoint_dataframe(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    label_counts = dict(valid_labels.groupBy("toxic").count().collect())
    sample = _sample_training_data(docs, valid_labels, max_documents, max_words)
    lengths = pc.list_value_length(sample["words"]).to_numpy()
    texts = _Texts(
        pc.list_flatten(sample["words"]).to_numpy().view(np.uint64),
        lengths_to_offsets(lengths),
    )
    is_toxic = sample["toxic"].to_numpy() == 1

    features = np.zeros((len(is_toxic), 1 + len(EVIDENCE_THRESHOLDS)))
    for fold in range(N_FOLDS):
        is_held_out = np.arange(len(is_toxic)) % N_FOLDS == fold
        models = LanguageModels.fit(texts.pick(~is_held_out), is_toxic[~is_held_out])
        features[is_held_out] = models.evidence(
            texts.pick(is_held_out), EVIDENCE_THRESHOLDS
        )
    class_sizes = np.array([label_counts.get(label, 0) for label in (0, 1)])
    class_priors = class_sizes / max(class_sizes.sum(), 1)
    class_weights = (
        class_priors * len(is_toxic) / np.maximum(np.bincount(is_toxic, minlength=2), 1)
    )
    weights = class_weights[is_toxic.astype(int)]
    candidates = []
    for column, threshold in enumerate(EVIDENCE_THRESHOLDS, 1):
        coefficients, intercept = _calibrate(
            features[:, [0, column]], is_toxic, weights
        )
        logits = features[:, [0, column]] @ coefficients + intercept
        log_loss = weights @ (np.logaddexp(0, logits) - is_toxic * logits)
        candidates.append((log_loss, threshold, coefficients, intercept))
    return ToxicityModel(LanguageModels.fit(texts, is_toxic), *min(candidates)[1:])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id`` and a toxicity ``score`` from 0 to 1, based only on its text.

    A text with no words has all-zero features, so its score is determined by the intercept.
    """
    return docs.select("doc_id", model.scorer(docs.sparkSession)("text").alias("score"))
