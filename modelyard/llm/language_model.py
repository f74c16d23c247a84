"""Score texts with a causal self-attention language model trained on the whole corpus.

Each text is encoded as the subword ids of its lowercased words, followed by an end-of-sequence
(EOS) token. A full softmax would cost a thousand times as much as the rest of the network, so
tokens are binned by frequency into classes of roughly equal probability mass (Mikolov et al.,
2011). The network predicts the next token's class, and corpus counts give the token's probability
within that class. Their product is a normalized distribution over tokens.

Texts are encoded once and materialized in shared storage. Training runs for one epoch, split into
rounds. Each round's texts are hash-partitioned into fixed-size shards. Every shard trains from the
current weights in hash order, and Spark averages the results as fixed-point integers. The model
therefore depends only on the data, regardless of partitioning or task retries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from modelyard.llm.attention import (
    START_ROW,
    Adam,
    Blocks,
    AttentionNetwork,
    NetworkConfig,
    Weights,
)
from modelyard.llm.batches import (
    map_texts,
    get_string_buffers,
    slice_batches,
    sum_segments,
    make_text_udf,
)
from modelyard.llm.corpus import row_key, materialize
from modelyard.llm.subwords import (
    WORD_TOKENIZER,
    CachingEncoder,
    resolve_tokenizer_path,
)
from modelyard.llm.word_counts import UnigramModel, split_lowercase_words

# Number of hash partitions (the ``share`` column). A round reads one, or several for a small corpus.
N_SHARDS = 8
SHARD_IDS = 1 << 21
FIRST_RATE, LAST_RATE = 0.05, 0.015
WEIGHT_SCALE = 2**24
# The first round uses small batches for more updates; later rounds use larger, less noisy batches.
FIRST_STEP_BLOCKS, STEP_BLOCKS = 512, 2048
UNSEEN_PSEUDOCOUNT = 0.1


@dataclass(frozen=True)
class Vocabulary:
    """The embedding row, class and within-class log probability of each token id, with EOS last."""

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, config: NetworkConfig) -> "Vocabulary":
        """Build a vocabulary where frequent tokens get dedicated rows and classes and rare ones share."""
        smoothed = counts + UNSEEN_PSEUDOCOUNT
        order = np.argsort(-smoothed, kind="stable")
        rank = np.argsort(order)
        n_dedicated = config.n_rows * 3 // 4
        shared_row = n_dedicated + rank % (config.n_rows - n_dedicated - 1)
        rows = START_ROW + 1 + np.where(rank < n_dedicated, rank, shared_row)
        cumulative_mass = np.cumsum(smoothed[order])
        class_ends, n_assigned = [], 0
        for remaining_classes in range(config.n_classes, 1, -1):
            assigned_mass = cumulative_mass[n_assigned - 1] if n_assigned else 0
            target_end = (
                np.searchsorted(
                    cumulative_mass,
                    assigned_mass
                    + (cumulative_mass[-1] - assigned_mass) / remaining_classes,
                )
                + 1
            )
            n_assigned = min(target_end, len(cumulative_mass) - remaining_classes + 1)
            class_ends.append(n_assigned)
        classes = np.searchsorted(class_ends, rank, side="right")
        within_class_log_probs = np.log(
            smoothed / np.bincount(classes, smoothed)[classes]
        )
        downcast_arrays = (
            array.astype(np.min_scalar_type(array.max())) for array in (rows, classes)
        )
        return cls(*downcast_arrays, within_class_log_probs.astype(np.float32))

    def blocks(self, ids: np.ndarray, starts: np.ndarray, stride: int) -> Blocks:
        return Blocks.of(self.rows.take(ids), self.classes.take(ids), starts, stride)


@dataclass(frozen=True)
class EncodedTexts:
    """Tokenized texts. ``table`` has ``row_key``, ``doc_id``, ``share`` and packed ``ids`` ending in EOS."""

    table: DataFrame
    n_ids: int

    def where(self, condition: Column) -> "EncodedTexts":
        return EncodedTexts(self.table.where(condition), self.n_ids)


def _token_id_dtype(n_ids: int) -> np.dtype:
    return np.min_scalar_type(n_ids - 1).newbyteorder("<")


def _unpack_token_ids(packed: pa.Array, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the start offset of each text."""
    content, starts = get_string_buffers(packed)
    return (
        content.view(_token_id_dtype(n_ids)),
        starts // _token_id_dtype(n_ids).itemsize,
    )


def encode_texts(
    docs: DataFrame, tokenizer: str | None = None, baseline: UnigramModel | None = None
) -> EncodedTexts:
    """Tokenize each text once, for both training and scoring. A null text is encoded as EOS only.

    If ``baseline`` is given, its columns are added to the table, reusing the same word split.
    """
    scan_baseline, baseline_columns = (
        (baseline.scan, [UnigramModel.COLUMNS]) if baseline else (lambda words: [], [])
    )
    local_encoder = CachingEncoder(resolve_tokenizer_path(tokenizer, WORD_TOKENIZER))
    broadcast_encoder = local_encoder.broadcast(docs.sparkSession)
    eos_id = local_encoder.tokenizer.get_vocab_size()

    def encode(texts: pa.Array) -> list[pa.Array]:
        words = split_lowercase_words(texts)
        ids, starts = broadcast_encoder.value.encode_words(words)
        ids = np.insert(ids.astype(_token_id_dtype(eos_id + 1)), starts[1:], eos_id)
        offsets = ((starts + np.arange(len(starts))) * ids.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return [
            pa.Array.from_buffers(pa.binary(), len(texts), buffers),
            *scan_baseline(words),
        ]

    texts = docs.select(row_key(), "doc_id", "text")
    schema = ", ".join(["ids binary", *baseline_columns])
    partition_key = pmod(F.hash("row_key"), lit(N_SHARDS))
    encoded = map_texts(texts, encode, schema).withColumn("share", partition_key)
    return EncodedTexts(materialize(encoded, partition_by="share"), eos_id + 1)


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    shape: NetworkConfig
    weights: Weights

    @property
    def n_ids(self) -> int:
        return len(self.vocabulary.rows)

    def log_probabilities(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability given the preceding tokens in its sequence."""
        blocks = self.vocabulary.blocks(ids, starts, self.shape.stride)
        class_log_probs = AttentionNetwork(self.weights).log_probabilities(blocks)
        return class_log_probs + self.vocabulary.log_shares.take(ids)


def _count_token_ids(texts: EncodedTexts) -> np.ndarray:
    """Count the occurrences of each token id, including EOS."""
    n_ids = texts.n_ids

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_ids, np.int64)
        for batch in slice_batches(batches, "ids"):
            totals += np.bincount(
                _unpack_token_ids(batch.column("ids"), n_ids)[0], minlength=n_ids
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = texts.table.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    return np.bincount(ids.to_numpy(), totals.to_numpy(), n_ids)


def _train_round(
    shards: DataFrame,
    n_shards: int,
    model: LanguageModel,
    learning_rate: float,
    blocks_per_step: int,
) -> Weights:
    """Train each shard independently from the weights of ``model`` and return the averaged weights."""

    def train_shard(shard: pa.Table) -> pa.Table:
        optimiser = Adam(model.weights, learning_rate)
        for batch in slice_batches(
            shard.sort_by("order").combine_chunks().to_batches(), "ids"
        ):
            ids, starts = _unpack_token_ids(batch["ids"], model.n_ids)
            blocks = model.vocabulary.blocks(ids, starts, model.shape.stride)
            for minibatch in blocks.batches(blocks_per_step):
                optimiser.step(AttentionNetwork(optimiser.weights).gradients(minibatch))
        flat_weights = np.concatenate(
            [values.ravel() for values in optimiser.weights.values()]
        )
        fixed_point_weights = np.rint(flat_weights * WEIGHT_SCALE).astype(np.int64)
        return pa.table(
            {"place": np.arange(len(flat_weights)), "units": fixed_point_weights}
        )

    n_tasks = min(n_shards, 2 * shards.sparkSession.sparkContext.defaultParallelism)
    repartitioned = shards.select("shard", "order", "ids").repartitionById(
        n_tasks, "shard"
    )
    shard_weights = repartitioned.groupBy("shard").applyInArrow(
        train_shard, "place long, units long"
    )
    mean = (F.sum("units") / count("*") / WEIGHT_SCALE).alias("mean")
    flat_weights = (
        shard_weights.groupBy("place")
        .agg(mean)
        .toArrow()
        .sort_by("place")["mean"]
        .to_numpy()
    )
    if not len(flat_weights):
        return model.weights
    parts = np.split(
        flat_weights.astype(np.float32),
        np.cumsum([v.size for v in model.weights.values()]),
    )
    named_parts = zip(model.weights.items(), parts)
    return {
        name: part.reshape(previous.shape) for (name, previous), part in named_parts
    }


def train_language_model(
    texts: EncodedTexts, config: NetworkConfig = NetworkConfig(), seed: int = 0
) -> LanguageModel:
    """Train a language model on all of ``texts``, including duplicate rows.

    If ``texts`` is empty, the model's distribution over tokens is approximately uniform.
    """
    token_counts = _count_token_ids(texts)
    vocabulary = Vocabulary.from_counts(token_counts, config)
    weights = config.initial_weights(seed)
    class_counts = np.bincount(vocabulary.classes, token_counts + UNSEEN_PSEUDOCOUNT)
    weights["bias"] += np.log(class_counts / class_counts.sum())

    total_shards = max(1, math.ceil(token_counts.sum() / SHARD_IDS))
    n_rounds = min(N_SHARDS, 1 << (total_shards - 1).bit_length())
    n_shards = math.ceil(total_shards / n_rounds)
    sort_key = xxhash64("row_key", lit(seed))
    shard = pmod(sort_key, lit(n_shards)).cast("int")
    table = texts.table.withColumns({"order": sort_key, "shard": shard})
    rounds = [
        table.where(col("share") % n_rounds == round_index)
        for round_index in range(n_rounds)
    ]
    if n_shards > 1:
        # Warm up on one shard: weights that diverge from a random initialization cannot be averaged.
        rounds[:1] = rounds[0].where("shard = 0"), rounds[0].where("shard > 0")
    blocks_per_step = FIRST_STEP_BLOCKS
    for shards, learning_rate in zip(
        rounds, np.geomspace(FIRST_RATE, LAST_RATE, len(rounds)).tolist()
    ):
        model = LanguageModel(vocabulary, config, weights)
        weights = _train_round(shards, n_shards, model, learning_rate, blocks_per_step)
        blocks_per_step = STEP_BLOCKS
    return LanguageModel(vocabulary, config, weights)


def log10_probability(texts: EncodedTexts, model: LanguageModel) -> Column:
    """Return a column with the log10 probability of each row's token sequence.

    ``texts`` must be encoded with the tokenizer that the model was trained with.
    """
    if texts.n_ids != model.n_ids:
        raise ValueError(
            f"The texts have {texts.n_ids} ids, but the model knows {model.n_ids}."
        )

    def score_batch(packed: pa.Array) -> pa.Array:
        ids, starts = _unpack_token_ids(packed, model.n_ids)
        return pa.array(
            sum_segments(model.log_probabilities(ids, starts), starts) / np.log(10)
        )

    return make_text_udf(texts.table.sparkSession, score_batch, "double")("ids")


def score_documents(texts: EncodedTexts, model: LanguageModel) -> DataFrame:
    """Return ``row_key``, ``doc_id`` and the ``log10_probability`` of each text's token sequence.

    An empty text is scored on its EOS token alone.
    """
    score = log10_probability(texts, model).alias("log10_probability")
    return texts.table.select("row_key", "doc_id", score)
