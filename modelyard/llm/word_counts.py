"""Corpus word counts and the add-one smoothed unigram model used as a baseline."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, log10, log2, zeroifnull

from modelyard.llm.batches import (
    Words,
    find,
    hash_words,
    make_list_array,
    map_texts,
    slice_batches,
    ship_package,
)
from modelyard.llm.corpus import row_key
from modelyard.operators.rows import BROADCAST_THRESHOLD_BYTES, join_skewed_lookup
from modelyard.session import checkpoint_dataframe

# The most words that fit within the broadcast threshold, at 16 bytes per word.
MAX_BROADCAST_WORDS = BROADCAST_THRESHOLD_BYTES // 16
SLICES_PER_MERGE = 12


def split_lowercase_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts))


@dataclass(frozen=True)
class WordCounts:
    """Corpus word counts. ``table`` holds each word's 64-bit ``hash`` and ``count``.

    The table stays distributed.
    """

    table: DataFrame
    n_texts: int
    n_words: int
    n_distinct: int

    @property
    def n_tokens(self) -> int:
        """The number of words plus one end-of-text token per text."""
        return self.n_words + self.n_texts


def _count_words_in_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_lowercase_words(batch.column("text"))
    counts = np.bincount(words.index, minlength=len(words.spellings))
    return pa.record_batch({"word": words.spellings, "count": counts})


def _collect_most_frequent(counts: WordCounts, max_words: int) -> list[np.ndarray]:
    """Collect the hashes and counts of up to ``max_words`` frequent words, sorted by hash.

    The frequency cutoff is a power of two, which avoids sorting the whole vocabulary in one task.
    """
    bucket_sizes = (
        counts.table.groupBy(floor(log2("count")).alias("power")).count().collect()
    )
    excluded_powers = (
        power
        for power, _ in bucket_sizes
        if sum(n for p, n in bucket_sizes if p >= power) > max_words
    )
    frequent_df = counts.table.where(
        floor(log2("count")) > max(excluded_powers, default=-1)
    )
    return [
        column.to_numpy()
        for column in frequent_df.select("hash", "count").toArrow().sort_by("hash")
    ]


def count_words(docs: DataFrame) -> WordCounts:
    """Count words across all texts, splitting on ASCII whitespace and lowercasing ASCII letters."""
    ship_package(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_counts in batched(
            map(_count_words_in_slice, slice_batches(batches)), SLICES_PER_MERGE
        ):
            words, counts = pa.concat_batches(slice_counts).columns
            encoded = words.dictionary_encode()
            totals = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(
                np.int64
            )
            hashes = hash_words(encoded.dictionary).view(np.int64)
            yield pa.record_batch({"hash": hashes, "count": totals})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "hash long, count long"
    )
    # Tasks have already pre-aggregated, so repartition first to skip Spark's map-side aggregation.
    by_word = partial_counts.repartition("hash").groupBy("hash")
    table = checkpoint_dataframe(by_word.agg(F.sum("count").alias("count")))
    n_words, n_distinct = table.agg(F.sum("count"), count("*")).first()
    return WordCounts(table, docs.count(), n_words or 0, n_distinct)


class UnigramModel:
    """An add-one smoothed unigram model over ``WordCounts`` that can share a scan of the texts.

    A text's tokens are its words plus an end-of-text token. A token seen ``c`` times among ``N``
    tokens, ``V`` of them distinct, has probability ``(c + 1) / (N + V + 1)`` and is known if
    ``c > 0``. Up to ``max_broadcast_words`` frequent words are looked up during the scan and the
    rest through a join, so results are exact for any vocabulary size, barring hash collisions.
    """

    COLUMNS = "n_words long, n_rare long, frequent_logs double, rare array<long>"

    def __init__(
        self, counts: WordCounts, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ):
        self._counts = counts
        sc = counts.table.sparkSession.sparkContext
        frequent = sc.broadcast(_collect_most_frequent(counts, max_broadcast_words))
        self.scan = partial(_lookup_frequent_words, frequent)

    def scores(self, scanned_df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Score each scanned document.

        ``scanned_df`` must be materialized, with ``row_key`` and the ``COLUMNS`` from ``scan``.
        Returns ``row_key``, ``doc_id``, ``n_tokens``, ``n_known``, ``log10_probability`` and
        ``extra_cols``.
        """
        counts = self._counts
        rare_words = scanned_df.select("row_key", "rare").distinct()
        rare_words = rare_words.select("row_key", explode("rare").alias("hash"))
        matched_df = join_skewed_lookup(
            rare_words, counts.table.select("hash", "count"), ["hash"], "inner"
        )
        rare_stats = matched_df.groupBy("row_key").agg(
            count("*").alias("n_rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
        eos_is_known = int(counts.n_texts > 0)
        log_denominator = np.log10(
            counts.n_tokens + counts.n_distinct + eos_is_known + 1
        )
        n_tokens = col("n_words") + 1
        log_eos_count = float(np.log10(counts.n_texts + 1))
        log_numerator = col("frequent_logs") + zeroifnull("rare_logs") + log_eos_count
        n_known = (
            col("n_words") - col("n_rare") + zeroifnull("n_rare_known") + eos_is_known
        )
        projected_df = scanned_df.select(
            *extra_cols, "row_key", "n_words", "n_rare", "frequent_logs"
        )
        return projected_df.join(rare_stats, "row_key", "left").select(
            "row_key",
            "row_key.doc_id",
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            (log_numerator - n_tokens * float(log_denominator)).alias(
                "log10_probability"
            ),
            *projected_df.columns[: len(extra_cols)],
        )


def _lookup_frequent_words(frequent: Broadcast, words: Words) -> list[pa.Array]:
    hashes = words.hashes.view(np.int64)
    # Searching a sorted table is several times faster when the lookup keys are sorted too.
    counts = np.empty(len(hashes), np.int64)
    sort_order = np.argsort(hashes)
    counts[sort_order] = find(*frequent.value, hashes[sort_order])
    rare_positions = np.flatnonzero((counts == 0)[words.index])
    rare_offsets = np.searchsorted(rare_positions, words.starts)
    rare_hashes = make_list_array(rare_offsets, hashes[words.index[rare_positions]])
    log_sums = words.total(np.log10(counts + 1)[words.index])
    return [
        pa.array(words.lengths),
        pa.array(np.diff(rare_offsets)),
        pa.array(log_sums),
        rare_hashes,
    ]


def score_unigram(
    docs: DataFrame, counts: WordCounts, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Compute ``UnigramModel.scores`` for each document in a standalone scan."""
    unigram = UnigramModel(counts, max_broadcast_words)
    scan = unigram.scan
    texts = docs.select(row_key(), "text")
    scanned_df = map_texts(
        texts, lambda batch: scan(split_lowercase_words(batch)), UnigramModel.COLUMNS
    )
    return unigram.scores(checkpoint_dataframe(scanned_df))
