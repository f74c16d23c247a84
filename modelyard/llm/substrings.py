"""Exact substring deduplication using one FM-index per shard.

Passages are sharded by content, so no text has to be searched against every shard:

1. A window's anchor is the minimum hash of its word n-grams (a minimizer). Identical windows have
   the same anchor, and adjacent windows that share an anchor form a passage.
2. Anchors are counted. A passage with a unique anchor cannot contain a duplicate and is skipped.
3. The remaining passages are partitioned by anchor. Each shard indexes its passages in corpus order
   and queries them against that index. A window is a duplicate if its matching statistic against
   the preceding text is at least the window length.
4. Skewed anchors are salted across several shards. Windows that are the first occurrence in their
   shard are reshuffled into progressively fewer shards, until one shard has compared all that remain.

Words are compared exactly, so hashes only affect partitioning.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from modelyard.llm.batches import (
    Words,
    combine_hashes,
    release_memory,
    slice_batches,
    lengths_to_offsets,
    ship_package,
)
from modelyard.llm.corpus import (
    join_on_row_key,
    row_key,
    row_as_struct,
    columns_with_text,
    materialize,
)
from modelyard.llm.fm_index import FmIndex
from modelyard.llm.runs import rebatch_by_key, expand_ranges, find_run_offsets
from modelyard.operators.rows import broadcast_if_small, join_skewed_lookup

SHARD_BYTES = 2 << 20


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication.

    A sequence of ``window_words`` consecutive words is a duplicate if it has occurred before.
    Anchors with more than about ``2 ** crowd_bits`` passages are salted, which bounds task memory
    without affecting the result.
    """

    window_words: int = 50
    crowd_bits: int = 10

    def __post_init__(self) -> None:
        if self.window_words < 1 or self.crowd_bits < 1:
            raise ValueError(
                "A window has at least one word, and crowd_bits is at least 1."
            )

    @property
    def anchor_words(self) -> int:
        return -(-self.window_words // 3)


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the span per step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


@dataclass(frozen=True)
class _Passages:
    """The passages in a batch of texts.

    ``first`` is a passage's word offset in the batch, and ``number`` is its index within its text.
    """

    text: np.ndarray
    number: np.ndarray
    first: np.ndarray
    n_words: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(cls, words: Words, config: SubstringDedupConfig) -> "_Passages":
        window_size = config.window_words
        ngram_hashes = _sliding_reduce(
            words.hashes[words.index], config.anchor_words, combine_hashes
        )
        # Pack the position into the low 32 bits so the minimum also identifies the anchor's position.
        packed = (ngram_hashes << np.uint64(32)) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        anchor_positions = _sliding_reduce(
            packed, window_size - config.anchor_words + 1, np.minimum
        )
        window_starts = expand_ranges(
            words.starts[:-1], np.maximum(words.lengths - window_size + 1, 0)
        )
        anchor_positions = anchor_positions[window_starts].astype(np.uint32)
        run_offsets = find_run_offsets(anchor_positions)
        passage_starts = window_starts[run_offsets[:-1]]
        text_idx = np.searchsorted(words.starts, passage_starts, side="right") - 1
        passage_idx = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
        anchors = ngram_hashes[anchor_positions[run_offsets[:-1]]] >> np.uint64(16)
        return cls(
            text_idx,
            passage_idx,
            passage_starts,
            np.diff(run_offsets) + window_size - 1,
            anchors.view(np.int64),
        )


def _join_word_ranges(
    words: Words, starts: np.ndarray, n_words: np.ndarray
) -> pa.Array:
    selected_words = words.spellings.take(words.index[expand_ranges(starts, n_words)])
    offsets = pa.array(lengths_to_offsets(n_words), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, selected_words), " ")


def _merge_ranges(ranges: DataFrame, *group_cols: str) -> DataFrame:
    """Return sorted ``ranges`` per ``row_key``, merging overlapping or adjacent ones by ``group_cols``."""
    window_spec = Window.partitionBy("row_key", *group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    return (
        ranges.repartition("row_key")
        .withColumn("opened_at", merged_start)
        .withColumn("opened_at", F.max("opened_at").over(window_spec))
        .groupBy("row_key", *group_cols, col("opened_at").alias("start"))
        .agg(F.max("end").alias("end"))
        .groupBy("row_key")
        .agg(
            sort_array(collect_list(struct("start", "end", *group_cols))).alias(
                "ranges"
            )
        )
    )


def _find_candidate_ranges(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return the ``ranges`` of passages with non-unique anchors and the ``salt_bits`` they need."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            passages = _Passages.of(Words.of(batch["text"]), config)
            keys = batch["row_key"].take(passages.text)
            passage_idx = passages.number.astype(np.int32)
            yield pa.record_batch(
                {"row_key": keys, "start": passage_idx, "anchor": passages.anchor}
            )

    schema = (
        texts.select("row_key").schema.add("start", "integer").add("anchor", "long")
    )
    anchors = materialize(texts.mapInArrow(extract_anchors, schema))
    salt_bits = greatest(ceil(log2("count")) - config.crowd_bits, lit(0)).cast("int")
    duplicate_anchors = anchors.groupBy("anchor").count().where(col("count") > 1)
    duplicate_anchors = duplicate_anchors.select("anchor", salt_bits.alias("salt_bits"))
    candidates = join_skewed_lookup(anchors, duplicate_anchors, ["anchor"], "inner")
    return _merge_ranges(candidates.withColumn("end", col("start") + 1), "salt_bits")


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Return one row per candidate passage.

    The columns are ``row_key``, ``start`` (a word offset), ``salt_bits``, ``text`` and ``anchor``.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            passages = _Passages.of(words, config)
            parent_idx = pc.list_parent_indices(batch["ranges"]).to_numpy()
            start, end, salt_bits = (
                c.to_numpy() for c in batch["ranges"].flatten().flatten()
            )
            selected = expand_ranges(
                np.searchsorted(passages.text, parent_idx) + start, end - start
            )
            text_idx = passages.text[selected]
            passage_starts = passages.first[selected]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"].take(text_idx),
                    "start": (passage_starts - words.starts[text_idx]).astype(np.int32),
                    "salt_bits": np.repeat(salt_bits, end - start),
                    "text": _join_word_ranges(
                        words, passage_starts, passages.n_words[selected]
                    ),
                    "anchor": passages.anchor[selected],
                }
            )

    schema = texts.select("row_key").schema.add("start", "integer")
    schema = (
        schema.add("salt_bits", "integer").add("text", "string").add("anchor", "long")
    )
    return texts.join(broadcast_if_small(candidates), "row_key").mapInArrow(
        extract_batches, schema
    )


def _sort_and_deduplicate(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Sort passages by document id (nulls last), text hash and start, and drop duplicate rows."""
    doc_id, text_hash = shard["row_key"].flatten()
    keys = [doc_id.is_null(), doc_id.fill_null(0), text_hash, shard["start"]]
    keys = [key.to_numpy(zero_copy_only=False) for key in keys]
    order = np.lexsort(keys[::-1])
    return shard.take(order[find_run_offsets(*(key[order] for key in keys))[:-1]])


def _search_shard(shard: pa.RecordBatch, window_size: int) -> Iterator[pa.RecordBatch]:
    """Yield duplicate word ranges (null ``text``), then unresolved salted windows (with ``text``).

    Each distinct passage is indexed once. It is queried once for its first occurrence and once more
    for all later copies, which can match against the entire first occurrence.
    """
    shard = _sort_and_deduplicate(shard)
    dict_encoded = shard["text"].dictionary_encode()
    words = Words.of(dict_encoded.dictionary)
    passage_ids = dict_encoded.indices.to_numpy()
    is_copy = np.diff(np.maximum.accumulate(passage_ids), prepend=-1) == 0
    copied_ids = np.unique(passage_ids[is_copy])
    query_ids = np.where(
        is_copy,
        len(words.lengths) + np.searchsorted(copied_ids, passage_ids),
        passage_ids,
    )
    lengths = np.concatenate([words.lengths, words.lengths[copied_ids]])
    offsets = lengths_to_offsets(lengths)
    copied_positions = expand_ranges(
        words.starts[copied_ids], words.lengths[copied_ids]
    )
    queries = Words(
        words.spellings,
        np.concatenate([words.index, words.index[copied_positions]]),
        offsets,
    )
    match_limits = np.concatenate([np.arange(len(words.index)), copied_positions + 1])
    index = FmIndex(words.index, words.starts, len(words.spellings))
    is_duplicate = (
        index.matching_statistics(queries.index, offsets, match_limits) >= window_size
    )

    n_windows = lengths[query_ids] - window_size + 1
    windows = expand_ranges(offsets[query_ids], n_windows)
    row_idx = np.repeat(np.arange(len(shard)), n_windows)
    start = expand_ranges(shard["start"].to_numpy(), n_windows).astype(np.int32)

    def build_batch(
        first: np.ndarray, last: np.ndarray, texts: pa.Array
    ) -> pa.RecordBatch:
        keys, salt_bits = (
            shard[name].take(row_idx[first]) for name in ("row_key", "salt_bits")
        )
        columns = [keys, start[first], salt_bits, texts, start[last] + window_size]
        return pa.record_batch(
            columns, ["row_key", "start", "salt_bits", "text", "end"]
        )

    duplicates = np.flatnonzero(is_duplicate[windows])
    run_offsets = find_run_offsets(
        duplicates - np.arange(len(duplicates)), row_idx[duplicates]
    )
    null_texts = pa.nulls(len(run_offsets) - 1, pa.string())
    yield build_batch(
        duplicates[run_offsets[:-1]], duplicates[run_offsets[1:] - 1], null_texts
    )

    unresolved = np.flatnonzero(
        ~is_duplicate[windows] & (shard["salt_bits"].to_numpy() > 0)[row_idx]
    )
    yield build_batch(
        unresolved,
        unresolved,
        _join_word_ranges(
            queries, windows[unresolved], np.full(len(unresolved), window_size)
        ),
    )


def _shard_and_search(
    passages: DataFrame, shard_key: Column, window_size: int
) -> DataFrame:
    """Partition passages by ``shard_key`` and salt, and search each shard for duplicates."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "route", SHARD_BYTES):
            yield from _search_shard(shard, window_size)
        release_memory()

    salt = pmod(
        xxhash64("row_key", "start", "salt_bits"), expr("shiftleft(1L, salt_bits)")
    )
    routed = passages.withColumn("route", F.hash(shard_key, salt)).drop("anchor")
    schema = routed.drop("route").schema.add("end", "integer")
    return (
        routed.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(search_partition, schema)
    )


def _find_repeated_ranges(docs: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    ship_package(docs.sparkSession)
    texts = docs.select(row_key(), "text")
    passages = _extract_passages(texts, _find_candidate_ranges(texts, config), config)
    shard_key, range_dfs = col("anchor"), []
    while True:
        results = materialize(
            _shard_and_search(passages, shard_key, config.window_words)
        )
        range_dfs.append(
            results.where(col("text").isNull()).select("row_key", "start", "end")
        )
        passages = results.where(col("text").isNotNull()).drop("end")
        if passages.isEmpty():
            return _merge_ranges(reduce(DataFrame.union, range_dfs))
        next_salt_bits = greatest(col("salt_bits") - config.crowd_bits, lit(0))
        passages = passages.withColumn("salt_bits", next_salt_bits)
        shard_key = col("text")


def _remove_word_ranges(texts: pa.Array, ranges: pa.Array) -> list[pa.Array]:
    """Return each text's word count, the number of words in ``ranges`` and the remaining text."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(texts.fill_null(""))
    )
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    keep_mask = pc.binary_length(words).to_numpy() > 0
    n_words = np.diff(lengths_to_offsets(keep_mask)[offsets])
    start, end = (column.to_numpy() for column in ranges.flatten().flatten())
    keep_mask[
        expand_ranges(
            offsets[pc.list_parent_indices(ranges).to_numpy()] + start, end - start
        )
    ] = False
    kept_offsets = lengths_to_offsets(keep_mask)[offsets]
    kept_words = pa.ListArray.from_arrays(
        pa.array(kept_offsets, pa.int32()), words.filter(keep_mask)
    )
    return [
        pa.array(n_words),
        pa.array(n_words - np.diff(kept_offsets)),
        pc.binary_join(kept_words, " "),
    ]


def _deduplicate_passages(
    docs: DataFrame, config: SubstringDedupConfig, *columns: Column | str
) -> DataFrame:
    def remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            new_columns = _remove_word_ranges(batch["text"], batch["ranges"])
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *new_columns], column_names
            )

    joined = join_on_row_key(
        docs, _find_repeated_ranges(docs, config), *columns, "text"
    ).drop("row_key")
    joined = joined.withColumn("ranges", coalesce("ranges", array()))
    schema = joined.drop("text").schema
    column_names = (
        schema.add("n_words", "long")
        .add("n_removed", "long")
        .add("kept", "string")
        .names
    )
    return joined.mapInArrow(remove_ranges, schema)


def find_repeated_passages(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, duplicate ``ranges``, ``n_words``, ``n_removed`` and ``kept`` per document.

    Texts are split on ASCII whitespace and words are compared without normalisation. A word is
    removed if it is in a window that also occurs earlier, either in a document with a smaller id or
    in the same text. Windows are matched against the original input, not the deduplicated text.
    ``ranges`` holds zero-based word offsets, ``start`` inclusive and ``end`` exclusive, and ``kept``
    holds the remaining words joined by single spaces.

    Null and empty texts have no words. Null ids sort last, and ties between ids are broken by text
    hash. Duplicate rows are treated as one document and each receives the same result.
    """
    return _deduplicate_passages(docs, config, "doc_id")


def remove_repeated_passages(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove the words flagged by ``find_repeated_passages`` from ``docs``, keeping every row.

    Texts with nothing to remove, including nulls, are returned unchanged. In all other texts, the
    remaining words are joined by single spaces.
    """
    text = when(col("n_removed") > 0, col("kept")).otherwise(col("doc.text"))
    return _deduplicate_passages(docs, config, row_as_struct(docs)).select(
        columns_with_text(docs, text)
    )
