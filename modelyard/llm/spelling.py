"""Group spelling variants: words at edit distance 1 from a much more frequent word.

One edit changes a word's letter-count vector by an L1 distance of at most two. The words of each
length are therefore indexed in k-d trees over those vectors. Words of the same length or one letter
shorter run range queries against them, and the candidates are verified letter by letter.

When a pair of lengths has too many words for one tree, the range of possible edit positions is
split in half. Two words that differ only in one half match in the other, which serves as their
blocking key. Each pair of neighbors is found and counted in exactly one block, so pairs are never
shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    inline,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from modelyard.llm.batches import (
    Words,
    get_string_buffers,
    release_memory,
    slice_batches,
    ship_package,
)
from modelyard.llm.corpus import materialize
from modelyard.llm.kd_forest import KdForest
from modelyard.llm.runs import rebatch_by_key, find_run_offsets
from modelyard.operators.rows import join_skewed_lookup

SLICES_PER_MERGE = 12
BATCH_BYTES = 1 << 20
MAX_LETTERS_PER_BATCH = 1 << 20
# The UTF-8 lead byte of exactly the code points from U+00C0 to U+00FF.
LATIN1_LEAD_BYTE = 0xC3


@dataclass(frozen=True)
class SpellingConfig:
    """Thresholds for eligible words, and the minimum frequency ratio of canonical form to variant.

    A block has at most ``block_words`` words, unless they all differ at the same single position.
    This bounds task memory and does not affect the results.
    """

    min_length: int = 5
    min_count: int = 3
    factor: int = 2
    block_words: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.min_length, self.min_count, self.block_words) < 1
            or self.factor < 2
        ):
            raise ValueError(
                "factor is at least 2, and all other settings are at least 1."
            )


def normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A to Z and replace non-letters with spaces. Return the bytes and text offsets."""
    data, offsets = get_string_buffers(pc.ascii_lower(texts.fill_null("")))
    is_letter = data - np.uint8(ord("a")) < 26
    is_latin = (data[:-1] == LATIN1_LEAD_BYTE) & (data[1:] >> 6 == 2)
    is_letter[:-1] |= is_latin
    is_letter[1:] |= is_latin
    return np.maximum(data * is_letter, np.uint8(ord(" "))), offsets


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def count_spellings(docs: DataFrame) -> DataFrame:
    """Return each ``word`` in the corpus with its count ``n``. Duplicate rows are counted too.

    A word is a run of ASCII letters and code points from U+00C0 to U+00FF, with A to Z lowercased.
    Null and empty texts have no words.
    """
    ship_package(docs.sparkSession)

    def count_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(to_string_array(*normalize_letters(batch["text"])))
        counts = np.bincount(words.index, minlength=len(words.spellings))
        return pa.record_batch({"word": words.spellings, "n": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_counts in batched(
            map(count_slice, slice_batches(batches)), SLICES_PER_MERGE
        ):
            words, counts = pa.concat_batches(slice_counts).columns
            encoded = words.dictionary_encode()
            totals = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(
                np.int64
            )
            yield pa.record_batch({"word": encoded.dictionary, "n": totals})

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "word string, n long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))


def _blocking_key() -> Column:
    """Hash ``length``, the edit range [``low``, ``high``) and the letters outside that range."""
    prefix = F.left("word", "low")
    suffix = F.right("word", F.col("length") - F.col("high"))
    return xxhash64("length", "low", "high", prefix, suffix)


def _assign_blocks(words_df: DataFrame, max_block_size: int) -> DataFrame:
    """Assign each word to every ``block`` in which it may have a neighbor."""
    length = explode(array(F.length("word"), F.length("word") + 1))
    blocks_df = words_df.withColumn("length", length).selectExpr(
        "*", "0 AS low", "length AS high"
    )
    needs_split = (F.col("count") > max_block_size) & (F.col("high") - F.col("low") > 1)
    middle = shiftright(F.col("low") + F.col("high"), 1)
    halves = array(
        struct("low", middle.alias("high")), struct(middle.alias("low"), "high")
    )
    final_dfs = []
    while True:
        blocks_df = blocks_df.withColumn("block", _blocking_key())
        sizes_df = blocks_df.groupBy("block").count().where(F.col("count") > 1)
        blocks_df = materialize(
            join_skewed_lookup(blocks_df, sizes_df, ["block"], "inner").drop("block")
        )
        final_dfs.append(blocks_df.where(~needs_split).drop("count"))
        oversized_df = blocks_df.where(needs_split)
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, final_dfs).withColumn(
                "block", _blocking_key()
            )
        blocks_df = oversized_df.select("word", "n", "length", inline(halves))


def _count_letters(letters: np.ndarray) -> np.ndarray:
    """Return each row's letter-count vector. Clipping counts at 255 can only reduce distances."""
    row, col = np.nonzero(letters)
    alphabet, letter_idx = np.unique(letters[row, col], return_inverse=True)
    counts = np.bincount(
        row * len(alphabet) + letter_idx, minlength=len(letters) * len(alphabet)
    )
    return np.minimum(counts, 255).astype(np.uint8).reshape(len(letters), -1)


def _find_edit_positions(
    letters: np.ndarray, a: np.ndarray, b: np.ndarray, is_insertion: bool
) -> np.ndarray:
    """Return each pair's first mismatch if one edit there turns ``a`` into ``b``, otherwise -1."""
    positions = np.empty(len(a), np.int64)
    batch_size = max(1, MAX_LETTERS_PER_BATCH // letters.shape[1])
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        left = letters.take(a[batch], axis=0)
        right = letters.take(b[batch], axis=0)
        mismatches = left != right
        first_mismatch = mismatches.argmax(axis=1)
        if is_insertion:
            in_suffix = np.arange(letters.shape[1] - 1) >= first_mismatch[:, None]
            is_single_edit = ~((left[:, :-1] != right[:, 1:]) & in_suffix).any(axis=1)
        else:
            is_single_edit = mismatches.sum(axis=1) == 1
        positions[batch] = np.where(is_single_edit, first_mismatch, -1)
    return positions


def _search_blocks(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield each word's neighbor count and most frequent neighbor within each of its blocks."""
    words = np.array(batch["word"].to_pylist(), f"U{length}")
    letters = words.view(np.uint32).reshape(-1, length)
    n, low, high, block = (
        batch[name].to_numpy() for name in ("n", "low", "high", "block")
    )
    is_full_length = letters[:, -1] != 0
    indexed_rows = np.flatnonzero(is_full_length)
    if not len(indexed_rows):
        return
    vectors = _count_letters(letters)
    offsets = find_run_offsets(block[indexed_rows])
    forest = KdForest(vectors[indexed_rows], offsets)
    tree_blocks = block[indexed_rows[offsets[:-1]]]
    tree_idx = np.minimum(np.searchsorted(tree_blocks, block), len(tree_blocks) - 1)

    by_rank = np.lexsort((words, -n))
    rank = np.argsort(by_rank)
    n_neighbors = np.zeros(len(n), np.int64)
    best_rank = np.full(len(n), len(n))
    for is_insertion, radius in ((False, 2), (True, 1)):
        query_rows = np.flatnonzero(
            (is_full_length != is_insertion) & (tree_blocks[tree_idx] == block)
        )
        for query, point in forest.within(
            vectors[query_rows], tree_idx[query_rows], radius
        ):
            a, b = query_rows[query], indexed_rows[point]
            if not is_insertion:
                a, b = a[a < b], b[a < b]
            edit_pos = _find_edit_positions(letters, a, b, is_insertion)
            in_range = (low[a] <= edit_pos) & (edit_pos < high[a])
            pairs = np.stack([a[in_range], b[in_range]])
            np.add.at(n_neighbors, pairs.ravel(), 1)
            np.minimum.at(best_rank, pairs.ravel(), rank[pairs[::-1].ravel()])
    matched = np.flatnonzero(n_neighbors)
    top_neighbor = by_rank[best_rank[matched]]
    columns = [
        batch["word"].take(matched),
        n_neighbors[matched],
        batch["word"].take(top_neighbor),
        n[top_neighbor],
    ]
    yield pa.record_batch(columns, ["word", "n_near", "form", "form_n"])


def _find_neighbors(words_df: DataFrame, max_block_size: int) -> DataFrame:
    """Return each ``word`` with neighbors, their count ``n_near`` and the most frequent, ``best``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "block", BATCH_BYTES):
            batch = batch.sort_by("length")
            lengths = batch["length"].to_numpy()
            for start, end in pairwise(find_run_offsets(lengths).tolist()):
                yield from _search_blocks(batch[start:end], int(lengths[start]))
        release_memory()

    ship_package(words_df.sparkSession)
    blocks_df = (
        _assign_blocks(words_df, max_block_size)
        .repartition("block")
        .sortWithinPartitions("block")
    )
    matches_df = blocks_df.mapInArrow(
        search_partition, "word string, n_near long, form string, form_n long"
    )
    best = F.min(struct(-F.col("form_n"), "form", "form_n"))
    return matches_df.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), best.alias("best")
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping, doubling the hops per round."""
    edges_df = forms_df.where(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hop_df = edges_df.select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        joined_df = materialize(join_skewed_lookup(edges_df, next_hop_df, ["root"]))
        edges_df = joined_df.select("word", coalesce("further", "root").alias("root"))
        if joined_df.where(F.col("further").isNotNull()).isEmpty():
            return edges_df


def group_spellings(
    counts_df: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Map each sufficiently long and frequent word from ``count_spellings`` to its canonical form.

    Two such words are neighbors if they differ by one inserted, deleted or substituted code point,
    and ``n_near`` counts a word's neighbors. ``form`` is the most frequent neighbor, with ties
    broken by code-point order, provided its count ``form_n`` is at least ``factor`` times the
    word's own; otherwise both are null. ``root`` is the end of the chain of forms, or the word
    itself if it has no form.

    Counts for duplicate words are summed, and rows with a null word or count are dropped.
    """
    totals_df = counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    is_long_enough = F.length("word") >= config.min_length
    words_df = materialize(
        totals_df.where(is_long_enough & (F.col("n") >= config.min_count))
    )
    best = when(F.col("best.form_n") >= F.col("n") * config.factor, F.col("best"))
    forms_df = words_df.join(
        _find_neighbors(words_df, config.block_words), "word", "left"
    ).select(
        "word",
        best["form"].alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        best["form_n"].alias("form_n"),
    )
    forms_df = materialize(forms_df)
    return forms_df.join(_resolve_roots(forms_df), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
