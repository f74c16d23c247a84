"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are indexed by hash and broadcast. Every n-gram of every document is
looked up during the scan, and hash matches are verified by comparing the words. Only matches are
shuffled. The implementation uses built-in Spark functions only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from modelyard.llm.corpus import (
    SEPARATOR_PATTERN,
    WORD_CHAR_PATTERN,
    join_on_row_key,
    count_normalized_words,
    evaluate_once,
    array_or_empty,
    split_normalized_words,
    row_key,
    row_as_struct,
    text_or_empty,
    columns_with_text,
)
from modelyard.operators.rows import BROADCAST_THRESHOLD_BYTES, broadcast_if_small

NGRAM_SIZE = 10


def _index_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per ``hash``, whose ``entries`` hold each n-gram and the items containing it."""
    items = benchmark.select(
        "item_id", split_normalized_words(text_or_empty()).alias("words")
    )
    last_start = greatest(size("words") - ngram_size + 1, lit(1))
    return (
        items.where(size("words") > 0)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .groupBy(F.slice("words", "start", ngram_size).alias("words"))
        .agg(collect_set("item_id").alias("items"))
        .groupBy(xxhash64("words").alias("hash"))
        .agg(collect_list(struct("words", "items")).alias("entries"))
    )


def _match_benchmark_ngrams(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, broadcast_bytes: int
) -> DataFrame:
    """Return ``hit_words`` and ``items`` per ``row_key`` for documents with at least one match."""
    if ngram_size < 1:
        raise ValueError("A window has at least one word.")
    ngram_index = broadcast_if_small(
        _index_benchmark_ngrams(benchmark, ngram_size), broadcast_bytes
    )
    sizes = ngram_index.select(explode("entries.words").alias("words")).select(
        size("words")
    )
    lengths = sorted(row[0] for row in sizes.distinct().collect()) or [ngram_size]

    # The outer generator stops Catalyst from inferring a size filter that would split each text again.
    doc_ngrams = (
        docs.select(row_key(), split_normalized_words(text_or_empty()).alias("words"))
        .select("row_key", "words", posexplode_outer("words").alias("start", "word"))
        .withColumn("length", explode(lit(lengths)))
        .select(
            "row_key",
            "start",
            F.slice("words", col("start") + 1, "length").alias("seen"),
        )
    )
    verified_matches = (
        doc_ngrams.join(ngram_index, xxhash64("seen") == col("hash"))
        .select("row_key", "start", "seen", inline("entries"))
        .where(col("seen") == col("words"))
    )
    matched_positions = sequence("start", col("start") + size("words") - 1)
    return verified_matches.groupBy("row_key").agg(
        _collect_array_union(matched_positions).alias("hit_words"),
        _collect_array_union(col("items")).alias("items"),
    )


def _collect_array_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``items`` for each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Word comparison ignores ASCII
    punctuation and ASCII case. An n-gram is ``ngram_size`` consecutive words of an item, or all
    words of a shorter item; an item without words has no n-grams. ``hit_words`` holds the
    zero-based positions of the words covered by a matching n-gram, and ``items`` the distinct ids
    of the matched items. Both are sorted. An item with a null id contributes to ``hit_words`` but
    is omitted from ``items``.

    Falls back to a shuffle join if the benchmark's n-gram index exceeds ``broadcast_bytes``.
    """
    matches = _match_benchmark_ngrams(docs, benchmark, ngram_size, broadcast_bytes)
    joined = join_on_row_key(
        docs,
        matches,
        "doc_id",
        count_normalized_words(text_or_empty()).alias("n_words"),
    )
    array_columns = [
        array_or_empty(name).alias(name) for name in ("hit_words", "items")
    ]
    return joined.select("doc_id", "n_words", *array_columns)


def _remove_words_at(text: Column, positions: Column) -> Column:
    """Remove the words at ``positions`` from ``text``, along with their trailing separators."""

    def join_remaining(tokens: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), size(tokens) - 1), positions
        )
        return array_join(
            transform(remaining_positions, lambda position: get(tokens, position)), ""
        )

    tokens = regexp_extract_all(
        text, lit(f"{WORD_CHAR_PATTERN}+{SEPARATOR_PATTERN}*"), 0
    )
    return concat(
        regexp_extract(text, f"^{SEPARATOR_PATTERN}*", 0),
        evaluate_once(tokens, join_remaining),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    ngram_size: int = NGRAM_SIZE,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Remove the matches reported by ``find_contamination``, leaving clean rows unchanged.

    ``remove`` is either 'documents', which drops every row with a match, or 'spans', which keeps
    all rows and removes the matched words from their text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}.")
    matches = _match_benchmark_ngrams(docs, benchmark, ngram_size, broadcast_bytes)
    is_clean = col("hit_words").isNull()
    if remove == "documents":
        contaminated = matches.select("row_key", size("hit_words").alias("hit_words"))
        return (
            join_on_row_key(docs, contaminated, row_as_struct(docs))
            .where(is_clean)
            .select("doc.*")
        )
    text = col("doc.text")
    cleaned_text = when(is_clean, text).otherwise(
        _remove_words_at(text, col("hit_words"))
    )
    return join_on_row_key(docs, matches.drop("items"), row_as_struct(docs)).select(
        columns_with_text(docs, cleaned_text)
    )
