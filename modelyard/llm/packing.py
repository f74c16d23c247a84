"""Pack documents into fixed-capacity training sequences with as little padding as possible.

Chunks of equal length are interchangeable, so bin packing is planned from a histogram of chunk
lengths, which has at most ``capacity`` entries regardless of corpus size. The plan is identical to
a single-machine plan over all chunks. Spark then ranks the chunks within each length and joins them
to their planned slots.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from modelyard.llm.batches import slice_batches, lengths_to_offsets
from modelyard.llm.corpus import row_as_struct
from modelyard.llm.subwords import (
    TOKEN_ID_DTYPE,
    WORD_TOKENIZER,
    CachingEncoder,
    resolve_tokenizer_path,
)
from modelyard.session import checkpoint_dataframe, create_local_dataframe

MAX_SEQUENCE_LENGTH = 4096
SEPARATOR_ID = 1

CHUNK_SCHEMA = "piece int, start long, length long, ids binary"
SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_bin long, first_bin long, first_offset long"


def chunk_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenize each document, append ``separator_id``, and split it if it exceeds ``capacity``.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
    offset in the document), ``length`` and ``ids`` (little-endian uint32 token ids). An empty text
    produces one chunk containing only the separator.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    encoder = CachingEncoder(
        resolve_tokenizer_path(tokenizer, WORD_TOKENIZER)
    ).broadcast(docs.sparkSession)
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(CHUNK_SCHEMA)])

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, doc_offsets = encoder.value.encode(batch.column("text"))
            ids = np.insert(ids, doc_offsets[1:], separator_id)
            n_tokens = np.diff(doc_offsets) + 1
            n_chunks = -(-n_tokens // capacity)
            doc_index = np.repeat(np.arange(len(n_tokens)), n_chunks)
            chunk_index = (
                np.arange(len(doc_index)) - lengths_to_offsets(n_chunks)[doc_index]
            )
            chunk_lengths = np.minimum(
                n_tokens[doc_index] - chunk_index * capacity, capacity
            )
            byte_offsets = (
                lengths_to_offsets(chunk_lengths) * TOKEN_ID_DTYPE.itemsize
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            columns = [
                batch.column("doc_id").take(doc_index),
                pa.array(chunk_index, pa.int32()),
                pa.array(chunk_index * capacity),
                pa.array(chunk_lengths),
                pa.Array.from_buffers(pa.binary(), len(chunk_lengths), buffers),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", "text").mapInArrow(chunk_batches, schema)


def solve_subset_sum(
    lengths: list[int], counts: Mapping[int, int], target: int
) -> Counter[int]:
    """Return the chunk counts per length whose total is closest to ``target`` without exceeding it.

    ``lengths`` must be sorted. Bit ``s`` of ``reachable`` is set if some combination sums to ``s``.
    Longer chunks are tried first and the search stops at an exact fit, which saves the short chunks
    for filling later gaps.
    """
    reachable, mask = 1, (2 << target) - 1
    steps: list[tuple[int, int, int]] = []
    for index in reversed(range(bisect_right(lengths, target))):
        length = lengths[index]
        available = min(counts[length], target // length)
        group_size = 1
        while available:
            # Binary decomposition: groups of 1, 2, 4, ... chunks can represent any count.
            group_size = min(group_size, available)
            steps.append((length, group_size, reachable))
            reachable = (reachable | reachable << length * group_size) & mask
            available = available - group_size
            group_size = group_size * 2
        if reachable >> target:
            break

    selected: Counter[int] = Counter()
    remaining = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not remaining:
            break
        if not prev_reachable >> remaining & 1:
            selected[length] += group_size
            remaining -= length * group_size
    return selected


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each bin layout (chunk counts by length) and the number of consecutive bins using it.

    Each bin takes the longest remaining chunk plus the combination that best fills the rest. That
    combination stays optimal until its chunks run out, so identical bins are allocated in bulk.
    """
    remaining, lengths = dict(counts), sorted(counts)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        layout = solve_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        layout[longest] += 1
        n_bins = min(remaining[length] // per_bin for length, per_bin in layout.items())
        for length, per_bin in layout.items():
            remaining[length] -= per_bin * n_bins
            if not remaining[length]:
                lengths.remove(length)
        yield layout, n_bins


def _plan_slots(counts: Mapping[int, int], capacity: int) -> Iterator[dict[str, int]]:
    """Map rank ranges of each length to bins and offsets. Output size depends only on capacity."""
    next_rank: Counter[int] = Counter()
    first_bin = 0
    for layout, n_bins in plan_bins(counts, capacity):
        offset = 0
        for length, per_bin in sorted(layout.items(), reverse=True):
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + per_bin * n_bins,
                "per_bin": per_bin,
                "first_bin": first_bin,
                "first_offset": offset,
            }
            next_rank[length] += per_bin * n_bins
            offset += per_bin * length
        first_bin += n_bins


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Rank ``chunks`` from 0 within each length, salting by ``lane`` to avoid hot keys."""
    length_window = Window.partitionBy("length").orderBy("lane")
    bucket_offsets = (
        chunks.groupBy("length", "lane")
        .count()
        .withColumn("before", F.sum("count").over(length_window) - col("count"))
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "doc.doc_id", "doc.piece"
    )
    rank = col("before") + row_number().over(bucket_window) - 1
    return chunks.join(bucket_offsets, ["length", "lane"]).select(
        "doc", "length", rank.alias("rank")
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each chunk, both contiguous from 0.

    ``chunks`` must have ``doc_id``, ``piece`` and ``length``; other columns are passed through.
    Duplicate rows are assigned separately. Raises ``ValueError`` if a length is null or outside
    1 to ``capacity``.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64("doc_id", "piece"), lit(n_buckets)).alias("lane")
    checkpointed = checkpoint_dataframe(
        chunks.select(row_as_struct(chunks), "length", bucket)
    )
    counts = dict(checkpointed.groupBy("length").count().take(capacity + 1))
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    slots = create_local_dataframe(spark, _plan_slots(counts, capacity), SLOT_SCHEMA)

    rank = col("rank")
    rank_in_slot = col("rank") - col("first_rank")
    return (
        _rank_within_length(checkpointed)
        .join(broadcast(slots), "length")
        .where((rank >= col("first_rank")) & (rank < col("end_rank")))
        .select(
            "doc.*",
            expr("first_bin + (rank - first_rank) div per_bin").alias("sequence_id"),
            (col("first_offset") + rank_in_slot % col("per_bin") * col("length")).alias(
                "offset"
            ),
        )
    )


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return the ``chunk_documents`` rows, including token ids, with their sequence and offset."""
    return assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer, capacity), capacity
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, concatenated ``ids`` and ordered ``pieces``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
