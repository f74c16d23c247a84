"""Utilities for processing Arrow text batches with NumPy in bounded-size slices."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 4 << 20
SLICE_ROWS = 2048

# Spark defaults to 64 MB batches, and each task holds several copies in memory.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

_PREFIX_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

_initialized_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so it does not need to be installed there.

    Also sets an Arrow batch size suited to text, unless the session already configures one.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    if sc in _initialized_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        path = Path(
            SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}.zip"
        )
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(buffer.getvalue())
        sc.addPyFile(str(path))
    _initialized_contexts.add(sc)


def release_memory() -> None:
    """Return unused Arrow memory to the OS so the worker does not retain it in later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES``. An oversized text gets its own slice, unsplit."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = int(
            np.searchsorted(ends, (ends[start - 1] if start else 0) + SLICE_BYTES)
        )
        stop = min(max(stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(batch.column(text_col)):
            yield batch[rows]
    release_memory()


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which returns one value per text in a slice."""
    ship_package(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in iter_text_slices(texts)])

    return arrow_udf(process_batch, return_type)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence[pa.Array]], columns_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``columns_ddl``, computed by ``func`` for each slice."""
    ship_package(df.sparkSession)
    base_schema = df.drop("text").schema
    schema = StructType(base_schema.fields + StructType.fromDDL(columns_ddl).fields)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            arrays = [
                *(batch.column(name) for name in base_schema.names),
                *func(batch.column("text")),
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return df.mapInArrow(process_partition, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def make_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array without nulls."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    binary = strings.cast(pa.large_binary())
    start = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset]
    return (
        np.frombuffer(binary.buffers()[2], np.uint8)[start : start + offsets[-1]],
        offsets,
    )


def to_bytes_array(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, to_bytes_array(strings)), np.uint64, len(strings)
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit values."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, vectorized for strings of up to 16 bytes."""
    data, offsets = get_string_buffers(words)
    padded = np.append(data, np.zeros(16, np.uint8))
    lengths = np.diff(offsets)
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = lengths.astype(np.uint64) + np.uint64(1)
    for byte_offset in (0, 8):
        mask = _PREFIX_BYTE_MASKS.take(lengths - byte_offset, mode="clip")
        hashes = combine_hashes(
            combine_hashes(hashes, uint64_view[offsets[:-1] + byte_offset] & mask),
            np.uint64(0),
        )
    long_indices = np.flatnonzero(lengths > 16)
    hashes[long_indices] = hash_strings(words.take(long_indices))
    return hashes


def find(keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Look up ``lookup_keys`` in a table sorted by key, returning zero for missing keys."""
    if not len(keys):
        return np.zeros((len(lookup_keys), *values.shape[1:]), values.dtype)
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    result = values[indices]
    result[keys[indices] != lookup_keys] = 0
    return result


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace.

    Expensive operations run once per distinct word in ``spellings``, and ``index`` maps the results
    back to each occurrence. The words of text ``i`` are ``index[starts[i]:starts[i + 1]]``.
    """

    spellings: pa.Array
    index: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        offsets = token_lists.offsets.to_numpy().astype(np.int64)
        if not is_word.all():
            tokens = tokens.filter(is_word)
            offsets = lengths_to_offsets(is_word)[offsets]
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each distinct word in ``spellings``."""
        return hash_words(self.spellings)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return sum_segments(word_values, self.starts)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(
            values[: offsets[-1]], offsets[non_empty], dtype=np.float64
        )
    return sums
