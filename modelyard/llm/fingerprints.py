"""Compression-based text fingerprints using Lempel-Ziv Jaccard similarity.

Each text is parsed with LZ78 (Ziv and Lempel, 1978): a phrase is the shortest byte sequence not
yet in the text's dictionary. The fingerprint is a bottom-k MinHash signature of those phrases, and
two fingerprints estimate the Jaccard similarity of the dictionaries (Raff and Nicholas, 2017).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from xxhash import xxh32_intdigest

from modelyard.llm.batches import to_bytes_array, ship_package, make_text_udf

SIGNATURE_SIZE = 128
HASH_DTYPE = np.dtype(">u4")


def build_phrase_dictionary(data: bytes) -> set[bytes]:
    """Return the LZ78 dictionary of ``data``, ignoring a trailing phrase that is already in it."""
    dictionary: set[bytes] = set()
    start = 0
    for end in range(1, len(data) + 1):
        phrase = data[start:end]
        if phrase not in dictionary:
            dictionary.add(phrase)
            start = end
    return dictionary


def _compute_signature(data: bytes, size: int) -> bytes:
    dictionary = build_phrase_dictionary(data)
    hashes = np.fromiter(map(xxh32_intdigest, dictionary), np.uint32, len(dictionary))
    hashes.sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_first_occurrence][:size].astype(HASH_DTYPE).tobytes()


def _estimate_jaccard(left: bytes, right: bytes, size: int) -> float:
    """Return the fraction of the union's ``size`` smallest hashes present in both signatures."""
    merged = np.sort(np.frombuffer(left + right, HASH_DTYPE).astype(np.uint32))
    if not len(merged):
        return 1.0
    duplicate_indices = np.flatnonzero(merged[1:] == merged[:-1])
    rank_in_union = duplicate_indices - np.arange(len(duplicate_indices))
    return np.count_nonzero(rank_in_union < size) / min(
        size, len(merged) - len(duplicate_indices)
    )


def make_fingerprint_udf(
    spark: SparkSession, size: int = SIGNATURE_SIZE
) -> Callable[[Column | str], Column]:
    """Create a UDF that maps each text to a fingerprint of at most ``size`` 4-byte hashes.

    Identical texts have identical fingerprints. An empty or null text has an empty fingerprint.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        signatures = [
            _compute_signature(data, size)
            for data in to_bytes_array(texts.fill_null(""))
        ]
        return pa.array(signatures, pa.binary())

    return make_text_udf(spark, compute_fingerprints, "binary")


def make_similarity_udf(
    spark: SparkSession, size: int = SIGNATURE_SIZE
) -> Callable[[Column | str, Column | str], Column]:
    """Create a UDF that estimates the similarity (0 to 1) of two fingerprints built with ``size``.

    Two empty fingerprints have similarity 1. A null fingerprint is treated as empty.
    """
    ship_package(spark)

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(
            to_bytes_array(left.fill_null(b"")), to_bytes_array(right.fill_null(b""))
        )
        return pa.array(
            [_estimate_jaccard(*pair, size) for pair in pairs], pa.float64()
        )

    return arrow_udf(compare, "double")


def fingerprint_documents(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each document, without a shuffle."""
    fingerprint_udf = make_fingerprint_udf(docs.sparkSession, size)
    return docs.select("doc_id", fingerprint_udf("text").alias("fingerprint"))
