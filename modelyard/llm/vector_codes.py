"""Product quantisation: encode each vector as one codebook index per subvector.

The codebooks are fitted with k-means on all vectors. For each block of vectors, one ball tree per
subspace is built once and checkpointed to shared storage. Each iteration traverses the trees with
the current codebooks, and Spark aggregates the sums and counts cached in the tree nodes. Vectors
are never shuffled, and integer arithmetic makes the result independent of partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    asc_nulls_last,
    col,
    flatten,
    lit,
    size,
    struct,
    transform,
)

from modelyard.functions.sql_text import quote_identifier
from modelyard.llm.ball_tree import BallTree
from modelyard.llm.batches import make_list_array, ship_package
from modelyard.session import checkpoint_dataframe

VECTORS_PER_BLOCK = 4096
# Scaled components are clipped to this magnitude so that per-block sums fit in 64 bits.
MAX_COMPONENT = 2**50
MAX_ERROR = 2**63 - 1


@dataclass(frozen=True)
class QuantizerConfig:
    """Settings for product quantisation.

    Each component ``x`` is converted to ``floor(scale * x)``, and each vector is split into
    ``n_parts`` subvectors of equal length.
    """

    n_parts: int = 8
    n_entries: int = 16
    n_rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if min(self.n_parts, self.n_entries, self.scale) < 1 or self.n_rounds < 0:
            raise ValueError(
                "n_rounds can't be negative, and all other settings are at least 1."
            )

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        """Scale equal-length vectors to integers, with shape ``(n_parts, n_vectors, subvector_dim)``."""
        components = vectors.flatten().to_numpy().astype(np.float64)
        limit = MAX_COMPONENT / self.scale
        scaled = np.floor(np.clip(components, -limit, limit) * self.scale).astype(
            np.int64
        )
        return scaled.reshape(len(vectors), self.n_parts, -1).transpose(1, 0, 2).copy()


@dataclass(frozen=True)
class CompressedVectors:
    """Quantised vectors and their codebooks.

    ``codes`` has one row per vector. ``codebooks`` has shape ``(n_parts, n_entries, subvector_dim)``.
    """

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    def decode(self, code: Column) -> Column:
        """Reconstruct the approximate vector from its code."""
        centroids = lit(((self.codebooks + 0.5) / self.scale).tolist())
        centroids = centroids.cast("array<array<array<double>>>")
        return flatten(
            transform(
                code, lambda centroid_id, subspace: centroids[subspace][centroid_id]
            )
        )


def _build_block_trees(vectors: DataFrame, config: QuantizerConfig) -> DataFrame:
    """Return one row per block, with its passthrough columns (``kept``) and per-subspace ``trees``."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), VECTORS_PER_BLOCK):
                block = batch[start : start + VECTORS_PER_BLOCK]
                trees = [
                    BallTree.of(subvectors).to_bytes()
                    for subvectors in config.parts_of(block["vector"])
                ]
                passthrough = pa.ListArray.from_arrays([0, len(block)], block["kept"])
                yield pa.record_batch({"kept": passthrough, "trees": pa.array([trees])})

    schema = vectors.select(
        array("kept").alias("kept"), array(lit(b"")).alias("trees")
    ).schema
    return checkpoint_dataframe(vectors.mapInArrow(build_trees, schema.toNullable()))


def _update_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, moving each non-empty cluster's centroid to its floored mean."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for trees in (
            trees for batch in batches for trees in batch["trees"].to_pylist()
        ):
            totals = [
                BallTree.from_bytes(t).totals(codebook)
                for t, codebook in zip(trees, codebooks)
            ]
            sums, counts = map(np.ravel, zip(*totals))
            counts = np.repeat(counts, codebooks.shape[2])
            cells = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": cells, "total": sums[cells], "n": counts[cells]}
            )

    partial_sums = blocks.select("trees").mapInArrow(
        compute_partial_sums, "cell long, total long, n long"
    )
    totals = partial_sums.groupBy("cell").agg(
        F.sum(col("total").cast("decimal(28, 0)")), F.sum("n")
    )
    updated = codebooks.copy()
    for cell, total, n in totals.collect():
        updated.flat[cell] = int(total) // n
    return updated


def _encode_blocks(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for passthrough, trees in zip(batch["kept"], batch["trees"].to_pylist()):
                assignments = (
                    BallTree.from_bytes(t).assign(codebook)
                    for t, codebook in zip(trees, codebooks)
                )
                centroid_ids, distances = map(np.column_stack, zip(*assignments))
                codes = make_list_array(
                    np.arange(0, centroid_ids.size + 1, len(trees)),
                    centroid_ids.ravel(),
                )
                errors = distances.sum(axis=1, dtype=object)
                errors = pa.array(
                    np.where(errors > MAX_ERROR, None, errors), pa.int64()
                )
                yield pa.record_batch(
                    {"kept": passthrough.values, "code": codes, "error": errors}
                )

    schema = blocks.selectExpr(
        "kept[0] AS kept", "array(0L) AS code", "0L AS error"
    ).schema
    return blocks.mapInArrow(encode, schema.toNullable()).select(
        "kept.*", "code", "error"
    )


def compress_vectors(
    embeddings: DataFrame,
    config: QuantizerConfig = QuantizerConfig(),
    keep: Sequence[str] = (),
) -> CompressedVectors:
    """Fit codebooks on the ``embedding`` column and encode every vector with them.

    The codes contain ``vec_id``, the ``keep`` columns, ``code`` (a zero-based centroid index per
    subvector) and ``error`` (the squared distance to those centroids, or null if it overflows a
    long). Codebooks are initialised from the vectors with the smallest ids, with null ids last and
    ties broken by vector, and have fewer than ``n_entries`` centroids if there are too few vectors.
    Ties between equidistant centroids go to the lower index.

    A vector is dropped if it is null, has a null or non-finite component, cannot be split into equal
    subvectors, or differs in dimension from the first valid vector. Duplicate rows all contribute to
    the fit and appear in the output. If there are no vectors, the codes and codebooks are empty.
    """
    ship_package(embeddings.sparkSession)
    passthrough = struct("vec_id", *map(quote_identifier, keep)).alias("kept")
    vectors = embeddings.select(passthrough, col("embedding").alias("vector"))
    dim = size("vector")
    # Spark orders NaN above infinity, and a null component makes array_contains return null
    # instead of false, so this also filters out NaN and null components.
    is_finite = ~array_contains("vector", -np.inf) & (array_max("vector") < np.inf)
    vectors = vectors.where((dim > 0) & (dim % config.n_parts == 0) & is_finite)

    def take_first_vectors(df: DataFrame, n: int) -> list[list[float]]:
        sorted_df = df.orderBy(asc_nulls_last("kept.vec_id"), "vector")
        return [row["vector"] for row in sorted_df.take(n)]

    seeds = take_first_vectors(vectors, 1)
    vectors = vectors.where(dim == (len(seeds[0]) if seeds else 0))
    blocks = _build_block_trees(vectors, config)
    codebooks = np.zeros((config.n_parts, 0, 0), np.int64)
    if seeds:
        codebooks = config.parts_of(
            pa.array(take_first_vectors(vectors, config.n_entries))
        )
        for _ in range(config.n_rounds):
            codebooks = _update_codebooks(blocks, codebooks)
    return CompressedVectors(_encode_blocks(blocks, codebooks), codebooks, config.scale)
