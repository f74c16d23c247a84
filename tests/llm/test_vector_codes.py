import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from modelyard.llm.ball_tree import BallTree
from modelyard.llm.reports import vector_code_report
from modelyard.llm.vector_codes import QuantizerConfig, compress_vectors
from modelyard.session import create_local_dataframe
from tests.llm.support import sort_rows
from tests.support import INF, NAN, to_records, read_input_table

SCHEMA = (
    "vec_id bigint, embedding array<float>, code string, vector string, kept string"
)


def find_nearest_centroids(points, centroids):
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_quantisation(vectors, config):
    """Compute product quantization codes, errors and codebooks with exact Python integers.

    The vectors must be sorted by ID.
    """
    scaled = np.array(
        [[math.floor(config.scale * x) for x in v] for v in vectors], object
    )
    codes, errors, codebooks = [], 0, []
    for subvectors in np.hsplit(scaled, config.n_parts):
        centroids = subvectors[: config.n_entries].copy()
        for _ in range(config.n_rounds):
            nearest, _ = find_nearest_centroids(subvectors, centroids)
            for cluster, n in Counter(nearest.tolist()).items():
                centroids[cluster] = subvectors[nearest == cluster].sum(axis=0) // n
        nearest, distances = find_nearest_centroids(subvectors, centroids)
        codes.append(nearest)
        codebooks.append(centroids.tolist())
        errors = errors + distances
    return np.column_stack(codes).tolist(), errors.tolist(), codebooks


def make_embeddings_df(spark, rows):
    return create_local_dataframe(
        spark, ({"vec_id": i, "embedding": v} for i, v in rows), SCHEMA
    )


@pytest.mark.parametrize("spread", [1, 40, 3_000])
def test_ball_tree_assignment_matches_brute_force(spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-2_000, 2_000, (9, 3))
    points = centres[rng.integers(0, 9, 3_000)] + rng.integers(
        -spread, spread, (3_000, 3)
    )
    points[:1_000] = points[0]
    centroids = np.vstack([centres, centres[:2], centres[:2] + 2])
    tree = BallTree.from_bytes(BallTree.of(points).to_bytes())
    nearest, distances = find_nearest_centroids(points, centroids)
    assert np.array_equal(tree.assign(centroids), (nearest, distances))
    sums, counts = tree.totals(centroids)
    assert counts.tolist() == np.bincount(nearest, minlength=13).tolist()
    assert np.array_equal(
        sums, [points[nearest == cluster].sum(axis=0) for cluster in range(13)]
    )


def test_ball_tree_assigns_separated_clusters_without_visiting_points():
    rng = np.random.default_rng(0)
    centres = rng.integers(-9_000, 9_000, (16, 8))
    tree = BallTree.of(
        centres[np.arange(4_000) % 16] + rng.integers(-50, 50, (4_000, 8))
    )
    assignments = tree.ownership(centres)
    assert not len(assignments.points) and len(assignments.balls) < len(tree.radii) / 4


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_matches_reference_k_means_with_ties_and_duplicates(spark, n_partitions):
    vectors = (np.random.default_rng(1).integers(-6, 6, (900, 6)) / 8192).tolist()
    vectors[2:600:2] = [vectors[0]] * 299
    config = QuantizerConfig(n_parts=3, n_entries=5, n_rounds=4)
    df = make_embeddings_df(spark, enumerate(vectors)).repartition(n_partitions)
    compressed = compress_vectors(df, config)
    codes, errors, codebooks = reference_quantisation(vectors, config)
    assert sorted(map(tuple, compressed.codes.collect())) == list(
        zip(range(900), codes, errors)
    )
    assert compressed.codebooks.tolist() == codebooks


def test_handles_invalid_vectors_overflow_and_empty_input(spark):
    config = QuantizerConfig(n_parts=2, n_entries=2, n_rounds=0)
    valid_rows = [
        (5, [-0.5, 2.0**30]),
        (5, [0.25, 1.0]),
        (6, [1.0, 0.0]),
        (6, [1.0, 0.0]),
    ]
    valid_rows += [(7, [2.0**30, 0.0]), (None, [-0.125, 0.5])]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [NAN, 0.0],
        [INF, 0.0],
        [0.0, -INF],
        [1.0],
        [1.0] * 4,
    ]
    df = make_embeddings_df(spark, [*enumerate(invalid_vectors), *reversed(valid_rows)])
    codes, errors, _ = reference_quantisation(
        [vector for _, vector in valid_rows], config
    )
    errors = [error if error < 2**63 else None for error in errors]
    expected = zip([vec_id for vec_id, _ in valid_rows], codes, errors)
    actual = compress_vectors(df, config).codes.collect()
    assert sort_rows(map(tuple, actual)) == sort_rows(expected)
    assert compress_vectors(df.limit(0)).codes.isEmpty()


def test_vectors_round_trip_when_fewer_than_centroids(spark):
    vectors = np.random.default_rng(2).normal(size=(3, 16)).tolist()
    compressed = compress_vectors(make_embeddings_df(spark, enumerate(vectors)))
    decoded_df = compressed.codes.orderBy("vec_id").select(
        compressed.decode(col("code"))
    )
    assert np.allclose(
        [row[0] for row in decoded_df.collect()], vectors, atol=1 / 8_000
    )


def test_report_matches_reference_on_sample_embeddings(spark, medium):
    rows = to_records(read_input_table(medium, "embeddings").sort_by("vec_id"))
    codes, errors, codebooks = reference_quantisation(
        [row["embedding"] for row in rows], QuantizerConfig()
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    assert sorted(map(tuple, vector_code_report(spark, medium).collect())) == [
        (row["vec_id"], bytes(code).hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]
