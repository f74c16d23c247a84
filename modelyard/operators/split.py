"""Deterministic train/test splits.

Each row is assigned by the MD5 hash of the seed and its key. Unlike ``randomSplit``, this gives
the same split regardless of partitioning or task retries.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, conv, lit, md5, substring, when

from modelyard.datasets import SEED, TEST_FRACTION

TRAIN, TEST = "train", "test"

HASH_DIGITS = 32

# Each pass over the keys resolves this many more digits of the cutoff, using 16^3 counts per group.
DIGITS_PER_PASS = 3

# Sorts after every hex digit, so prefix + this is an upper bound for all hashes with that prefix.
HASH_UPPER_BOUND = "g"


@dataclass(frozen=True)
class Split:
    """A train/test split. ``rows`` has a ``split`` column that is either 'train' or 'test'."""

    rows: DataFrame
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        return self.rows.where(col("split") == TRAIN).drop("split")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(col("split") == TEST).drop("split")


def key_hash(key: str, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), col(key).cast("string")))


def assign_split_by_hash(
    key: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign 'train' or 'test' by key alone. Works on streams, but ``test_share`` is approximate."""
    _validate_test_share(test_share)
    hash_value = conv(substring(key_hash(key, seed), 1, 8), 16, 10).cast("bigint")
    return when(hash_value < test_share * 2**32, TEST).otherwise(TRAIN)


def train_test_split(
    df: DataFrame,
    key: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    by: str | None = None,
) -> Split:
    """Hold out exactly ``test_share`` of the rows (rounded up), choosing the lowest key hashes.

    ``key`` must be unique. Pass a low-cardinality column such as the month as ``by`` to stratify
    the split. To avoid a global sort, the cutoff is found by counting hashes per prefix, which
    takes two passes for millions of rows and four for a trillion. Cache ``df`` first if it is
    expensive to compute.
    """
    _validate_test_share(test_share)
    group = lit(0) if by is None else col(by)
    hashes_df = df.select(group.alias("group"), key_hash(key, seed).alias("hash"))

    prefix_counts = _count_prefixes(hashes_df, DIGITS_PER_PASS)
    group_sizes = {
        group_key: sum(n for _, n in buckets)
        for group_key, buckets in prefix_counts.items()
    }
    remaining = {
        group_key: math.ceil(Fraction(str(test_share)) * n)
        for group_key, n in group_sizes.items()
    }
    n_test = sum(remaining.values())

    cutoffs: dict[Any, str] = {}
    prefix_length = DIGITS_PER_PASS
    while prefix_counts:
        unresolved = {}
        for group_key, buckets in prefix_counts.items():
            for prefix, n in buckets:
                if n >= remaining[group_key]:
                    break
                remaining[group_key] -= n
            if n == remaining[group_key] or prefix_length >= HASH_DIGITS:
                cutoffs[group_key] = prefix + HASH_UPPER_BOUND
            else:
                unresolved[group_key] = prefix
        if not unresolved:
            break
        prefix_length += DIGITS_PER_PASS
        boundary_df = hashes_df.where(
            col("hash").startswith(_lookup_by_group(col("group"), unresolved))
        )
        prefix_counts = _count_prefixes(boundary_df, prefix_length)

    assignment = when(
        key_hash(key, seed) < _lookup_by_group(group, cutoffs), TEST
    ).otherwise(TRAIN)
    return Split(
        df.withColumn("split", assignment), sum(group_sizes.values()) - n_test, n_test
    )


def _validate_test_share(test_share: float) -> None:
    if not 0 < test_share < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not be {test_share}."
        )


def _count_prefixes(
    hashes_df: DataFrame, prefix_length: int
) -> dict[Any, list[tuple[str, int]]]:
    counts_df = hashes_df.groupBy(
        "group", substring("hash", 1, prefix_length).alias("prefix")
    ).count()
    counts = defaultdict(list)
    for group_key, prefix, n in zip(*counts_df.toArrow().to_pydict().values()):
        counts[group_key].append((prefix, n))
    return {group_key: sorted(buckets) for group_key, buckets in counts.items()}


def _lookup_by_group(group: Column, texts: dict[Any, str]) -> Column:
    result = lit(None).cast("string")
    for group_key, value in texts.items():
        result = when(group.eqNullSafe(group_key), value).otherwise(result)
    return result
