import hashlib

import pytest
from pyspark.sql.functions import col, lit, nullif

from modelyard.operators import split as split_module
from modelyard.operators.split import assign_split_by_hash, train_test_split


def get_lowest_hash_keys(keys, n, seed=42):
    return set(
        sorted(keys, key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest())[
            :n
        ]
    )


def collect_keys(df):
    return {row["id"] for row in df.collect()}


@pytest.mark.parametrize(
    ("n", "n_test"), [(0, 0), (1, 1), (15, 3), (178, 36), (20_640, 4_128)]
)
def test_holds_out_exactly_the_lowest_hashes(spark, n, n_test):
    split = train_test_split(spark.range(n), "id")
    assert (split.n_train, split.n_test) == (n - n_test, n_test)
    assert collect_keys(split.test) == get_lowest_hash_keys(range(n), n_test)
    assert collect_keys(split.train) == set(range(n)) - collect_keys(split.test)


def test_multi_pass_cutoff_search(spark, monkeypatch):
    monkeypatch.setattr(split_module, "DIGITS_PER_PASS", 1)
    split = train_test_split(spark.range(5_000), "id")
    assert collect_keys(split.test) == get_lowest_hash_keys(range(5_000), 1_000)


def test_split_respects_fraction_and_seed_regardless_of_partitioning(spark):
    df = spark.range(-50, 50).repartition(7)
    split = train_test_split(df, "id", test_share=0.07, seed=1)
    assert collect_keys(split.test) == get_lowest_hash_keys(range(-50, 50), 7, seed=1)


def test_each_group_is_split_independently(spark):
    df = spark.range(3_000).withColumn("group", nullif(col("id") % 3, lit(0)))
    expected = set().union(
        *(get_lowest_hash_keys(range(start, 3_000, 3), 200) for start in range(3))
    )
    assert collect_keys(train_test_split(df, "id", by="group").test) == expected


def test_hash_split_approximates_fraction_and_is_independent_of_other_rows(spark):
    def get_holdout_keys(n):
        return collect_keys(spark.range(n).where(assign_split_by_hash("id") == "test"))

    assert len(get_holdout_keys(10_000)) == pytest.approx(2_000, rel=0.05)
    assert get_holdout_keys(100) == {
        key for key in get_holdout_keys(10_000) if key < 100
    }


@pytest.mark.parametrize("share", [0, 1, -0.2])
def test_rejects_invalid_test_fraction(spark, share):
    with pytest.raises(ValueError, match="between 0 and 1"):
        train_test_split(spark.range(5), "id", share)
