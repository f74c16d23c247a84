"""Check that sketch estimates stay within their stated error bounds of the exact values."""

import numpy as np
import pandas as pd
import pytest

from modelyard import plans
from modelyard.datasets import TUMOR, WINE
from modelyard.operators.drift import compute_ks_distance
from modelyard.operators.profile import sketch_features
from modelyard.plans.prepared import (
    REGRESSION,
    read_scorable_requests,
    read_prediction_actual_pairs,
)
from tests.support import INF, NAN, index_by_key, to_records, read_input_table


def assert_quantiles(row, values, probabilities, tolerance):
    estimates = [row[f"p{probability * 100:02.0f}"] for probability in probabilities]
    assert estimates == sorted(estimates)
    for probability, estimate in zip(probabilities, estimates):
        assert np.mean(values < estimate) <= probability + tolerance
        assert np.mean(values <= estimate) >= probability - tolerance


def get_finite_values(column):
    values = np.asarray(column, dtype=float)
    return values[np.isfinite(values)]


def exact_ks_distance(a, b):
    points = np.concatenate([a, b])
    cdfs = [
        np.searchsorted(np.sort(sample), points, side="right") / len(sample)
        for sample in (a, b)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


@pytest.fixture(scope="module", params=["medium", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def weekly_requests(spark, tables):
    requests = read_scorable_requests(spark, tables, "received_at").toPandas()
    week_starts = requests["received_at"].dt.to_period("W").dt.start_time.dt.date
    return dict(list(requests.groupby(week_starts)))


def test_tumor_profile(spark, tables):
    profile = index_by_key(plans.tumor_profile_approx(spark, tables), "feature")
    samples = read_input_table(tables, TUMOR.table)
    assert sorted(profile) == list(TUMOR.features)
    for feature, row in profile.items():
        values = get_finite_values(samples[feature])
        expected = (len(values), values.min(), values.max())
        assert (row["n_finite"], row["min_value"], row["max_value"]) == expected
        assert row["n_distinct"] == pytest.approx(
            len(np.unique(values)), rel=0.05, abs=2
        )
        assert_quantiles(row, values, (0.01, 0.5, 0.99), 0.005)


def test_profile_handles_high_cardinality_and_empty_columns(spark):
    df = spark.range(0, 200_000, 1, 8).selectExpr(
        "sqrt(id) AS many", "IF(id = 0, -0D, 0D) AS zero", "double('NaN') AS void"
    )
    profile = index_by_key(sketch_features(df, df.columns, [0.01, 0.5]), "feature")
    assert profile["many"]["n_distinct"] == pytest.approx(200_000, rel=0.05)
    assert_quantiles(profile["many"], np.sqrt(np.arange(200_000)), (0.01, 0.5), 0.005)
    assert profile["zero"]["n_distinct"] == 1
    empty_stats = {"n_finite": 0, "min_value": None, "max_value": None, "n_distinct": 0}
    assert profile["void"] == {
        "feature": "void",
        **empty_stats,
        "p01": None,
        "p50": None,
    }
    assert to_records(sketch_features(df.limit(0), ["void"], [0.01, 0.5])) == [
        profile["void"]
    ]


def test_request_quantiles(spark, tables, weekly_requests):
    result = index_by_key(
        plans.request_quantiles_approx(spark, tables), "week_start", "feature"
    )
    assert len(result) == len(weekly_requests) * len(WINE.features)
    for (week, feature), row in result.items():
        values = weekly_requests[week][feature].to_numpy()
        assert row["n"] == len(values)
        assert_quantiles(row, values, (0.05, 0.25, 0.5, 0.75, 0.95), 0.01)


def test_request_drift_distance(spark, tables, weekly_requests):
    result = index_by_key(
        plans.request_drift_distance_approx(spark, tables), "week_start", "feature"
    )
    samples = read_input_table(tables, WINE.table)
    assert len(result) == len(weekly_requests) * len(WINE.features)
    assert {row["drifted"] for row in result.values()} == {True, False}
    for (week, feature), row in result.items():
        values = weekly_requests[week][feature].to_numpy()
        baseline = get_finite_values(samples[feature])
        assert (row["n"], row["n_baseline"]) == (len(values), len(baseline))
        assert row["distance"] == pytest.approx(
            exact_ks_distance(values, baseline), abs=0.005
        )
        assert row["drifted"] == (row["distance"] > 0.2)


@pytest.mark.parametrize(
    ("current", "training", "expected"),
    [
        ([1, 1, 1], [1, 1, NAN, INF], 0),
        ([1], [2, 3], 1),
        ([1, 2, 2, 2], [1, 1, 1, 2], 0.5),
        ([1], [NAN], None),
    ],
)
def test_ks_distance_handles_ties_and_missing_baseline(
    spark, current, training, expected
):
    current_df, training_df = (
        spark.createDataFrame(pd.DataFrame({"x": x}, dtype=float))
        for x in (current, training)
    )
    (row,) = to_records(compute_ks_distance(current_df, training_df, ["x"], []))
    assert row["distance"] == pytest.approx(expected, abs=0.005)


def test_error_quantiles(spark, awkward):
    result = index_by_key(
        plans.error_quantiles_approx(spark, awkward), "model_name", "model_version"
    )
    pairs = read_prediction_actual_pairs(spark, awkward, REGRESSION).toPandas()
    pairs_by_version = dict(list(pairs.groupby(["model_name", "model_version"])))
    assert set(result) == set(pairs_by_version)
    for version, row in result.items():
        errors = (
            (
                pairs_by_version[version]["prediction"]
                - pairs_by_version[version]["actual"]
            )
            .abs()
            .to_numpy()
        )
        assert (row["n"], row["max_error"]) == (len(errors), errors.max())
        assert_quantiles(row, errors, (0.5, 0.9, 0.99), 0.005)
