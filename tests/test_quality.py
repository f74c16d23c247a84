"""Tests for metrics, quality gates and drift measures on inputs with known expected results."""

import math

import pytest
from pyspark.sql.functions import col, explode, lit

from modelyard.functions.metrics import regression_errors
from modelyard.functions.versions import Version, next_major_version, next_minor_version
from modelyard.operators.drift import (
    compute_binned_baselines,
    compute_class_distribution_drift,
    compute_feature_drift,
    compute_mean_shift,
)
from modelyard.operators.gates import evaluate_holdout_gates
from modelyard.operators.profile import compute_table_shape
from modelyard.session import create_local_dataframe
from tests.support import NAN, index_by_key, to_records


def make_predictions_df(spark, labels, predictions):
    rows = ({"label": label, "prediction": p} for label, p in zip(labels, predictions))
    return create_local_dataframe(spark, rows, "label double, prediction double")


@pytest.mark.parametrize(
    ("labels", "predictions", "expected"),
    [
        ([1, 2, 3], [1, 2, 5], (3, 2 / 3, 4 / 3, -1)),
        ([1, 2, 3, 50, None], [1, 2, 5, None, 9], (3, 2 / 3, 4 / 3, -1)),
        ([0.1] * 3, [0.1] * 3, (3, 0, 0, 1)),
        ([4, 4], [4, 6], (2, 1, 2, 0)),
        ([4], [6], (1, 2, 4, None)),
        ([], [], (0, None, None, None)),
    ],
)
def test_regression_errors(spark, labels, predictions, expected):
    actual = (
        make_predictions_df(spark, labels, predictions)
        .agg(*regression_errors("label"))
        .first()
    )
    assert tuple(actual) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("predictions", "n_test", "failed"),
    [
        ([1] * 7 + [0] * 3, 10, set()),
        ([1] * 6 + [0] * 4, 10, {"min_accuracy"}),
        ([1] * 9 + [None], 10, {"not_null"}),
        ([1] * 8 + [3, NAN], 10, {"class_domain"}),
        ([1] * 9, 10, {"row_count"}),
        ([], 0, {"row_count", "min_accuracy"}),
    ],
)
def test_quality_gates_fail_independently(spark, predictions, n_test, failed):
    gates = index_by_key(
        evaluate_holdout_gates(
            make_predictions_df(spark, [1] * 10, predictions), "label", 3, n_test
        ),
        "gate",
    )
    assert list(gates) == ["not_null", "row_count", "class_domain", "min_accuracy"]
    assert {
        name for name, gate in gates.items() if gate["passed"] is not True
    } == failed


def test_feature_drift_flags_only_shifted_distribution(spark):
    training_df = spark.range(1_000).selectExpr(
        "double(id) AS x", "1D AS flat", "double(NULL) AS void"
    )
    current_df = training_df.withColumn("shift", explode(lit([0, 400])))
    current_df = current_df.withColumns(
        {"x": col("x") + col("shift"), "void": lit(1.0)}
    )
    baselines = compute_binned_baselines(training_df, ["x", "flat", "void"])
    drift = index_by_key(
        compute_feature_drift(current_df, baselines, ["shift"]), "shift", "feature"
    )
    assert (drift[0, "x"]["psi"], drift[0, "x"]["drifted"]) == (0, False)
    assert drift[400, "x"]["drifted"]
    for feature in ("flat", "void"):
        assert (drift[0, feature]["psi"], drift[0, feature]["drifted"]) == (None, None)

    renamed_df = current_df.withColumnRenamed("shift", "by")
    shifts = index_by_key(
        compute_mean_shift(renamed_df, baselines, ["by"]), "by", "feature"
    )
    assert shifts[400, "x"]["shift"] == pytest.approx(
        400 / math.sqrt((1_000**2 - 1) / 12)
    )
    assert shifts[400, "x"]["n_outside"] == 400
    for feature in ("flat", "void"):
        assert (shifts[0, feature]["shift"], shifts[0, feature]["n_outside"]) == (
            None,
            0,
        )


def test_class_distribution_drift_includes_new_and_missing_classes(spark):
    weeks = {1: [0, 0, 1, 1], 2: [1, 0], 3: [1, 2]}
    rows = [
        {"model": "m", "week": week, "prediction": p}
        for week in weeks
        for p in weeks[week]
    ]
    predictions_df = create_local_dataframe(
        spark, rows, "model string, week int, prediction int"
    )
    drift = index_by_key(
        compute_class_distribution_drift(predictions_df, ["model"], "week"), "week"
    )
    assert [drift[week]["psi"] for week in (1, 2)] == [0, 0]
    assert drift[3]["psi"] == pytest.approx(2 * (0.5 - 1e-6) * math.log(0.5 / 1e-6))


def test_table_shape(spark):
    assert to_records(compute_table_shape(spark.range(7).withColumn("x", lit(1)))) == [
        {"n_rows": 7, "n_columns": 2}
    ]


def test_versions_compare_numerically():
    assert max(["v2.9", "v2.10", "v1.30"], key=Version.parse) == "v2.10"
    assert next_minor_version("v1.0", ["v1.2", "v2.7"]) == "v1.3"
    assert next_major_version("v1.4") == "v2.0"
    with pytest.raises(ValueError, match="vMAJOR.MINOR"):
        Version.parse("1.0.0")
