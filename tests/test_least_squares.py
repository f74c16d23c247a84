import numpy as np
import pandas as pd
import pytest

from modelyard.functions.moments import Moments
from modelyard.model import LINEAR, Model
from modelyard.operators.least_squares import (
    collect_moments,
    fit_linear,
    compute_moments_per_group,
)
from modelyard.operators.scoring import predict, predict_per_model
from tests.support import INF, index_by_key

RNG = np.random.default_rng(3)
A, B, NOISE = RNG.normal(size=(3, 500))


def make_df(spark, **columns):
    return spark.createDataFrame(pd.DataFrame(columns)).repartition(3)


def reference_mse(y, *features):
    design_matrix = np.column_stack(
        [np.ones(len(y)), *(x - x.mean() for x in features)]
    )
    return np.mean((design_matrix @ np.linalg.lstsq(design_matrix, y)[0] - y) ** 2)


def compute_model_mse(model, df):
    scored_pdf = predict(model, df).toPandas()
    return np.mean((scored_pdf["prediction"] - scored_pdf["y"]) ** 2)


def test_recovers_coefficients_from_noiseless_data(spark):
    model = fit_linear(make_df(spark, a=A, b=B, y=1 + 2 * A - 3 * B), ["a", "b"], "y")
    assert [model.intercept, *model.coefficients] == pytest.approx([1, 2, -3], abs=1e-9)


def test_fits_features_with_large_offset_and_different_scales(spark):
    a, b, y = 1e9 + A, 1e-7 * B, 2 * A + B + NOISE
    df = make_df(spark, a=a, b=b, y=y)
    model = fit_linear(df, ["a", "b"], "y")
    assert compute_model_mse(model, df) == pytest.approx(
        reference_mse(y, a, B), rel=1e-6
    )


def test_fit_is_optimal_with_collinear_and_constant_features(spark):
    y = A + B + NOISE
    df = make_df(
        spark, a=A, b=B, mix=1000 * (A - 2 * B) + 5, same=np.full(len(A), 0.1), y=y
    )
    model = fit_linear(df, ["a", "b", "mix", "same"], "y")
    assert compute_model_mse(model, df) == pytest.approx(
        reference_mse(y, A, B), rel=1e-9
    )


def test_underdetermined_system_is_fitted_exactly(spark):
    df = make_df(spark, a=A[:2], b=B[:2], y=NOISE[:2])
    assert compute_model_mse(fit_linear(df, ["a", "b"], "y"), df) == pytest.approx(
        0, abs=1e-20
    )


def test_constant_label_is_predicted_exactly(spark):
    df = make_df(spark, a=A, y=np.full(len(A), 0.1))
    assert compute_model_mse(fit_linear(df, ["a"], "y"), df) == 0


def test_fit_returns_none_for_empty_input(spark):
    assert fit_linear(make_df(spark, a=A, y=B).where("false"), ["a"], "y") is None


def test_merged_moments_compute_metrics_for_any_coefficients(spark):
    y, group = A + NOISE, np.arange(len(A)) % 2
    moments_by_group = collect_moments(
        make_df(spark, a=A, b=B, y=y, group=group), ["a", "b", "y"], ["group"]
    )
    merged = moments_by_group[0,] + moments_by_group[1,]
    expected = np.mean((0.5 + 2 * A - B - y) ** 2)
    assert merged.n == len(A)
    assert merged.mse(0.5, [2, -1]) == pytest.approx(expected)
    assert merged.r2(0.5, [2, -1]) == pytest.approx(1 - expected / y.var())
    assert merged.mse(*merged.solve()) == pytest.approx(reference_mse(y, A, B))


def test_each_model_requires_only_its_own_features(spark):
    models = [
        Model(LINEAR, ["b", "a"], 1.0, [10.0, 100.0]),
        Model(LINEAR, ["a"], 0.5, [2.0]),
    ]
    df = make_df(spark, id=[0, 1, 2], a=[1.0, 1.0, INF], b=[2.0, INF, 2.0])
    scored = index_by_key(predict_per_model(models, df, "id"), "id", "model_number")
    predictions = [scored[key]["prediction"] for key in sorted(scored)]
    assert predictions == [121.0, 2.5, None, 2.5, None, None]
    assert predict_per_model([], df, "id").isEmpty()


def test_extreme_outlier_does_not_cause_precision_loss(spark):
    a, b, noise = np.random.default_rng(5).normal(size=(3, 5_000))
    y, group = a - b + noise, np.arange(5_000) % 2
    a[4_000] = b[4_000] = 1e8
    df = make_df(spark, a=a, b=b, y=y, group=group)
    columns = ["a", "b", "y"]
    assert compute_model_mse(fit_linear(df, ["a", "b"], "y"), df) == pytest.approx(
        reference_mse(y, a, b), rel=1e-7
    )

    moments_by_group = collect_moments(df, columns, ["group"])
    for group_id, packed in compute_moments_per_group(df, columns, ["group"]).collect():
        expected_mse = reference_mse(
            *(values[group == group_id] for values in (y, a, b))
        )
        for moments in (
            moments_by_group[group_id,],
            Moments.unpacked(packed, len(columns)),
        ):
            assert moments.mse(*moments.solve()) == pytest.approx(
                expected_mse, rel=1e-7
            )
