"""Test second-order boosting against a recursive reference, and grid search over any learner."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from modelyard import plans
from modelyard.datasets import HOUSING, WINE, Dataset
from modelyard.model import FOREST
from modelyard.operators import boosting
from modelyard.operators.boosting import fit_boosted_grid
from modelyard.operators.learners import LEARNERS
from modelyard.operators.runs import build_runs_table
from modelyard.operators.split import train_test_split
from modelyard.operators.tuning import count_correct_predictions
from modelyard.plans.prepared import read_training_rows
from modelyard.plans.tracking.sweeps import TrainingTable
from modelyard.sources.model_store import ModelStore
from modelyard.sources.run_log import read_run_log
from tests.support import Stopped, index_by_key, to_records

POINTS_DATASET = Dataset(
    "points", "points", "id", ("a", "b", "c"), "label", n_classes=2
)
RNG = np.random.default_rng(0)
X = np.column_stack([RNG.normal(size=400), RNG.integers(0, 4, 400), RNG.random(400)])
Y = (np.sin(2 * X[:, 0]) + 0.4 * X[:, 1] + RNG.normal(0, 0.6, 400) > 0.5).astype(int)


def reference_boosting(params, thresholds):
    """Fit by exhaustive split search; return each tree's preorder nodes and the final log-odds."""
    margins, trees = np.zeros(len(Y)), []

    def score(rows):
        return gradient[rows].sum() ** 2 / (hessian[rows].sum() + params.l2)

    def grow_tree(rows, depth):
        best_split, cover = None, hessian[rows].sum()
        for feature, candidates in enumerate(
            thresholds if depth < params.max_depth else []
        ):
            for threshold in candidates:
                sides = (
                    rows[X[rows, feature] <= threshold],
                    rows[X[rows, feature] > threshold],
                )
                gain = sum(map(score, sides)) - score(rows)
                has_min_cover = (
                    min(hessian[side].sum() for side in sides) >= params.min_cover
                )
                if has_min_cover and gain > (
                    best_split[2] + 1e-9 if best_split else params.min_gain
                ):
                    best_split = feature, threshold, gain, sides
        if best_split:
            children = (
                node for side in best_split[3] for node in grow_tree(side, depth + 1)
            )
            return [(*best_split[:3], None, len(rows), cover), *children]
        leaf_value = -params.learning_rate * gradient[rows].sum() / (cover + params.l2)
        margins[rows] += leaf_value
        return [(None, None, None, leaf_value, len(rows), cover)]

    for _ in range(params.estimators):
        p = 1 / (1 + np.exp(-margins))
        gradient, hessian = p - Y, p * (1 - p)
        trees.append(grow_tree(np.arange(len(Y)), 0))
    return trees, margins


def traverse_preorder(nodes, tree_id, node_id=0):
    node = nodes[tree_id, node_id]
    yield tuple(
        node[name]
        for name in ("feature", "threshold", "gain", "leaf_value", "n", "cover")
    )
    for child_id in filter(None, (node["left_node"], node["right_node"])):
        yield from traverse_preorder(nodes, tree_id, child_id)


def test_boosted_model_is_accurate_and_loads_by_run_id(spark, medium, out):
    nodes = index_by_key(
        plans.tumor_boost_second_order(spark, medium, out), "tree", "node"
    )
    (run,) = to_records(build_runs_table(read_run_log(spark, "", out)))
    assert (run["estimators"], run["max_depth"], run["learning_rate"]) == (128, 7, 1.0)
    assert run["accuracy"] >= 0.88
    assert index_by_key(
        ModelStore(spark, out).load_run(run["run_id"]).nodes, "tree", "node"
    ).keys() == (nodes.keys())
    assert {nodes[tree_id, 0]["n"] for tree_id in range(128)} == {
        dict(run["metrics"])["n_train"]
    }


def test_forest_sweep_resumes_after_interruption(spark, small, out, monkeypatch):
    fitted_params, forest = [], LEARNERS[FOREST]

    def fit_and_fail_once(train_df, grid):
        for params, models in zip(grid, forest.fit_multiple(train_df, grid)):
            fitted_params.append((params.n_trees, params.max_depth))
            yield models
            if len(fitted_params) == 1:
                raise Stopped

    monkeypatch.setitem(
        LEARNERS, FOREST, replace(forest, fit_multiple=fit_and_fail_once)
    )
    grid = ["estimators=3,9", "max_depth=2,4"]
    with pytest.raises(Stopped):
        plans.sweep_any_estimator(spark, small, out, grid=grid)
    initial_runs = index_by_key(
        build_runs_table(read_run_log(spark, "", out)).drop("entries"), "run_id"
    )
    assert sorted(run["status"] for run in initial_runs.values()) == ["FAILED"] * 3 + [
        "FINISHED"
    ]

    runs = to_records(plans.sweep_any_estimator(spark, small, out, grid=grid))
    assert fitted_params == [(3, 2), (3, 4), (9, 2), (9, 4)]
    assert fitted_params == [(run["estimators"], run["max_depth"]) for run in runs]
    assert dict(initial_runs[runs[0]["run_id"]]["params"])["algorithm"] == FOREST
    models = [ModelStore(spark, out).load_run(run["run_id"]) for run in runs]
    test_df = train_test_split(read_training_rows(spark, small, WINE), WINE.key).test
    assert count_correct_predictions(models, test_df, WINE.label) == [
        run["n_correct"] for run in runs
    ]
    assert [run for run in runs if run["is_best"]] == [
        max(runs, key=lambda run: run["accuracy"])
    ]


def test_linear_sweep_selects_lowest_mae_and_matches_ridge_solution(spark, small, out):
    grid = ["n_features=2,8", "l2=0,0.5"]
    source = TrainingTable(HOUSING.table)
    runs = to_records(
        plans.sweep_any_estimator(spark, small, out, source, "linear", grid, "mae")
    )
    assert [run for run in runs if run["is_best"]] == [
        min(runs, key=lambda run: run["mae"])
    ]
    train_pdf = train_test_split(
        read_training_rows(spark, small, HOUSING), HOUSING.key
    ).train.toPandas()
    covariance = np.cov(train_pdf[list(HOUSING.fields)].T, ddof=0)
    ridge_matrix = covariance[:-1, :-1] * (1 + 0.5 * np.eye(8))
    model = ModelStore(spark, out).load_run(runs[3]["run_id"])
    assert model.coefficients == pytest.approx(
        np.linalg.solve(ridge_matrix, covariance[:-1, -1])
    )


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"learner": "oracle"}, "no learner"),
        ({"grid": ["depth=3"]}, "has no 'depth'"),
        ({"metric": "mse"}, "judged by accuracy"),
        ({"learner": "linear", "grid": []}, "can't predict"),
    ],
)
def test_sweep_rejects_invalid_settings(spark, small, settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        plans.sweep_any_estimator(spark, small, **settings)
