"""Test that stored ensemble scores match Spark ML and a reference tree traversal."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from modelyard.datasets import WINE, Dataset
from modelyard.functions.tree_scores import TreeEnsemble
from modelyard.model import FOREST, Model, nodes_to_arrow
from modelyard.operators.features import assemble_features
from modelyard.operators.scoring import predict, predict_proba, predict_routed
from modelyard.session import create_local_dataframe
from modelyard.sources.model_store import open_store
from tests.support import INF, NAN, index_by_key, to_records


@pytest.fixture
def spark_models(monkeypatch):
    """Capture the Spark ML models fitted during a test."""
    fitted_models = []
    for estimator in (GBTClassifier, RandomForestClassifier):

        def spy_fit(self, df, params, original=estimator.fit):
            fitted_models.append(original(self, df, params))
            return fitted_models[-1]

        monkeypatch.setattr(estimator, "fit", spy_fit)
    return fitted_models


def assert_matches_spark_scores(spark_model, model, df):
    spark_scores_df = spark_model.transform(assemble_features(df, model.feature_names))
    probabilities_df = spark_scores_df.select(
        "sample_id", vector_to_array("probability").alias("p")
    )
    expected = index_by_key(probabilities_df, "sample_id")
    for row in to_records(predict_proba(model, df)):
        assert row["probabilities"] == pytest.approx(
            expected[row["sample_id"]]["p"], abs=1e-12
        )
        assert row["probabilities"][row["prediction"]] == max(row["probabilities"])


def reference_predict_proba(model, features):
    nodes = {(node["tree"], node["node"]): node for node in to_records(model.nodes)}
    leaves = []
    for tree in sorted({tree for tree, _ in nodes}):
        node = nodes[tree, 0]
        while node["leaf"] is None:
            goes_left = (
                features[model.feature_names[node["feature"]]] <= node["threshold"]
            )
            node = nodes[tree, node["left_node" if goes_left else "right_node"]]
        leaves.append(node["leaf"])
    return np.mean(leaves, axis=0).tolist()


def make_random_forest(*leaf_counts):
    """Build a forest of randomly shaped trees with the given leaf counts and integer thresholds."""
    rng, nodes = np.random.default_rng(0), []
    for tree, n_leaves in enumerate(leaf_counts):
        leaves = [0]
        for left in range(1, 2 * n_leaves - 1, 2):
            node = leaves.pop(rng.integers(len(leaves)))
            split = {
                "feature": rng.integers(4),
                "threshold": float(rng.integers(-2, 3)),
            }
            nodes.append(
                dict(split, tree=tree, node=node, left_node=left, right_node=left + 1)
            )
            leaves += [left, left + 1]
        nodes += [
            {"tree": tree, "node": node, "leaf": list(rng.random(3))} for node in leaves
        ]
    return Model(FOREST, list(WINE.features), nodes=nodes_to_arrow(nodes))


def test_traversal_is_used_only_for_large_trees_or_small_batches(monkeypatch):
    ensemble = make_random_forest(2, 20, 300).ensemble
    traversed_roots = []

    def spy_descend(self, root, values, original=TreeEnsemble._descend):
        traversed_roots.append(root)
        return original(self, root, values)

    monkeypatch.setattr(TreeEnsemble, "_descend", spy_descend)
    ensemble.classify(np.zeros((4, 10_000)))
    assert traversed_roots == [ensemble.roots[-1]]
    ensemble.classify(np.zeros((4, 10)))
    assert traversed_roots[1:] == list(ensemble.roots)


def test_scores_are_bitwise_identical_across_batch_sizes():
    ensemble = make_random_forest(1, 2, 7, 300, 32, 33, 1).ensemble
    values = [-2, -1, -0.0, 0, 1, math.nextafter(1, INF), 2, NAN, INF, -INF]
    columns = np.random.default_rng(1).choice(values, (4, 5_000))
    batch_results = [
        ensemble.classify(batch)
        for batch in np.hsplit(columns, [0, *range(1, 5_000, 40)])
    ]
    for expected, parts in zip(ensemble.classify(columns), zip(*batch_results)):
        assert np.array_equal(expected, np.concatenate(parts))


def test_rows_use_routed_model_and_values_at_threshold_go_left(spark, small):
    models = open_store(spark, small).load_versions("wine")
    base_features = dict(zip(WINE.features, (13.0, 2.0, 2.4, 19.0)))
    rows = [
        base_features
        | {model.feature_names[node["feature"]]: value, "choice": model_index}
        for model_index, model in enumerate(models)
        for node in to_records(model.nodes[:12])
        if node["leaf"] is None
        for value in (node["threshold"], math.nextafter(node["threshold"], INF))
    ]
    schema = ", ".join(f"{name} double" for name in WINE.features) + ", choice int"
    for row in to_records(
        predict_routed(
            models, col("choice"), create_local_dataframe(spark, rows, schema)
        )
    ):
        assert row["used_version"] == models[row["choice"]].model_version
        assert row["probabilities"] == pytest.approx(
            reference_predict_proba(models[row["choice"]], row)
        )


def test_ties_resolve_to_lowest_class_and_invalid_inputs_yield_null(spark):
    leaf = {"tree": 0, "node": 0, "feature": None, "leaf": [0.0, 0.5, 0.5]}
    df = create_local_dataframe(
        spark, [{"x": x} for x in (1.0, None, NAN, -INF)], "x double"
    )
    scored = to_records(
        predict_proba(Model(FOREST, ["x"], nodes=nodes_to_arrow([leaf])), df)
    )
    assert [row["prediction"] for row in scored] == [1, None, None, None]
    assert [row["probabilities"] for row in scored[1:]] == [None] * 3


def test_scores_tree_with_more_than_256_leaves(spark):
    depth = 9
    nodes = [
        {"tree": 0, "node": i, "feature": None, "leaf": [0.0, float(i - 2**depth + 1)]}
        for i in range(2**depth - 1, 2 ** (depth + 1) - 1)
    ]
    for i in range(2**depth - 1):
        level = (i + 1).bit_length() - 1
        midpoint = (i + 1 - 2**level + 0.5) * 2 ** (depth - level) - 0.5
        children = {"left_node": 2 * i + 1, "right_node": 2 * i + 2}
        nodes.append(
            {"tree": 0, "node": i, "feature": 0, "threshold": midpoint} | children
        )
    scored = predict_proba(
        Model(FOREST, ["id"], nodes=nodes_to_arrow(nodes)), spark.range(2**depth)
    )
    assert all(row["probabilities"][1] == row["id"] for row in to_records(scored))


POINTS_DATASET = Dataset("points", "points", "id", ("x", "y"), "label", n_classes=3)
