"""Test scoring with more stored models than can be loaded at once."""

from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from modelyard import plans
from modelyard.cli import JOBS
from modelyard.datasets import HOUSING
from modelyard.model import BOOSTED, LINEAR, Model, nodes_to_arrow
from modelyard.operators.fleet import (
    classify_with_ensembles,
    predict_with_linear_models,
)
from modelyard.sources.model_store import ModelStore
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    make_data_dir,
    to_records,
)

N_MODELS = 1_000


def make_fleet_and_rows(spark, out, model_factory):
    """Save 1,000 versions of a model and return their catalogue and a skewed input DataFrame.

    Two thirds of the rows request the first version.
    """
    store = ModelStore(spark, out)
    models = enumerate(map(model_factory, range(N_MODELS)))
    store.save(
        replace(model, model_name="m", model_version=f"v1.{n}") for n, model in models
    )
    version_expr = f"IF(id % 3 = 0, id % {N_MODELS + 1}, 0) AS n"
    df = spark.range(0, 9_009, 1, 6)
    df = df.selectExpr("id", "'m' AS model_name", version_expr, "id % 7 * 150D AS x")
    return store.catalogue(lit(True)), df.withColumn("used_version", expr("'v1.' || n"))


def test_scores_1000_linear_models_in_one_job(spark, out, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.shuffle.partitions": "12",
        }
    )
    models_df, df = make_fleet_and_rows(
        spark, out, lambda n: Model(LINEAR, ["x"], float(n), [2.0])
    )
    scored = predict_with_linear_models(df, models_df, ["id", "x"], broadcast_bytes=0)
    for row in scored.collect():
        assert row["prediction"] == (
            row["n"] + 2 * row["x"] if row["n"] < N_MODELS else None
        )
    assert "skew=true" in scored._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(Exception, match="can't score these rows"):
        predict_with_linear_models(df, models_df, ["id"]).collect()


def test_scores_1000_ensembles_in_one_job(spark, out, many_chunks):
    def make_stump(n):
        root = {
            "node": 0,
            "feature": 0,
            "threshold": float(n),
            "left_node": 1,
            "right_node": 2,
        }
        nodes = (root, {"node": 1, "leaf": [-1.0]}, {"node": 2, "leaf": [1.0]})
        return Model(
            BOOSTED, ["x"], nodes=nodes_to_arrow(node | {"tree": 0} for node in nodes)
        )

    models_df, df = make_fleet_and_rows(spark, out, make_stump)
    df = df.withColumn("x", expr("IF(id = 1, NULL, x)"))
    scored = classify_with_ensembles(df, models_df, ["x"], "id", rows_per_part=40)
    scored = index_by_key(scored.withColumn("task", spark_partition_id()), "id")
    assert len(scored) == 9_009 and scored.pop(1)["prediction"] is None
    for row in scored.values():
        assert row["found"] == (row["n"] < N_MODELS)
        assert row["prediction"] == (row["x"] > row["n"] if row["found"] else None)
    assert len({row["task"] for row in scored.values() if row["n"] == 0}) > 10


def test_fleet_save_is_idempotent_and_stored_models_reproduce_scores(
    spark, medium, out
):
    initial_scores = plans.housing_score_model_fleet(spark, medium, out).toArrow()
    assert_matches_sql(initial_scores, "housing_score_model_fleet", medium)
    store = ModelStore(spark, out)
    n_saved = store.rows().count()
    plans.housing_score_model_fleet(spark, medium, out)
    assert store.rows().count() == n_saved > 500
    assert_same_rows(
        plans.housing_score_model_fleet(spark, medium, store=out), initial_scores
    )
    block = next(
        row for row in to_records(initial_scores) if row["used_version"] == "v1.10"
    )
    model = store.load(f"housing/{block['district']}", "v1.10")
    assert int(model.details["n_fitted"]) == block["n_fitted"]


def test_fits_district_with_constant_and_collinear_features(spark, tmp_path):
    features = np.random.default_rng(3).normal(size=(140, 8))
    features[:, 5], features[:, 6], features[:, 7] = 2 * features[:, 0], 37.1, 0.0
    features[:40, 6:] = 11.3
    blocks = [
        dict(zip(HOUSING.fields, [*x, sum(x[:3])]))
        | {"block_id": block_id, "district": "" if block_id >= 40 else " "}
        | {"recorded_at": datetime(2024, 1, 1) + timedelta(days=block_id - 40)}
        for block_id, x in enumerate(features.tolist())
    ]
    data_dir = make_data_dir(tmp_path, housing_blocks=blocks)
    predictions = index_by_key(
        plans.housing_score_model_fleet(spark, data_dir), "block_id"
    )
    assert [predictions[block_id]["n_fitted"] for block_id in (74, 75, 139)] == [
        None,
        35,
        98,
    ]
    for block in blocks[75:]:
        assert predictions[block["block_id"]]["prediction"] == pytest.approx(
            block["target_price"]
        )
