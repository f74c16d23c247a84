"""Tests for tree training jobs, covering holdout accuracy and model store contents."""

import hashlib
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from modelyard import plans, streaming
from modelyard.datasets import TUMOR, WINE
from modelyard.model import BOOSTED, Model, nodes_to_arrow
from modelyard.operators import learners, tuning
from modelyard.operators.runs import summarize_runs
from modelyard.operators.scoring import predict
from modelyard.sources.model_store import ModelStore
from modelyard.sources.run_log import read_run_log
from modelyard.sources.tables import Table
from modelyard.streaming import serving
from modelyard.streaming.runner import TriggerConfig
from tests.support import (
    Stopped,
    append_input_file,
    index_by_key,
    connect_duckdb,
    split_table,
    make_data_dir,
    to_records,
    read_input_table,
)

# Use a few shallow trees for speed; these tests check run tracking rather than model quality.
SMALL_PARAM_GRID = {
    "estimators": (2, 4),
    "max_depths": (2,),
    "learning_rates": (0.1, 1.0),
}


def get_valid_labels(data_dir, dataset):
    return {
        row[dataset.key]: row["label"]
        for row in to_records(read_input_table(data_dir, dataset.table))
        if row["label"] in range(dataset.n_classes)
        and all(
            row[name] is not None and math.isfinite(row[name])
            for name in dataset.features
        )
    }


def get_holdout_labels(data_dir, dataset):
    labels = get_valid_labels(data_dir, dataset)
    keys = sorted(labels, key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest())
    return {key: labels[key] for key in keys[: -(-len(keys) // 5)]}


def assert_holdout_accuracy(result, data_dir, dataset, min_accuracy):
    rows = index_by_key(result, dataset.key)
    labels = get_holdout_labels(data_dir, dataset)
    assert {key: row["label"] for key, row in rows.items()} == labels
    for row in rows.values():
        probabilities = [row[f"p{index}"] for index in range(dataset.n_classes)]
        assert sum(probabilities) == pytest.approx(1) and min(probabilities) >= 0
        assert row["prediction"] == probabilities.index(max(probabilities))
    accuracy = np.mean([row["prediction"] == row["label"] for row in rows.values()])
    assert accuracy >= min_accuracy
    assert accuracy > max(Counter(labels.values()).values()) / len(labels)


def read_logged_runs(spark, store_dir):
    return index_by_key(
        summarize_runs(read_run_log(spark, "", store_dir), ["learning_rate"]), "run_id"
    )


def compute_january_accuracy(responses, data_dir):
    feedback = connect_duckdb(data_dir).sql(
        """SELECT request_id, label FROM wine_feedback SEMI JOIN (
            FROM wine_requests WHERE received_at < '2025-02-01') USING (request_id)"""
    )
    pairs = [
        (responses[key]["prediction"], label) for key, label in feedback.fetchall()
    ]
    return np.mean(
        [prediction == label for prediction, label in pairs if prediction is not None]
    )


def test_tumor_boosted_holdout(spark, medium):
    result = plans.tumor_boosted_holdout(spark, medium, estimators=10, max_depth=3)
    assert_holdout_accuracy(result, medium, TUMOR, 0.85)


def test_boosted_holdout_excludes_invalid_samples(spark, awkward):
    result = plans.tumor_boosted_holdout(spark, awkward, estimators=3, max_depth=2)
    assert_holdout_accuracy(result, awkward, TUMOR, 0.70)


def test_algorithm_challenge(spark, medium, out):
    result = index_by_key(
        plans.tumor_algorithm_challenge(spark, medium, out), "algorithm"
    )
    champion = result["boosted"]
    challenger = result["forest"]
    assert min(champion["accuracy"], challenger["accuracy"]) >= 0.88
    assert (
        len({row["n_correct"] - row["n_only_correct"] for row in result.values()}) == 1
    )
    assert (
        challenger["chosen"]
        == (challenger["accuracy"] > champion["accuracy"])
        != champion["chosen"]
    )
    saved = {
        m.model_version: m.algorithm
        for m in ModelStore(spark, out).load_versions("tumor")
    }
    assert saved == {"v1.0": "boosted"} | (
        {"v2.0": "forest"} if challenger["chosen"] else {}
    )
    assert len(read_logged_runs(spark, out)) == 2


def test_reloaded_sweep_models_reproduce_logged_accuracy(spark, small, out):
    first_sweep = to_records(
        plans.tumor_sweep_and_track(spark, small, out, **SMALL_PARAM_GRID)
    )
    run_params = [
        (run["run_seq"], run["estimators"], run["learning_rate"]) for run in first_sweep
    ]
    assert run_params == [(1, 2, 0.1), (2, 2, 1.0), (3, 4, 0.1), (4, 4, 1.0)]
    runs_before = read_logged_runs(spark, out)
    labels = get_holdout_labels(small, TUMOR)
    samples = spark.read.parquet(f"{small}/{TUMOR.table}.parquet")
    for run in first_sweep:
        model = ModelStore(spark, out).load_run(run["run_id"])
        scored = index_by_key(predict(model, samples), TUMOR.key)
        assert len(model.ensemble.roots) == run["estimators"]
        assert (
            sum(scored[key]["prediction"] == y for key, y in labels.items())
            == run["n_correct"]
        )
        assert runs_before[run["run_id"]]["accuracy"] == run["n_correct"] / len(labels)

    plans.tumor_sweep_and_track(spark, small, out, **SMALL_PARAM_GRID)
    runs_after = read_logged_runs(spark, out)
    assert len(runs_after) == 8 and runs_before.items() <= runs_after.items()
    (best_run,) = to_records(plans.best_runs(spark, small, store=out))
    assert best_run["accuracy"] == max(run["accuracy"] for run in first_sweep)
    assert plans.tumor_spot_check(spark, small, out, best_run["run_id"]).count() == 10


def test_invalid_feature_yields_null_prediction_even_if_unused_by_model(
    spark, tmp_path, out
):
    leaf = {"tree": 0, "node": 0, "leaf": [1.0]}
    ModelStore(spark, out).save(
        [Model(BOOSTED, ["f00"], nodes=nodes_to_arrow([leaf]), run_id="narrow")]
    )
    valid_features = dict.fromkeys(TUMOR.features, 1.0)
    samples = [
        valid_features | {"sample_id": 1},
        valid_features | {"sample_id": 2, "f29": math.inf},
    ]
    data_dir = make_data_dir(tmp_path / "data", tumor_samples=samples)
    scored = index_by_key(
        plans.tumor_spot_check(spark, data_dir, out, "narrow"), "sample_id"
    )
    assert [scored[key]["prediction"] for key in (1, 2)] == [1, None]


def test_sweep_resumes_after_failed_fit(spark, small, out, monkeypatch):
    fitted_rates, failing_rates = [], {1.0}

    def fit_with_failures(train, grid, original=learners.fit_boosted_grid):
        for fits in original(train, grid):
            succeeded = {
                i: fit
                for i, fit in fits.items()
                if grid[i].learning_rate not in failing_rates
            }
            fitted_rates.extend({grid[i].learning_rate for i in succeeded})
            yield succeeded
        if failing_rates:
            raise Stopped

    monkeypatch.setattr(learners, "fit_boosted_grid", fit_with_failures)
    with pytest.raises(Stopped):
        plans.tumor_sweep_pick_reload(spark, small, out, **SMALL_PARAM_GRID)
    statuses = Counter(
        (r["learning_rate"], r["status"]) for r in read_logged_runs(spark, out).values()
    )
    assert statuses == {("0.1", "FINISHED"): 2, ("1.0", "FAILED"): 2}
    missing = to_records(
        plans.sweep_missing_runs(spark, small, out, **SMALL_PARAM_GRID)
    )
    assert sorted((row["run_seq"], row["n_attempts"]) for row in missing) == [
        (2, 1),
        (4, 1),
    ]

    failing_rates.clear()
    rows = to_records(
        plans.tumor_sweep_pick_reload(spark, small, out, **SMALL_PARAM_GRID)
    )
    assert fitted_rates == [0.1, 1.0]
    finished = [run for run in read_logged_runs(spark, out).values() if run["counts"]]
    accuracy = np.mean([row["prediction"] == row["label"] for row in rows])
    assert {row["logged_accuracy"] for row in rows} == {accuracy}
    assert accuracy == max(run["accuracy"] for run in finished)


def test_run_interrupted_after_model_save_is_not_marked_finished(
    spark, small, out, stop_after
):
    stop_after("models")
    with pytest.raises(Stopped):
        plans.tumor_sweep_and_track(spark, small, out, "e", (1,), (1,), (1.0,))
    assert [run["status"] for run in read_logged_runs(spark, out).values()] == [None]


def test_train_and_serve(spark, awkward, out):
    responses = index_by_key(
        plans.wine_train_and_serve(spark, awkward, out, "staging"), "request_id"
    )
    baseline = index_by_key(streaming.wine_serve_stream(spark, awkward), "request_id")
    assert responses.keys() == baseline.keys()
    for key, row in responses.items():
        assert all(
            row[name] == baseline[key][name] for name in ("status", *WINE.features)
        )
        name = f"class_{row['prediction']}" if row["status"] == 200 else None
        assert row["predicted_class"] == name
    assert compute_january_accuracy(responses, awkward) >= 0.70

    for row in to_records(Table(spark, f"{out}/responses").read()):
        assert row["message"] and bool(row["errors"]) == (row["input_data"] is None)
    (model_info,) = to_records(Table(spark, f"{out}/model_info").read())
    assert (model_info["environment"], model_info["model_version"]) == (
        "staging",
        "1.0.0-local",
    )
    assert (model_info["model_type"], model_info["feature_names"]) == (
        "forest",
        list(WINE.features),
    )


def test_release_reuses_model_after_restart(spark, small, tmp_path, out, monkeypatch):
    first_part, second_part = split_table(small, "wine_requests", 2)
    data_dir = make_data_dir(
        tmp_path, "wine_samples", "class_names", wine_requests=first_part
    )
    streaming.wine_release_and_serve(spark, data_dir, out)
    assert all(
        gate["passed"] for gate in to_records(Table(spark, f"{out}/gate_report").read())
    )

    append_input_file(data_dir, "wine_requests", second_part)
    monkeypatch.setattr(serving, "fit_on_holdout", None)
    result = streaming.wine_release_and_serve(
        spark, data_dir, out, pacing=TriggerConfig(1)
    )
    responses = index_by_key(result, "request_id")
    assert responses.keys() == set(
        read_input_table(small, "wine_requests")["request_id"].to_pylist()
    )
    assert {row["n_fitted"] for row in responses.values()} == {
        len(get_valid_labels(small, WINE))
    }
    assert compute_january_accuracy(responses, small) >= 0.70
    assert "input_data" not in Table(spark, f"{out}/responses").read().columns


def test_failed_quality_gate_blocks_release(spark, small, tmp_path, out):
    samples = read_input_table(small, WINE.table)
    random_labels = pa.array(
        np.random.default_rng(0).integers(0, 3, samples.num_rows), pa.int32()
    )
    noisy_samples = samples.drop_columns("label").append_column("label", random_labels)
    data_dir = make_data_dir(
        tmp_path, "wine_requests", "class_names", wine_samples=noisy_samples
    )
    assert streaming.wine_release_and_serve(spark, data_dir, out).isEmpty()
    gates = index_by_key(Table(spark, f"{out}/gate_report").read(), "gate")
    assert [name for name, gate in gates.items() if not gate["passed"]] == [
        "min_accuracy"
    ]
    assert [path.name for path in Path(out).iterdir()] == ["gate_report"]


def test_default_sweep_is_accurate_and_scans_samples_once(spark, medium, monkeypatch):
    input_files_per_call = []

    def spy_grid_search(split, *args, original=tuning.grid_search):
        input_files_per_call.append(split.rows.inputFiles())
        return original(split, *args)

    monkeypatch.setattr("modelyard.plans.tumor.training.grid_search", spy_grid_search)
    runs = [
        run
        for _, run in sorted(
            index_by_key(plans.tumor_sweep_and_track(spark, medium), "run_seq").items()
        )
    ]
    assert [
        (run["estimators"], run["max_depth"], run["learning_rate"]) for run in runs
    ] == [
        (estimators, depth, rate)
        for estimators in (32, 128)
        for depth in (3, 7)
        for rate in (0.1, 1.0)
    ]
    accuracies = [run["accuracy"] for run in runs]
    assert min(accuracies) >= 0.85 and max(accuracies) >= 0.88
    assert input_files_per_call == [[]]
