"""Tests for policy-based model versioning, concurrent publishing and label history."""

import multiprocessing
import threading
from dataclasses import replace
from datetime import datetime
from functools import partial

import numpy as np
import pytest

from modelyard import plans
from modelyard.datasets import HOUSING
from modelyard.model import LINEAR, Model
from modelyard.operators.publishing import publish
from modelyard.session import build_session, run_in_parallel
from modelyard.sources import files
from modelyard.sources.model_store import ModelStore
from tests.conftest import FAST_STARTUP_JVM_OPTIONS
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    connect_duckdb,
    split_table,
    make_data_dir,
    to_records,
    make_wine_payload,
)


def test_version_bump_matches_change_type(spark, out):
    store = ModelStore(spark, out)
    model = Model(LINEAR, ["a", "b"], 0.0, [1.0, 2.0]).with_details(
        target="y", data="rows"
    )
    changes = [
        (lambda m: m, "first", "v1.0"),
        (lambda m: replace(m, intercept=1e-15), "none", "v1.0"),
        (lambda m: m.with_details(data="other rows"), "minor", "v1.1"),
        (lambda m: m.with_details(params="ridge"), "minor", "v1.2"),
        (lambda m: replace(m, feature_names=["b", "a"]), "major", "v2.0"),
        (lambda m: m.with_details(target="z"), "major", "v3.0"),
    ]
    for apply_change, bump, version in changes:
        model = apply_change(model)
        publication = publish(model, store, "m")
        assert (publication.bump, publication.model.model_version) == (bump, version)
    assert len(store.load_versions("m")) == 5


def make_linear_model(*features):
    return Model(LINEAR, list(features), 0.0, [1.0] * len(features)).with_details(
        target="y"
    )


def test_concurrent_publishers_produce_linear_version_history(spark, out, monkeypatch):
    publish(
        make_linear_model("a").with_details(data="first"), ModelStore(spark, out), "m"
    )
    models = [
        make_linear_model(*features).with_details(data=n)
        for n, features in enumerate(["a", "ab"] * 2)
    ]
    barrier = threading.Barrier(len(models), timeout=120)

    def claim_after_barrier(store, model, previous, original_claim=ModelStore.claim):
        if previous == "v1.0":
            barrier.wait()
        return original_claim(store, model, previous)

    monkeypatch.setattr(ModelStore, "claim", claim_after_barrier)
    publications = run_in_parallel(
        spark, *(partial(publish, m, ModelStore(spark, out), "m") for m in models)
    )
    history = ModelStore(spark, out).load_versions("m")
    assert ModelStore(spark, out).rows().count() == len(history) == 5
    successors = {
        publication.previous_version: publication.model for publication in publications
    }
    assert [successors[model.model_version] for model in history[:-1]] == history[1:]


def publish_from_separate_session(folder, publisher, all_have_looked):
    class RacingStore(ModelStore):
        def claim(self, model, previous):
            if previous is None:
                all_have_looked.wait()
            return super().claim(model, previous)

    spark_conf = {
        "spark.master": "local[1]",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
    }
    with build_session(publisher, spark_conf) as spark:
        for index in range(2):
            model = make_linear_model("a").with_details(data=f"{publisher}{index}")
            publish(model, RacingStore(spark, folder), "m")


def test_multiprocess_publishing_has_no_lost_updates(spark, out):
    context = multiprocessing.get_context("spawn")
    barrier = context.Barrier(3, timeout=180)
    processes = [
        context.Process(target=publish_from_separate_session, args=(out, name, barrier))
        for name in "xyz"
    ]
    for process in processes:
        process.start()
    for process in processes:
        process.join()
    assert [process.exitcode for process in processes] == [0, 0, 0]

    history = ModelStore(spark, out).load_versions("m")
    versions = [f"v1.{n}" for n in range(6)]
    assert [model.model_version for model in history] == versions
    assert [model.details["previous"] for model in history] == ["", *versions[:-1]]
    assert sorted(model.details["data"] for model in history) == [
        "x0",
        "x1",
        "y0",
        "y1",
        "z0",
        "z1",
    ]


def test_atomic_folder_creation_succeeds_for_exactly_one_caller(spark, out):
    for trial in range(5):
        contents = [{f"from-{caller}": b"x"} for caller in range(8)]
        tasks = (
            partial(files.create_folder_atomically, spark, f"{out}/{trial}", c)
            for c in contents
        )
        committed_files = [
            name
            for (name,), created in zip(contents, run_in_parallel(spark, *tasks))
            if created
        ]
        visible_files = [
            name
            for name in files.list_folder(spark, f"{out}/{trial}")
            if name[0] != "_"
        ]
        assert len(committed_files) == 1 and committed_files == visible_files


def test_interrupted_publish_is_invisible_and_does_not_block_next_publish(
    spark, out, monkeypatch
):
    def create_then_fail(spark, path, content, original_create=files.create):
        original_create(spark, path, content)
        if path.endswith("_SUCCESS"):
            raise Stopped

    store = ModelStore(spark, out)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "create", create_then_fail)
        publish(make_linear_model("a").with_details(data="lost"), store, "m")
    assert store.find("m") is None
    publication = publish(make_linear_model("b").with_details(data="kept"), store, "m")
    assert publication.model == store.load("m", "v1.0")


def test_quarterly_models_are_published_concurrently_and_exactly_once(
    spark, small, out
):
    (single_quarter,) = to_records(
        plans.housing_publish_concurrently(spark, small, out, "2024-05-17")
    )
    result = plans.housing_publish_concurrently(spark, small, out)
    assert_same_rows(plans.housing_publish_concurrently(spark, small, out), result)
    assert ModelStore(spark, out).rows().count() == 4
    quarters = index_by_key(result, "previous_version")
    assert quarters["v2.10"] == single_quarter | {
        "train_mse": pytest.approx(single_quarter["train_mse"])
    }
    successors = {previous: row["model_version"] for previous, row in quarters.items()}
    assert successors == {
        "v2.10": "v3.0",
        "v3.0": "v3.1",
        "v3.1": "v3.2",
        "v3.2": "v3.3",
    }

    finite_filter = " AND ".join(f"isfinite({name})" for name in HOUSING.fields)
    for row in quarters.values():
        quarter_filter = f"date_trunc('quarter', recorded_at) = '{row['quarter_start']}' AND {finite_filter}"
        blocks = (
            connect_duckdb(small)
            .sql(f"SELECT DISTINCT * FROM housing_blocks WHERE {quarter_filter}")
            .df()
        )
        design_matrix = np.column_stack(
            [np.ones(len(blocks)), blocks[list(HOUSING.features)]]
        )
        (rss,) = np.linalg.lstsq(design_matrix, blocks[HOUSING.label])[1]
        assert (row["n_fitted"], row["train_mse"]) == pytest.approx(
            (len(blocks), rss / len(blocks))
        )


def test_housing_publish_resumes_after_failure_between_save_and_journal(
    spark, small, out, stop_after
):
    stop_after("models", 2)
    with pytest.raises(Stopped):
        plans.housing_publish_by_policy(spark, small, out)
    result = plans.housing_publish_by_policy(spark, small, out)
    assert_same_rows(result, plans.housing_publish_by_policy(spark, small))

    steps = index_by_key(result, "step")
    assert steps[1]["previous_version"] == "v2.10"
    assert [steps[step]["bump"] for step in (2, 3, 4)] == ["minor", "none", "major"]
    finite_filter = " AND ".join(f"isfinite({name})" for name in HOUSING.fields)
    query = f"SELECT DISTINCT * FROM housing_blocks WHERE recorded_at IS NOT NULL AND {finite_filter}"
    blocks = connect_duckdb(small).sql(query).to_arrow_table()
    design_matrix = np.column_stack(
        [np.ones(len(blocks)), *(blocks[name] for name in HOUSING.features[:4])]
    )
    (rss,) = np.linalg.lstsq(design_matrix, blocks[HOUSING.label].to_numpy())[1]
    assert steps[4]["n_fitted"] == len(blocks)
    assert steps[4]["train_mse"] == pytest.approx(rss / len(blocks))


def test_incremental_history_matches_full_load_after_restart(
    spark, small, tmp_path, out, stop_after
):
    requests, feedback = (
        split_table(small, name, 2)
        for name in ("wine_requests", "wine_feedback_arrivals")
    )
    first_dir, second_dir = (
        make_data_dir(
            tmp_path / str(n),
            wine_requests=requests[n],
            wine_feedback_arrivals=feedback[n],
        )
        for n in (0, 1)
    )
    plans.wine_training_history(spark, first_dir, out)
    stop_after("requests")
    with pytest.raises(Stopped):
        plans.wine_training_history(spark, second_dir, out)
    assert_matches_sql(
        plans.wine_training_history(spark, second_dir, out),
        "wine_training_history",
        small,
    )


def test_label_history_is_point_in_time_correct(spark, tmp_path, out):
    def make_feedback(arrival_day, report_day, label):
        timestamps = {
            "arrived_at": datetime(2025, 1, arrival_day),
            "reported_at": datetime(2025, 1, report_day),
        }
        return {"request_id": 1, "label": label} | timestamps

    feedback = [
        make_feedback(2, 2, 0),
        make_feedback(3, 1, 1),
        make_feedback(4, 3, 1),
        make_feedback(4, 4, 2),
        make_feedback(6, 5, 0),
    ]
    request = {"request_id": 1, "payload": make_wine_payload()}
    data_dir = make_data_dir(
        tmp_path / "data", wine_requests=[request], wine_feedback_arrivals=feedback
    )
    periods = to_records(plans.wine_training_history(spark, data_dir, out))
    assert sorted((row["known_from"].day, row["label"]) for row in periods) == [
        (2, 0),
        (4, 2),
        (6, 0),
    ]
    snapshot = to_records(
        plans.wine_training_history(spark, data_dir, out, as_of="2025-01-04")
    )
    assert [row["label"] for row in snapshot] == [2]
