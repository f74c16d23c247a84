"""Tests for batch job outputs and their behavior on reruns and interruptions."""

import json
import subprocess
import sys
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from modelyard import plans
from modelyard.cli import JOBS
from modelyard.datasets import WINE
from modelyard.operators.scoring import predict
from modelyard.plans.tracking.experiments import read_experiment
from modelyard.sources.inputs import read_table
from modelyard.sources.tables import Table
from modelyard.streaming import wine_serve_stream
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    split_table,
    make_data_dir,
    to_records,
    read_input_table,
    make_wine_payload,
)


def table(spark, out, name):
    return Table(spark, f"{out}/{name}").read()


def test_each_feed_record_is_either_accepted_or_quarantined(spark, awkward, out):
    for _ in range(2):
        plans.feed_validate_and_quarantine(spark, awkward, out)
    raw = index_by_key(read_input_table(awkward, "housing_feed"), "feed_id")
    accepted = index_by_key(table(spark, out, "accepted"), "feed_id")
    rejected = index_by_key(table(spark, out, "quarantine"), "feed_id")
    assert sorted([*accepted, *rejected]) == sorted(raw)
    assert all(
        row["body"] == raw[key]["body"] and row["verdict"]
        for key, row in rejected.items()
    )


def test_feed_upsert_is_idempotent(spark, awkward, out):
    first_run_df = plans.feed_upsert_training_table(spark, awkward, out)
    second_run_df = plans.feed_upsert_training_table(spark, awkward, out, onto=out)
    assert_same_rows(second_run_df.drop("action"), first_run_df.drop("action"))


def test_invalid_requests_keep_payload_and_valid_requests_pass(spark, awkward, out):
    plans.requests_validate(spark, awkward, out)
    raw = {
        row["request_id"]: row["payload"]
        for row in to_records(read_input_table(awkward, "wine_requests"))
    }
    rejected, accepted = (
        index_by_key(table(spark, out, n), "request_id") for n in ("refused", "passed")
    )
    assert sorted([*rejected, *accepted]) == sorted(raw)
    assert all(
        row["payload"] == raw[key] and row["errors"] for key, row in rejected.items()
    )


def test_json_responses(spark, awkward, out):
    bodies = index_by_key(plans.responses_json(spark, awkward, out), "request_id")
    responses = index_by_key(
        wine_serve_stream(spark, awkward).where("status = 200"), "request_id"
    )
    assert bodies.keys() == responses.keys()
    for key, response in responses.items():
        short_body = {
            name: response[name] for name in ("prediction", "predicted_class")
        }
        short_body["message"] = "The prediction succeeded."
        echoed_input = {"input_data": {name: response[name] for name in WINE.features}}
        assert json.loads(bodies[key]["short_body"]) == short_body
        assert json.loads(bodies[key]["full_body"]) == short_body | echoed_input
    files = Path(out).glob("responses_json/*/*.json")
    records = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    assert {
        record["request_id"]: record["short_body"]["prediction"] for record in records
    } == {key: response["prediction"] for key, response in responses.items()}


def test_json_responses_are_not_reread_or_rescored(spark, small, out):
    bodies_df = plans.responses_json(spark, small, out)
    plan = bodies_df._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "Python" not in plan


@pytest.mark.parametrize("class_name", [None, 'ż "😀"\\\n\0'])
def test_returned_json_bodies_match_written_files(spark, tmp_path, out, class_name):
    # These payloads, including the malformed ones, are synthetic test data.
    payloads = [
        make_wine_payload(),
        make_wine_payload(-0.0, 1e300, "5e-324", True),
        None,
        "",
        "{cut",
    ]
    data_dir = make_data_dir(
        tmp_path / "data",
        "saved_models",
        wine_requests=[
            {"request_id": n, "payload": text} for n, text in enumerate(payloads)
        ]
        * 2,
        class_names=[
            {"model_name": "wine", "class_index": n, "class_name": class_name}
            for n in range(3)
        ],
    )
    bodies_df = plans.responses_json(spark, data_dir, out)
    assert index_by_key(bodies_df, "request_id").keys() == {0, 1}
    assert_same_rows(
        bodies_df,
        Table(spark, f"{out}/responses_json", bodies_df.schema, "json").read(),
    )


def test_json_responses_with_empty_input(spark, tmp_path, out):
    data_dir = make_data_dir(
        tmp_path / "data", "saved_models", "class_names", wine_requests=[]
    )
    bodies_df = plans.responses_json(spark, data_dir, out)
    assert [dtype for _, dtype in bodies_df.dtypes] == [
        "bigint",
        "int",
        "string",
        "string",
    ]
    assert bodies_df.isEmpty() and Table(spark, f"{out}/responses_json").exists()


def test_unknown_versions_are_reported(spark, awkward, out):
    scores_df = plans.wine_score_requested_version(spark, awkward, out)
    unknown_counts = dict(table(spark, out, "unknown_versions").collect())
    assert {" v1.0", "v10.0"} <= unknown_counts.keys()
    assert (
        sum(unknown_counts.values()) == scores_df.where("used_version IS NULL").count()
    )


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        ("runs_table_build", ["tracking_log"]),
        ("predictions_attach_outcomes", ["served_predictions", "outcomes"]),
    ],
)
def test_incremental_loads_in_any_order_match_full_load(
    spark, awkward, tmp_path, out, job, inputs
):
    batches = {name: split_table(awkward, name, 2) for name in inputs}
    for run, batch_index in enumerate((0, 1, 1)):
        batch = {name: batches[name][batch_index] for name in inputs}
        result = JOBS[job](spark, make_data_dir(tmp_path / str(run), **batch), out)
    assert_matches_sql(result, job, awkward)


@pytest.mark.parametrize("job", ["accuracy_drift", "regression_drift"])
def test_late_outcomes_overwrite_only_affected_weeks(spark, small, tmp_path, out, job):
    served = read_input_table(small, "served_predictions")
    outcomes = read_input_table(small, "outcomes")
    month, day = (
        date_part(served["served_at"]).to_numpy() for date_part in (pc.month, pc.day)
    )
    is_recent = month * 100 + day >= 217
    is_late = pc.is_in(
        outcomes["record_id"], served.filter(is_recent)["record_id"][::2]
    )
    initial_outcomes = outcomes.filter(pc.invert(is_late))
    JOBS[job](
        spark,
        make_data_dir(
            tmp_path / "first", "served_predictions", outcomes=initial_outcomes
        ),
        out,
    )
    rerun_dir = make_data_dir(
        tmp_path / "later", "outcomes", served_predictions=served.filter(is_recent)
    )
    assert_matches_sql(JOBS[job](spark, rerun_dir, out), job, small)


def test_degraded_period_triggers_one_retraining_request_even_if_extended(
    spark, small, tmp_path, out
):
    served = read_input_table(small, "served_predictions")
    before_march = served.filter(pc.less(pc.month(served["served_at"]), 3))
    initial_dir = make_data_dir(tmp_path, "outcomes", served_predictions=before_march)
    plans.retrain_triggers(spark, initial_dir, out)
    for _ in range(2):
        periods_df = plans.retrain_triggers(spark, small, out)
    key_columns = ("model_name", "model_version", "first_day")
    requests_df = table(spark, out, "retraining_requests")
    assert_same_rows(requests_df.select(*key_columns), periods_df.select(*key_columns))


def test_read_experiment_uses_predicate_pushdown(spark, awkward, out):
    plans.runs_table_build(spark, awkward, out)
    runs_df = read_experiment(spark, out, "a/b ü")
    assert runs_df.count() == 6
    assert runs_df.where(col("run_id") == "tie-a").first()["metrics"] == {
        "accuracy": 0.9
    }
    assert (
        "EqualTo(experiment,a/b ü)"
        in runs_df._jdf.queryExecution().executedPlan().toString()
    )
