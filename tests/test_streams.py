"""Test that streaming results do not depend on micro-batch boundaries or restarts."""

import os
import threading
import time
from dataclasses import replace
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from modelyard import streaming
from modelyard.cli import JOBS
from modelyard.operators import routing
from modelyard.operators.rows import deduplicate_and_partition
from modelyard.plans.prepared import read_scorable_requests
from modelyard.sources.model_store import ModelStore, open_store, save_model
from modelyard.sources.tables import ShardedTable, Table
from modelyard.streaming.lifecycle import RetrainingPolicy
from modelyard.streaming.runner import TriggerConfig
from tests.support import (
    Stopped,
    append_input_file,
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    split_table,
    make_data_dir,
    to_records,
    read_input_table,
    make_wine_payload,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

REQUESTS = ["wine_requests"]
FEED = ["housing_feed"]
LOG = ["tracking_log"]
PREDICTION_OUTCOME_TABLES = ["served_predictions", "outcomes"]
STATIC_TABLES = ["saved_models", "class_names", "housing_blocks"]


def make_partial_data_dir(tmp_path, source_dir, streams, n_first):
    """Write the first ``n_first`` of each stream's 3 parts; return the directory and all parts."""
    static_tables = {name: read_input_table(source_dir, name) for name in STATIC_TABLES}
    data_dir = make_data_dir(tmp_path / "data", **static_tables)
    parts = {name: split_table(source_dir, name, 3) for name in streams}
    for name in streams:
        for part in parts[name][:n_first]:
            append_input_file(data_dir, name, part)
    return data_dir, parts


def test_duplicates_are_dropped_before_reaching_state_store(spark, tmp_path, out):
    skewed_rows = [{"request_id": 0 if i % 10 else i} for i in range(5_000)]
    data_dir = make_data_dir(tmp_path / "data", wine_requests=skewed_rows)
    requests = deduplicate_and_partition(
        TriggerConfig().read(spark, data_dir, "wine_requests"), "request_id"
    )
    writer = requests.writeStream.format("noop").trigger(availableNow=True)
    query = writer.option("checkpointLocation", out).start()
    query.awaitTermination()
    (state,) = query.lastProgress["stateOperators"]
    assert state["numRowsUpdated"] == 500
    assert state["customMetrics"]["numDroppedDuplicateRows"] == 0


@pytest.mark.parametrize(
    ("job", "streams", "stopped_at"),
    [
        ("wine_serve_stream", REQUESTS, "responses"),
        ("stream_score_current_version", REQUESTS, "scores"),
        ("stream_feature_stats", REQUESTS, "feature_stats"),
        ("stream_request_health", REQUESTS, "request_health"),
        ("stream_feed_upsert", FEED, "blocks"),
        ("stream_feed_score", FEED, "quarantine"),
        ("stream_feed_drift", FEED, "feed_drift"),
        ("stream_housing_refit", FEED, "models"),
        ("stream_accuracy_monitor", PREDICTION_OUTCOME_TABLES, "events"),
        ("stream_accuracy_monitor", PREDICTION_OUTCOME_TABLES, "daily_accuracy"),
        ("stream_run_leaderboard", LOG, "standings"),
    ],
)
def test_recovers_from_failure_in_second_batch(
    spark, awkward, tmp_path, out, stop_after, job, streams, stopped_at
):
    data_dir, parts = make_partial_data_dir(tmp_path, awkward, streams, n_first=2)
    stop_after(stopped_at, 2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        JOBS[job](spark, data_dir, out, pacing=ONE_FILE_PER_BATCH)
    for name in streams:
        append_input_file(data_dir, name, parts[name][2])
    assert_matches_sql(
        JOBS[job](spark, data_dir, out, pacing=ONE_FILE_PER_BATCH), job, awkward
    )

    if job == "stream_housing_refit":
        assert sorted(ModelStore(spark, out).run_ids("housing")) == [
            "v1.0",
            "v1.1",
            "v1.2",
        ]
    if job == "stream_feed_score":
        outputs = (Table(spark, f"{out}/{name}") for name in ("scores", "quarantine"))
        indexed_outputs = [index_by_key(output.read(), "feed_id") for output in outputs]
        assert sorted([*indexed_outputs[0], *indexed_outputs[1]]) == sorted(
            read_input_table(awkward, *FEED)["feed_id"].to_pylist()
        )


def test_stream_split_ingests_late_files_with_old_mtime(spark, awkward, tmp_path, out):
    data_dir, parts = make_partial_data_dir(
        tmp_path, awkward, ["wine_samples"], n_first=2
    )
    streaming.stream_split(spark, data_dir, out, pacing=ONE_FILE_PER_BATCH)
    append_input_file(data_dir, "wine_samples", parts["wine_samples"][2])
    a_year_ago = time.time() - 365 * 86_400
    os.utime(
        Path(data_dir, "wine_samples.parquet", "part-002.parquet"),
        (a_year_ago, a_year_ago),
    )
    assert_matches_sql(
        streaming.stream_split(spark, data_dir, out), "stream_split", awkward
    )
    written_df = spark.read.parquet(f"{out}/samples").drop("split")
    assert_same_rows(written_df, read_input_table(awkward, "wine_samples"))


def test_feed_scoring_pins_model_version_across_restarts(spark, awkward, tmp_path, out):
    data_dir, parts = make_partial_data_dir(tmp_path, awkward, FEED, n_first=1)
    store_dir = str(tmp_path / "store")
    model = open_store(spark, awkward).load("housing")
    save_model(model, ModelStore(spark, store_dir), "housing", "v1.0")
    streaming.stream_feed_score(spark, data_dir, out, store_dir)
    save_model(model, ModelStore(spark, store_dir), "housing", "v2.0")
    append_input_file(data_dir, *FEED, parts["housing_feed"][1])
    scores = to_records(streaming.stream_feed_score(spark, data_dir, out, store_dir))
    assert {row["model_version"] for row in scores} == {"v1.0"}


def test_running_stream_picks_up_new_model_version(spark, small, tmp_path, out):
    def make_request_batch(request_id):
        received_at = datetime(2025, 6, request_id)
        return [
            {
                "request_id": request_id,
                "received_at": received_at,
                "payload": make_wine_payload(),
            }
        ]

    def wait_for_batches(n):
        deadline = time.monotonic() + 120
        while Table(spark, f"{out}/scores").next_number() < n:
            assert job_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.2)

    data_dir = make_data_dir(
        tmp_path / "data", "saved_models", wine_requests=make_request_batch(1)
    )
    store_dir = str(tmp_path / "store")
    args = (spark, data_dir, out, store_dir, TriggerConfig(every="200 milliseconds"))
    job_thread = threading.Thread(
        target=streaming.stream_score_current_version, args=args
    )
    job_thread.start()
    try:
        wait_for_batches(1)
        new_model = replace(
            open_store(spark, small).load("wine"), saved_at=datetime(2025, 6, 2)
        )
        save_model(new_model, ModelStore(spark, store_dir), "wine", "v3.0")
        append_input_file(data_dir, "wine_requests", make_request_batch(2))
        wait_for_batches(2)
        spark.streams.active[0].processAllAvailable()
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
    scores = index_by_key(Table(spark, f"{out}/scores").read(), "request_id")
    assert [scores[request_id]["used_version"] for request_id in (1, 2)] == [
        "v2.0",
        "v3.0",
    ]


def write_lifecycle_tables(data_dir, source_dir, request_parts, feedback_parts):
    static_tables = ("saved_models", "class_names", "wine_samples")
    make_data_dir(
        data_dir, **{name: read_input_table(source_dir, name) for name in static_tables}
    )
    for name, parts in (
        ("wine_requests", request_parts),
        ("wine_feedback", feedback_parts),
    ):
        for part in parts:
            append_input_file(data_dir, name, part)
    return str(data_dir)


def test_lifecycle_recovers_from_drift_regardless_of_batching(
    spark, medium, tmp_path, out, stop_after
):
    requests = read_input_table(medium, "wine_requests")
    baseline_df = streaming.model_lifecycle_loop(
        spark, medium, str(tmp_path / "at-once")
    )
    shuffled_parts = (
        split_table(medium, name, 3) for name in ("wine_requests", "wine_feedback")
    )
    data_dir = write_lifecycle_tables(tmp_path / "data", medium, *shuffled_parts)

    # The first save is the initial model; the second is the first promotion.
    stop_after("models", 2)
    with pytest.raises(Stopped):
        streaming.model_lifecycle_loop(spark, data_dir, out, pacing=ONE_FILE_PER_BATCH)
    result = streaming.model_lifecycle_loop(
        spark, data_dir, out, pacing=ONE_FILE_PER_BATCH
    )
    assert_same_rows(result, baseline_df)

    weeks = [week for _, week in sorted(index_by_key(result, "week_start").items())]
    assert [week["closed"] for week in weeks] == [True] * 11 + [False]
    assert not weeks[0]["drifted"] and weeks[-1]["drifted"]
    assert (
        sum(week["n_scored"] for week in weeks)
        == read_scorable_requests(spark, medium).count()
    )
    assert all(a["version_after"] == b["model_version"] for a, b in pairwise(weeks))
    assert all(week["retrained"] == (week["accuracy"] < 0.70) for week in weeks[:-1])
    (promotion,) = (week for week in weeks if week["promoted"])
    assert promotion["version_after"] == "v1.1" and promotion["gates_passed"]
    assert weeks[-1]["accuracy"] >= 0.70

    responses = index_by_key(Table(spark, f"{out}/responses").read(), "request_id")
    received_dates = {
        row["request_id"]: row["received_at"].date() for row in to_records(requests)
    }
    assert responses.keys() == received_dates.keys()
    for key, response in responses.items():
        is_after_promotion = (
            received_dates[key] - promotion["week_start"]
        ).days >= 7 + RetrainingPolicy().lateness_days
        assert response["used_version"] == ("v1.1" if is_after_promotion else "v1.0")


def test_late_feedback_updates_closed_week(spark, small, tmp_path, out):
    def make_request(request_id, day):
        return {
            "request_id": request_id,
            "received_at": day,
            "payload": make_wine_payload(),
        }

    def make_feedback(request_id):
        return {
            "request_id": request_id,
            "reported_at": datetime(2025, 3, 4),
            "label": 0,
        }

    days = [
        datetime(2025, 1, 6),
        datetime(2025, 3, 3),
        datetime(2025, 3, 3),
        datetime(2025, 3, 20),
    ]
    requests = [make_request(request_id, day) for request_id, day in enumerate(days)]
    data_dir = write_lifecycle_tables(
        tmp_path / "data", small, [requests], [[make_feedback(1)]]
    )

    def run_and_get_week_stats():
        weeks = streaming.model_lifecycle_loop(
            spark, data_dir, out, policy=RetrainingPolicy(quorum=1)
        )
        week = index_by_key(weeks, "week_start")[days[1].date()]
        return week["closed"], week["n_labelled"], week["n_left_out"]

    assert run_and_get_week_stats() == (True, 1, 0)
    append_input_file(data_dir, "wine_feedback", [make_feedback(0), make_feedback(2)])
    assert run_and_get_week_stats() == (True, 2, 1)


def test_stream_rejects_table_written_by_batch_job(spark, small, out):
    JOBS["feed_validate_and_quarantine"](spark, small, out)
    with pytest.raises(StreamingQueryException, match="folder of its own"):
        streaming.stream_feed_upsert(spark, small, out)


def test_model_versions_are_loaded_in_chunks(spark, small, tmp_path, out, monkeypatch):
    store = ModelStore(spark, str(tmp_path / "store"))
    model = open_store(spark, small).load("wine")
    days = range(1, 6)
    for day in days:
        save_model(
            replace(model, saved_at=datetime(2025, 6, day)), store, "wine", f"v3.{day}"
        )
    monkeypatch.setattr(routing, "VERSIONS_PER_TURN", 2)
    load_calls = []

    def spy_load_saves(self, name, saves, original=ModelStore.load_saves):
        load_calls.append([save.model_version for save in saves])
        return original(self, name, saves)

    monkeypatch.setattr(ModelStore, "load_saves", spy_load_saves)
    data_dir = make_data_dir(tmp_path / "data", "saved_models")
    for batch in (days, [6], [7]):
        timestamps = {day: datetime(2025, 6, day, 12) for day in batch}
        rows = [
            {"request_id": n, "received_at": t, "payload": make_wine_payload()}
            for n, t in timestamps.items()
        ]
        append_input_file(data_dir, "wine_requests", rows)
    store_dir = str(tmp_path / "store")
    scores = streaming.stream_score_current_version(
        spark, data_dir, out, store_dir, ONE_FILE_PER_BATCH
    )
    used_versions = {
        row["request_id"]: row["used_version"] for row in to_records(scores)
    }
    assert used_versions == {day: f"v3.{min(day, 5)}" for day in range(1, 8)}
    assert load_calls == [["v3.1", "v3.2"], ["v3.3", "v3.4"], ["v3.5"]]


@pytest.fixture
def opened_shards(monkeypatch):
    """Record the set of shards scanned by each ``ShardedTable.read`` call."""
    shards_per_read = []

    def spy_read(self, shards=None, original=ShardedTable.read):
        df = original(self, shards)
        shards_per_read.append(
            {int(Path(name).parent.name.split("=")[1]) for name in df.inputFiles()}
        )
        return df

    monkeypatch.setattr(ShardedTable, "read", spy_read)
    return shards_per_read


def test_late_outcome_scans_only_nearby_day_shards(
    spark, small, tmp_path, out, opened_shards
):
    data_dir = make_data_dir(tmp_path / "data", *PREDICTION_OUTCOME_TABLES)
    streaming.stream_accuracy_monitor(spark, data_dir, out, max_delay_days=2)
    late_timestamps = [datetime(2025, 1, 15), datetime(2025, 3, 15)]
    append_input_file(
        data_dir,
        "outcomes",
        [{"record_id": 1, "reported_at": ts, "actual": 0.0} for ts in late_timestamps],
    )
    streaming.stream_accuracy_monitor(spark, data_dir, out, max_delay_days=2)
    epoch_days = [(ts - datetime(1970, 1, 1)).days for ts in late_timestamps]
    assert opened_shards == [
        {day + offset for day in epoch_days for offset in range(-4, 5)}
    ]


def test_correction_reaggregates_only_its_key_range(
    spark, small, tmp_path, out, opened_shards
):
    data_dir = make_data_dir(tmp_path / "data", *FEED)
    streaming.stream_housing_refit(spark, data_dir, out, range_width=100)
    record = {"feed_id": 10**9, "block_id": 250, "recorded_at": datetime(2025, 6, 1)}
    append_input_file(
        data_dir, *FEED, [record | {"body_format": "csv", "body": "1,2,3,4,5,6,7,8,9"}]
    )
    result = streaming.stream_housing_refit(spark, data_dir, out, range_width=100)
    assert_matches_sql(result, "stream_housing_refit", data_dir)
    assert len(opened_shards[0]) > 3 and opened_shards[1:] == [{2}]
