"""Test state expiry, window finalization and late data handling in event-time streams."""

import os
from datetime import datetime, timedelta
from functools import partial

import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from modelyard import streaming
from modelyard.sources.tables import Table
from modelyard.streaming.event_time import WatermarkPolicy, EventTimeIngestor
from modelyard.streaming.runner import TriggerConfig
from tests.support import (
    append_input_file,
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    run_in_background,
    make_data_dir,
    to_records,
    read_input_table,
    make_wine_payload,
)

EVENT_TIME_COLUMNS = {"served_predictions": "served_at", "outcomes": "reported_at"}
# Daylight saving time begins in the test time zone on the day after START.
START = datetime(2025, 3, 8)
TICK = timedelta(microseconds=1)
WEEK = timedelta(days=7)
STREAMING_CLOCK = WatermarkPolicy(quorum=2, quorum_share=0, more_to_come=True)


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def state_rows(configure, monkeypatch):
    """Track state store row counts by batch ID and assert that the watermark drops no rows."""
    configure({"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"})
    row_counts = {}

    def process_and_record_state(query, original=StreamingQuery.processAllAvailable):
        original(query)
        for progress in query.recentProgress:
            operators = progress["stateOperators"]
            assert not any(op["numRowsDroppedByWatermark"] for op in operators)
            if operators:
                row_counts[progress["batchId"]] = sum(
                    op["numRowsTotal"] for op in operators
                )

    monkeypatch.setattr(StreamingQuery, "processAllAvailable", process_and_record_state)
    return row_counts


def day(number):
    return START + timedelta(days=number)


def answer(record_id, served_at, task="regression"):
    model = {"model_name": "m", "model_version": "v1.0", "task": task}
    return {"record_id": record_id, "served_at": served_at, "prediction": 1.0} | model


def make_outcome(record_id, reported_at, actual=2.0):
    return {"record_id": record_id, "reported_at": reported_at, "actual": actual}


def append_events(data_dir, now, predictions=(), reports=()):
    """Append predictions and outcomes, plus enough filler rows to advance event time to ``now``."""
    fillers = [(-now.toordinal() * 10 - i, now) for i in range(3)]
    append_input_file(
        data_dir,
        "served_predictions",
        [*predictions, *(answer(*filler) for filler in fillers)],
    )
    append_input_file(
        data_dir, "outcomes", [*reports, *(make_outcome(*filler) for filler in fillers)]
    )


def test_incremental_labeling_resumes_after_interruption(
    spark, small, out, stop_after, state_rows
):
    policy = WatermarkPolicy(rows_per_step=400)
    stop_after("settled", 2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        streaming.stream_label_or_expire(spark, small, out, spread=3, clock=policy)
    finalized_df = streaming.stream_label_or_expire(
        spark, small, out, spread=3, clock=policy
    )
    assert_matches_sql(finalized_df, "stream_label_or_expire", small)
    assert max(state_rows.values()) > 0 == state_rows[max(state_rows)]


def test_prediction_expires_exactly_after_waiting_period(
    spark, tmp_path, out, state_rows
):
    def run_labeling():
        finalized_df = streaming.stream_label_or_expire(
            spark, str(tmp_path), out, clock=STREAMING_CLOCK
        )
        return {
            key: row["actual"]
            for key, row in index_by_key(finalized_df, "record_id").items()
            if key > 0
        }

    far_past = datetime(1901, 1, 1)
    far_future = datetime(2999, 1, 1)
    predictions = [answer(record_id, START) for record_id in range(1, 6)]
    predictions += [answer(6, far_past), answer(7, far_future), answer(8, day(0.01))]
    outcomes = [make_outcome(1, START - WEEK), make_outcome(2, START - WEEK - TICK)]
    outcomes += [make_outcome(6, far_past), make_outcome(7, far_future)]
    append_events(tmp_path, day(7), predictions, outcomes)
    assert run_labeling() == {6: 2.0}

    # Outcome 5 and prediction 9 lag event time by days but are within the allowed lateness.
    outcomes = [
        make_outcome(3, START + WEEK),
        make_outcome(4, START + WEEK + TICK),
        make_outcome(5, day(1)),
    ]
    append_events(tmp_path, day(7.001), [predictions[0], answer(9, START)], outcomes)
    expected = {1: 2.0, 2: None, 3: 2.0, 4: None, 5: 2.0, 6: 2.0, 9: None}
    assert run_labeling() == expected

    append_events(
        tmp_path,
        day(8),
        [answer(10, START)],
        [make_outcome(2, day(1)), make_outcome(1, day(2), 9.0)],
    )
    assert run_labeling() == expected | {8: None}
    assert list(index_by_key(Table(spark, f"{out}/set_aside").read(), "record_id")) == [
        10
    ]


def test_predictions_do_not_expire_while_outcomes_lag(spark, small, tmp_path, out):
    data_dir = make_data_dir(tmp_path / "data", "served_predictions", outcomes=[])
    assert streaming.stream_label_or_expire(
        spark, data_dir, out, clock=STREAMING_CLOCK
    ).isEmpty()
    append_input_file(data_dir, "outcomes", read_input_table(small, "outcomes"))
    finalized_df = streaming.stream_label_or_expire(spark, data_dir, out)
    assert_matches_sql(finalized_df, "stream_label_or_expire", small)


def test_windows_are_written_once_and_match_sql(
    spark, small, tmp_path, out, stop_after
):
    def append_batch(is_early):
        for name, time_col in EVENT_TIME_COLUMNS.items():
            predicate = (pc.field(time_col) < datetime(2025, 2, 15)) == is_early
            append_input_file(
                tmp_path, name, read_input_table(small, name).filter(predicate)
            )

    append_batch(is_early=True)
    early_rows = to_records(
        streaming.stream_regression_monitor(
            spark, str(tmp_path), out, clock=STREAMING_CLOCK
        )
    )
    assert (
        datetime(2025, 1, 30)
        < max(row["window_start"] for row in early_rows)
        < datetime(2025, 2, 7)
    )
    append_batch(is_early=False)
    stop_after("settled")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        streaming.stream_regression_monitor(spark, str(tmp_path), out)
    result_df = streaming.stream_regression_monitor(spark, str(tmp_path), out)
    assert_matches_sql(result_df, "stream_regression_monitor", small)
    final_rows = [row | {"n_late": 0} for row in to_records(result_df)]
    assert all(row | {"n_late": 0} in final_rows for row in early_rows)


def test_closed_window_only_updates_late_outcome_count(spark, tmp_path, out):
    def run_and_get_first_window():
        options = {
            "window_hours": 12,
            "waiting_hours": 24,
            "threshold": 0.9,
            "clock": STREAMING_CLOCK,
        }
        windows_df = streaming.stream_regression_monitor(
            spark, str(tmp_path), out, **options
        )
        return list(index_by_key(windows_df, "window_start")[START].values())[3:]

    close_time = day(1.5)
    outcomes = [
        make_outcome(1, close_time - TICK, 0.0),
        make_outcome(2, START),
        make_outcome(3, close_time),
    ]
    append_events(
        tmp_path,
        day(2),
        [answer(record_id, day(0.25)) for record_id in range(1, 6)],
        outcomes,
    )
    assert run_and_get_first_window() == [5, 2, 1, 1.0, 1.0, 0.0, True]
    outcomes = [
        make_outcome(2, day(3)),
        make_outcome(3, day(3)),
        make_outcome(4, day(1)),
    ]
    append_events(tmp_path, day(3), [answer(6, START)], outcomes)
    assert run_and_get_first_window() == [5, 2, 2, 1.0, 1.0, 0.0, True]
    late_outcomes = to_records(Table(spark, f"{out}/late_outcomes").read())
    assert sorted(row["record_id"] for row in late_outcomes) == [2, 3, 3, 4]
    assert list(index_by_key(Table(spark, f"{out}/set_aside").read(), "record_id")) == [
        6
    ]


def test_one_scan_per_window_finds_all_late_outcomes(spark, tmp_path, out, monkeypatch):
    scans = []

    def taken_in_spy(ingestor, source, original=EventTimeIngestor.taken_in):
        scans.append(source)
        return original(ingestor, source)

    monkeypatch.setattr(EventTimeIngestor, "taken_in", taken_in_spy)
    append_events(
        tmp_path, day(2), [answer(record_id, START) for record_id in range(1, 6)]
    )
    for record_id, now in enumerate(map(day, (2.3, 2.6, 2.7)), 1):
        append_events(tmp_path, now, reports=[make_outcome(record_id, day(1))])
    # The streaming file source reads files in modification time order.
    for mtime, path in enumerate(sorted(tmp_path.glob("*/part-*")), 1):
        os.utime(path, (mtime, mtime))

    options = {
        "window_hours": 12,
        "waiting_hours": 24,
        "clock": STREAMING_CLOCK,
        "pacing": TriggerConfig(1),
    }
    windows_df = streaming.stream_regression_monitor(
        spark, str(tmp_path), out, **options
    )
    assert index_by_key(windows_df, "window_start")[START]["n_late"] == 3
    # Scans run when event time reaches days 2 and 2.5, and once more at the end.
    assert len(scans) == 3


def make_request(number):
    received_at = START + timedelta(hours=number)
    return {
        "request_id": number,
        "received_at": received_at,
        "payload": make_wine_payload(),
    }


def test_serving_state_stays_bounded(spark, tmp_path, out, configure, state_rows):
    configure({"spark.sql.shuffle.partitions": "1"})
    requests = [make_request(request_id) for request_id in range(1_300)]
    data_dir = make_data_dir(
        tmp_path / "data", "saved_models", "class_names", wine_requests=requests
    )
    options = {"horizon_hours": 72, "clock": WatermarkPolicy(rows_per_step=50)}
    streaming.stream_serve_within_horizon(spark, data_dir, out, **options)
    assert len(state_rows) >= 50 and max(state_rows.values()) < 72 + 2 * 50

    append_input_file(
        data_dir, "wine_requests", map(make_request, (1_290, 1_300, 1_300, 7, -1))
    )
    responses_df = streaming.stream_serve_within_horizon(
        spark, data_dir, out, **options
    )
    statuses = {
        key: row["status"]
        for key, row in index_by_key(responses_df, "request_id").items()
    }
    assert statuses == dict.fromkeys(range(1_301), 200) | {-1: None}
    late_requests = index_by_key(Table(spark, f"{out}/set_aside").read(), "request_id")
    assert {key: row["payload"] for key, row in late_requests.items()} == dict.fromkeys(
        (7, -1), make_wine_payload()
    )


def test_backlog_responses_match_stream_with_unbounded_state(spark, awkward):
    responses_df = streaming.stream_serve_within_horizon(
        spark, awkward, clock=WatermarkPolicy(rows_per_step=700)
    )
    assert_same_rows(
        responses_df,
        streaming.wine_serve_stream(spark, awkward).select(responses_df.columns),
    )


def test_running_stream_serves_new_requests(spark, tmp_path, out):
    data_dir = make_data_dir(
        tmp_path, "saved_models", "class_names", wine_requests=[make_request(1)]
    )
    serve = partial(
        streaming.stream_serve_within_horizon,
        pacing=TriggerConfig(every="300 milliseconds"),
    )
    responses = Table(spark, f"{out}/responses", "request_id bigint")
    with run_in_background(spark, lambda: serve(spark, data_dir, out)) as wait_until:
        wait_until(responses.exists)
        append_input_file(data_dir, "wine_requests", [make_request(1), make_request(2)])
        wait_until(
            lambda: index_by_key(responses.read(), "request_id").keys() == {1, 2}
        )
