"""Tests for serving raw request logs line by line. The malformed lines are synthetic test data."""

import pytest
from pyspark.errors import StreamingQueryException

from modelyard import plans, streaming
from modelyard.sources.tables import Table
from modelyard.streaming.runner import TriggerConfig
from tests.support import (
    assert_same_rows,
    index_by_key,
    run_in_background,
    to_records,
    make_wine_payload,
)

VALID_PAYLOAD = make_wine_payload().encode()
PAYLOAD_STATUS_CASES = [
    (VALID_PAYLOAD, 200),
    (VALID_PAYLOAD + b"\r", 200),
    (b"", 422),
    (b'{"alcohol": 1}', 422),
    (b"\xff\xfe\x00\r" + VALID_PAYLOAD, 422),
    (make_wine_payload("inf", 1, 1, 1).encode(), 500),
    (VALID_PAYLOAD, 200),
]
LOG_FILES = {
    "monday.jsonl": PAYLOAD_STATUS_CASES * 60,
    "a b+ż%.jsonl": PAYLOAD_STATUS_CASES[::-1] * 3,
    "empty.jsonl": [],
}


@pytest.fixture
def log_dir(tmp_path):
    (tmp_path / "logs").mkdir()
    for name, lines in LOG_FILES.items():
        (tmp_path / "logs" / name).write_bytes(
            b"".join(line + b"\n" for line, _ in lines)
        )
    return str(tmp_path / "logs")


def test_each_line_is_served_exactly_once_across_file_splits_and_restarts(
    spark, small, log_dir, out, configure, stop_after
):
    baseline = streaming.serve_request_logs(spark, small, log_dir=log_dir).toArrow()
    responses = index_by_key(baseline, "log_file", "line_number")
    assert {key: row["status"] for key, row in responses.items()} == {
        (name, line_number): status
        for name, lines in LOG_FILES.items()
        for line_number, (_, status) in enumerate(lines, 1)
    }
    imported = index_by_key(
        plans.import_request_log(spark, log_dir).select("request_id"), "request_id"
    )
    assert imported.keys() == index_by_key(baseline, "request_id").keys()

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1777",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    stop_after("responses", 2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        streaming.serve_request_logs(
            spark, small, out, log_dir, pacing=TriggerConfig(1)
        )
    assert_same_rows(streaming.serve_request_logs(spark, small, out, log_dir), baseline)
    for response in to_records(Table(spark, f"{out}/responses").read()):
        assert bool(response["errors"]) == (response["status"] != 200)


def test_running_stream_picks_up_new_log_file(spark, small, log_dir, tmp_path, out):
    def serve():
        streaming.serve_request_logs(
            spark, small, out, log_dir, pacing=TriggerConfig(every="1 second")
        )

    responses = Table(spark, f"{out}/responses")
    new_log = tmp_path / "tuesday.jsonl"
    new_log.write_bytes(VALID_PAYLOAD)
    with run_in_background(spark, serve) as wait_until:
        wait_until(responses.exists)
        new_log.rename(f"{log_dir}/{new_log.name}")
        wait_until(lambda: responses.next_number() == 2)
    (response,) = to_records(responses.read_batch(1))
    assert (response["log_file"], response["line_number"], response["status"]) == (
        new_log.name,
        1,
        200,
    )
