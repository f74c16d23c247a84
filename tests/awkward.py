"""The smallest sample tables, each extended with a file of handwritten edge-case rows.

All malformed strings here are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

from modelyard.datasets import HOUSING, TUMOR, WINE
from modelyard.sources.inputs import SCHEMAS
from tests.support import INF, NAN, append_input_file, make_data_dir, make_wine_payload

# This hour falls in New York's DST gap. The sample tables end three weeks later.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)
MONDAY = datetime(2025, 4, 7)
ONE_MICROSECOND = timedelta(microseconds=1)
ONE_DAY = timedelta(days=1)

VALID_PAYLOAD = make_wine_payload()
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "13.5",
    VALID_PAYLOAD + " trailing",
    VALID_PAYLOAD + VALID_PAYLOAD,
    VALID_PAYLOAD + "]",
    VALID_PAYLOAD + "}",
    VALID_PAYLOAD + ', "more": {}',
    f" \n{VALID_PAYLOAD}\t\r",
    VALID_PAYLOAD[:-1],
    VALID_PAYLOAD[:-1] + ",}",
    VALID_PAYLOAD[:-1] + ', "ash": 2.5}',
    VALID_PAYLOAD[:-1] + ', "\\u0061sh": 2.5}',
    VALID_PAYLOAD[:-1] + ', "nested": {"a": 1, "a": 2}}',
    VALID_PAYLOAD[:-1] + ', "nested": {"ash": "}"}, "": [{}]}',
    VALID_PAYLOAD[:-1] + f', "note": "{"ö" * 50_000}"}}',
    VALID_PAYLOAD.replace('"ash"', '"\\u0061sh"'),
    VALID_PAYLOAD.replace('"ash"', '"Ash"'),
    VALID_PAYLOAD.replace('"ash"', '"alcohol"'),
    VALID_PAYLOAD.replace('"', "'"),
    *(
        VALID_PAYLOAD.replace("2.4", literal)
        for literal in ("NaN", "02.4", ".4", "2.", "+2", "1e999", "-2E-3")
    ),
    *(
        make_wine_payload(13, value, 2, 15)
        for value in (True, False, None, [1], {}, "true", "", "5d")
    ),
    *(
        make_wine_payload(13, text, 2, 15)
        for text in (" .5 ", "5.", "1E+3", "1,5", "\t1", "0x10", "١")
    ),
    *(
        make_wine_payload(13, text, 2, 15)
        for text in ("-nan", "+INF", "-Infinity", "1e999")
    ),
    make_wine_payload("NaN", "x", 2, 15),
    make_wine_payload("NaN", "inf", 2, 15),
]

VALID_CSV_LINE = "3.1,20,5,1,900,3,33,-45,2.5"
VALID_JSON_RECORD = dict(zip(HOUSING.fields, json.loads(f"[{VALID_CSV_LINE}]")))
EDGE_CASE_BODIES = [
    ("csv", VALID_CSV_LINE),
    ("CSV", VALID_CSV_LINE),
    ("json", VALID_CSV_LINE),
    (None, VALID_CSV_LINE),
    ("csv", None),
    ("csv", VALID_CSV_LINE + ","),
    ("csv", VALID_CSV_LINE + "\n"),
    ("csv", VALID_CSV_LINE.replace(",", " , ")),
    ("csv", "," * 8),
    ("csv", ",".join(HOUSING.fields)),
    ("csv", VALID_CSV_LINE.replace("900", "1e999").replace("20", "true")),
    ("json", "{}"),
    ("json", json.dumps(VALID_JSON_RECORD) + "x"),
    ("json", json.dumps(dict(reversed(VALID_JSON_RECORD.items())))),
    (
        "json",
        json.dumps(
            VALID_JSON_RECORD
            | {"house_age": True, "latitude": " 33 ", "é": None, "": 1}
        ),
    ),
    ("json", json.dumps(VALID_JSON_RECORD | {"med_inc": None, "target_price": "NaN"})),
]


def _build_request_rows() -> list[dict]:
    timestamps = (
        DST_GAP_TIMESTAMP,
        MONDAY,
        MONDAY - ONE_MICROSECOND,
        datetime(2024, 1, 1),
    )
    versions = (None, "v1.0", "v2.0", " v1.0", "v10.0")
    rows = [
        {
            "request_id": -i,
            "received_at": timestamps[i % len(timestamps)],
            "caller_id": (None, -(2**63), 5)[i % 3],
            "model_version": versions[i % len(versions)],
            "payload": payload,
        }
        for i, payload in enumerate([*EDGE_CASE_PAYLOADS, *[VALID_PAYLOAD] * 20])
    ]
    return rows + rows[::2] + [rows[-1]] * 300


def _build_feed_rows() -> list[dict]:
    rows = [
        {
            "block_id": -i,
            "recorded_at": MONDAY,
            "body_format": body_format,
            "body": body,
        }
        for i, (body_format, body) in enumerate(EDGE_CASE_BODIES)
    ]
    valid_row = rows[0]
    rows += [valid_row | {"block_id": None}, valid_row | {"recorded_at": None}]
    rows += [
        valid_row | {"body": VALID_CSV_LINE.replace("2.5", price)}
        for price in ("2.6", "2.7", "x")
    ]
    rows += [valid_row | {"block_id": block_id} for block_id in (-101, -102, -103)]
    return [
        row | {"feed_id": -1000 + i, "origin": "test"} for i, row in enumerate(rows)
    ]


def _build_block_rows() -> list[dict]:
    base_row = VALID_JSON_RECORD | {"recorded_at": MONDAY, "district": "Żabno "}
    rows = [
        base_row | {"block_id": -101, "recorded_at": None, "med_inc": NAN},
        base_row | {"block_id": -102, "target_price": -INF},
        base_row
        | {"block_id": -103, "recorded_at": MONDAY + ONE_MICROSECOND, "district": None},
        base_row | {"block_id": -104, "district": "", "population": 1e5},
        {"block_id": -105},
    ]
    return rows + [rows[-1]] * 100 + rows


def _build_prediction_and_outcome_rows() -> tuple[list[dict], list[dict]]:
    """Build prediction and outcome rows, with one model version per edge case."""
    predictions, outcomes, record_ids = [], [], count(-1, -1)

    def add_prediction(
        model_name,
        version,
        task,
        prediction,
        delayed_actuals,
        served_at=MONDAY,
        probabilities=None,
    ):
        join_key = {"record_id": next(record_ids)}
        row = {"model_name": model_name, "model_version": version, "task": task}
        row |= {
            "served_at": served_at,
            "prediction": prediction,
            "probabilities": probabilities,
        }
        predictions.extend([join_key | row] * 2)
        for delay, actual in delayed_actuals:
            outcomes.append(
                join_key | {"reported_at": served_at + delay, "actual": actual}
            )

    for prediction in (None, NAN, INF, -1.0, 0.5, 3.0, 1e12, 2.0):
        add_prediction(
            "wine",
            "domain",
            "classification",
            prediction,
            [(ONE_DAY, 2.0)],
            probabilities=[0, NAN, 1],
        )
        add_prediction("nameless", "v1", "classification", prediction, [])
        add_prediction(
            "rent",
            "gaps",
            "regression",
            prediction,
            [(ONE_DAY, NAN), (-ONE_DAY, 1.5), (ONE_DAY, None)],
        )
    for i in range(10):
        add_prediction(
            "wine",
            "seventy",
            "classification",
            float(i < 7),
            [(ONE_DAY, 1.0)],
            DST_GAP_TIMESTAMP,
        )
    for day, prediction in enumerate([0, 0, 1, 1, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0]):
        add_prediction(
            "tumor",
            "dips",
            "classification",
            prediction,
            [(ONE_DAY, 1.0)],
            MONDAY + day * 3 * ONE_DAY,
        )
    for delay in (
        7 * ONE_DAY,
        7 * ONE_DAY + ONE_MICROSECOND,
        -7 * ONE_DAY,
        -7 * ONE_DAY - ONE_MICROSECOND,
    ):
        add_prediction(
            "tumor",
            "borders",
            "classification",
            1.0,
            [(delay, 1.0), (0 * ONE_DAY, 0.0)],
            DST_GAP_TIMESTAMP,
        )
        add_prediction(
            "tumor", "borders", "classification", 1.0, [(delay, 0.0), (delay, 1.0)]
        )
    for prediction in (4.0, 4.0):
        add_prediction("rent", "perfect", "regression", prediction, [(ONE_DAY, 4.0)])
        add_prediction("rent", "constant", "regression", prediction, [(ONE_DAY, 0.1)])
    add_prediction("rent", "single", "regression", 1.0, [(ONE_DAY, 2.0)])
    add_prediction("rent", "unjudged", "regression", 1.0, [])
    add_prediction("rent", "other", "ranking", 1.0, [(ONE_DAY, 2.0)])
    predictions += [
        predictions[-1] | {"model_version": version} for version in ("Z", "é", "v1.10")
    ]
    return predictions, outcomes + outcomes[::3]


def _build_tracking_rows() -> list[dict]:
    rows = []

    def add_run(experiment, run_id, *entries, start=MONDAY):
        for offset_seconds, kind, name, text_value, metric_value in entries:
            rows.append(
                {
                    "entry_id": len(rows) - 1000,
                    "experiment": experiment,
                    "run_id": run_id,
                }
                | {"logged_at": start + timedelta(seconds=offset_seconds), "kind": kind}
                | {
                    "entry_name": name,
                    "text_value": text_value,
                    "metric_value": metric_value,
                }
            )

    def make_params(*values):
        names = ("estimators", "max_depth", "learning_rate")
        return [(0, "param", name, value, None) for name, value in zip(names, values)]

    def make_metrics(*values, metric="accuracy"):
        return [(1, "metric", metric, None, value) for value in values]

    end_entry = (5, "end", None, "FINISHED", None)
    add_run(
        "a/b ü",
        "tie-b",
        *make_params("32", "3.0", "1.00"),
        *make_metrics(0.9),
        end_entry,
    )
    add_run(
        "a/b ü",
        "tie-a",
        *make_params("32", " 3", "1"),
        *make_metrics(0.5, 0.9),
        end_entry,
    )
    add_run(
        "a/b ü",
        "tie-0",
        *make_params("1e10", "2.5", "inf"),
        *make_metrics(0.9),
        end_entry,
        start=MONDAY + ONE_DAY,
    )
    add_run(
        "a/b ü",
        "spoilt",
        *make_params("128", "7", "1"),
        *make_metrics(0.99, NAN),
        end_entry,
    )
    second_end_entry = (6, "end", "x", None, None)
    add_run(
        "a/b ü",
        "killed",
        *make_params("128", "7", "1"),
        *make_metrics(1.0),
        end_entry,
        second_end_entry,
    )
    add_run(
        "a/b ü",
        "unset",
        *make_params("32", "3", "1"),
        *make_params(None),
        *make_metrics(0.7),
        end_entry,
    )
    for run_id, mse_values in {
        "b": [2.0],
        "a": [1.0, 2.0],
        "c": [0.0, NAN],
        "d": [3.0],
    }.items():
        add_run("prices", run_id, *make_metrics(*mse_values, metric="mse"), end_entry)
    add_run("prices", "unfinished", *make_metrics(0.1, metric="mse"))
    add_run("A", "tie-a", (0, "param", None, "x", None), *make_metrics(0.1), end_entry)
    add_run(
        "A",
        "running",
        *make_params(None),
        (2, "model", None, "p", None),
        (2, "model", "n", None, None),
    )
    return rows


def _build_model_history_rows() -> list[dict]:
    def make_params(*values):
        return [{"param_name": "p", "param_value": value} for value in values]

    changes = [
        {"run_id": "tie-a"},
        {"feature_names": []},
        {"feature_names": [None], "run_id": "tie-b"},
        {"feature_names": ["a", None, "b"], "params": []},
        {"params": make_params("1", None), "run_id": "unset"},
        {"params": make_params(None, "1", "1"), "run_id": "spoilt"},
        {"params": None},
        {"preprocessing": ""},
        {"description": "only words", "run_id": None},
        {"algorithm": "", "feature_names": ["a,b"]},
        {"feature_names": ["a", "b"]},
    ]
    rows = []
    state = {"model_name": "odd one", "published_at": MONDAY + timedelta(seconds=5)}
    for i, change in enumerate(changes):
        state = state | change | {"publication_id": i - 100}
        rows.append(state)
    early_publication = {"published_at": MONDAY, "run_id": "tie-b"}
    return rows + [
        early_publication
        | {"publication_id": -1, "model_name": "empty", "feature_names": []},
        early_publication | {"publication_id": -2, "model_name": "Empty"},
    ]


def write_edge_case_tables(folder: Path) -> str:
    data_dir = make_data_dir(folder, *SCHEMAS)
    predictions, outcomes = _build_prediction_and_outcome_rows()
    wine_features = dict(zip(WINE.features, (13.0, 2.0, 2.4, 15.0)))
    tumor_features = dict.fromkeys(TUMOR.features, 1.0)
    rows_by_table = {
        "wine_requests": _build_request_rows(),
        "wine_feedback": [
            {"request_id": -i, "reported_at": MONDAY + delay, "label": label}
            for i in range(len(EDGE_CASE_PAYLOADS) + 10)
            for delay, label in (
                (ONE_DAY, i % 3),
                (ONE_DAY, 0),
                (2 * ONE_DAY, None),
                (2 * ONE_DAY, -1),
            )
        ],
        "housing_feed": _build_feed_rows(),
        "housing_blocks": _build_block_rows(),
        "served_predictions": predictions,
        "outcomes": outcomes,
        "tracking_log": _build_tracking_rows(),
        "model_history": _build_model_history_rows(),
        "wine_samples": [
            wine_features | {"sample_id": -1, "label": 2, "proline": NAN},
            wine_features | {"sample_id": -2, "label": 9},
            wine_features | {"sample_id": -3, "label": 0, "ash": INF},
            {"sample_id": -4},
        ],
        "tumor_samples": [
            tumor_features | {"sample_id": -1, "label": None},
            tumor_features | {"sample_id": -2, "label": 1, "f29": -INF},
            {"sample_id": -3, "label": 0},
        ],
    }
    for table_name, rows in rows_by_table.items():
        append_input_file(data_dir, table_name, rows)
    return data_dir
