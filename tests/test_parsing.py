"""Compare the JSON and number parsers with a simple Python reference implementation.

The malformed payloads in this module are synthetic test data.
"""

import json
import math
import re
import time

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from modelyard.datasets import WINE
from modelyard.functions.numbers import parse_double_sql
from modelyard.operators.parsing import parse_json_fields
from modelyard.operators.requests import assign_request_status, parse_requests
from modelyard.session import create_local_dataframe
from tests.awkward import EDGE_CASE_PAYLOADS
from tests.support import INF, index_by_key, to_records, make_wine_payload

NUMBER_PATTERN = re.compile(
    r"(?ai)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)"
)


def parse_number(value):
    if isinstance(value, str):
        return float(value) if NUMBER_PATTERN.fullmatch(value.strip(" ")) else None
    return float(value) if isinstance(value, (bool, float)) else None


def parse_strict_json_object(text):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text or "",
            object_pairs_hook=reject_duplicate_keys,
            parse_constant=reject_constant,
            parse_int=float,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def to_float_reprs(values):
    return [None if value is None else repr(value + 0.0) for value in values]


def assert_matches_python_parser(spark, texts):
    df = create_local_dataframe(
        spark, [{"text": text} for text in texts], "text string"
    )
    for row in to_records(parse_json_fields(df, "text", WINE.features)):
        fields = parse_strict_json_object(row["text"])
        if fields is None:
            assert (row["keys"], row["numbers"]) == (None, None), row["text"]
        else:
            assert sorted(row["keys"]) == sorted(fields), row["text"]
            expected = [parse_number(fields.get(name)) for name in WINE.features]
            assert to_float_reprs(row["numbers"]) == to_float_reprs(expected), row[
                "text"
            ]


def test_edge_case_payloads_match_python_parser(spark):
    assert_matches_python_parser(spark, EDGE_CASE_PAYLOADS)


def test_payloads_exceeding_parser_limits(spark):
    digits = "1" * 1500
    key = "k" * 60_000
    valid_suffix = make_wine_payload()[1:]
    extra_fields = [
        f'"n": {digits}',
        f'"n": 0.{digits}e-5',
        f'"n": 0{digits}',
        f"{digits}: 1",
        f'"{key}": 1',
        f'"{key}": 1, "{key}x": 2',
        f'"{key}": 1, "\\u006b{key[1:]}": 2',
        '"deep": ' + "[" * 1200 + "]" * 1200,
        '"deep": ' + '[1, {"a": ' * 600 + '"]"' + "}]" * 600,
        '"deep": ' + "[" * 1200 + '{"a": 1, "a": 2}' + "]" * 1200,
        '"deep": ' + "[" * 1200 + "1 2" + "]" * 1200,
        '"deep": ' + "[" * 1200 + "]" * 1199,
    ]
    long_alcohol = make_wine_payload().replace("13.5", f"13.{digits}")
    texts = [
        long_alcohol,
        long_alcohol[:-1] + ', "extra": 1}',
        *(f"{{{x}, {valid_suffix}" for x in extra_fields),
    ]
    df = create_local_dataframe(
        spark, [{"text": text} for text in texts], "text string"
    )
    for row in to_records(parse_json_fields(df, "text", WINE.features)):
        fields = parse_strict_json_object(row["text"])
        expected = fields and [fields[name] for name in WINE.features]
        assert row["numbers"] == expected, row["text"][:40]
        assert len(row["keys"] or ()) == len(fields or ())


def test_large_malformed_payloads_are_rejected_in_linear_time(spark):
    prefix = make_wine_payload()[:-1] + ', "extra": '
    suffixes = ["[" + "1, " * 1_400_000, "[" * 2_000_000, '"' + '\\"' * 2_000_000]
    raw_df = create_local_dataframe(
        spark, [{"payload": prefix + suffix} for suffix in suffixes], "payload string"
    )
    start_time = time.monotonic()
    results = to_records(
        assign_request_status(parse_requests(raw_df, WINE.features, []), WINE.features)
    )
    assert [row["status"] for row in results] == [422] * 3
    assert time.monotonic() - start_time < 120


values = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False),
    st.integers(-(10**45), 10**45),
    st.sampled_from([True, None, "nan", " 1e3", "1_0", "}", [], {"ash": 1}]),
)
json_objects = st.builds(
    lambda keys, field_values, indent: json.dumps(
        dict(zip(keys, field_values)), indent=indent
    ),
    st.permutations([*WINE.features, "extra"]),
    st.lists(values, min_size=3, max_size=5),
    st.sampled_from([None, 1]),
)
corrupted_json = st.builds(
    lambda text, offset, length, replacement: text[:offset]
    + replacement
    + text[offset + length :],
    json_objects,
    st.integers(0, 110),
    st.integers(0, 2),
    st.sampled_from(
        ["", "}", "{", "]", ",", '"', "\\", "0", ".", "e", "-", " ", "\x0b", ":"]
    ),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    texts=st.lists(st.one_of(json_objects, corrupted_json), min_size=60, max_size=60)
)
def test_generated_payloads_match_python_parser(spark, texts):
    assert_matches_python_parser(spark, texts)


def test_numeric_string_formats(spark):
    texts = [
        "-2",
        ".5",
        "5.",
        "1E+3",
        " 7 ",
        "+nAn",
        "-INF",
        "1e999",
        "1e-999",
        "9" * 5000,
    ]
    texts += [
        "1,5",
        "1_0",
        "5d",
        "5f",
        "0x1p3",
        "1\n",
        "\t1",
        "",
        ".",
        "e5",
        "--1",
        "nano",
        None,
    ]
    df = create_local_dataframe(
        spark, [{"text": text} for text in texts], "text string"
    )
    numbers = [row[0] for row in df.select(expr(parse_double_sql("text"))).collect()]
    assert to_float_reprs(numbers) == to_float_reprs(map(parse_number, texts))
    assert math.isnan(numbers[5]) and numbers[7] == INF


@pytest.mark.parametrize(
    ("payload", "status", "errors"),
    [
        (make_wine_payload(), 200, []),
        (make_wine_payload(13, "2.5", True, 15), 200, []),
        ('{"alcohol": 13.5}', 422, [(name, "missing") for name in WINE.features[1:]]),
        (make_wine_payload(None, "NaN", 2, 15), 422, [("alcohol", "not_a_number")]),
        (
            make_wine_payload("inf", 2, "NaN", 15),
            500,
            [("alcohol", "not_finite"), ("ash", "not_finite")],
        ),
        ("[1, 2]", 422, [("body", "malformed")]),
    ],
)
def test_request_status_and_errors(spark, payload, status, errors):
    raw_df = create_local_dataframe(
        spark, [{"id": 1, "payload": payload}], "id int, payload string"
    )
    requests_df = parse_requests(raw_df, WINE.features, ["id"])
    result = index_by_key(assign_request_status(requests_df, WINE.features), "id")[1]
    assert result["status"] == status
    assert [(error["field"], error["code"]) for error in result["errors"]] == errors
    assert all(error["message"] for error in result["errors"])
