"""Test CSV and JSON Lines imports. All records, valid or malformed, are synthetic."""

import csv
import json
import math
import random
import re
from datetime import datetime
from pathlib import Path

import pytest

from modelyard import plans
from modelyard.session import to_struct_type, ensure_checkpoint_dir
from modelyard.sources.inputs import SchemaError
from modelyard.sources.lines import read_lines
from modelyard.sources.text_files import parse_records
from tests.support import index_by_key, to_records, make_wine_payload

SCHEMA = "id bigint, at timestamp_ntz, name string, x double"


def write_input_folder(tmp_path, **contents):
    folder = tmp_path / "files"
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_quarantine_reasons(spark, out):
    return {
        row["text"]: row["reason"]
        for row in to_records(spark.read.parquet(f"{out}/t_quarantine.parquet"))
    }


def test_csv_maps_columns_by_file_header_and_preserves_characters(spark, tmp_path, out):
    folder = write_input_folder(
        tmp_path,
        a='id,at,name,x\r\n1,2024-03-10 02:30:00.000001," a,""b""\r\n\nż ",0.1\r\n2,,"",NaN\r\n',
        b='﻿x,other,name,at,id\n-inf,?,,,9007199254740993\n\n1,?,a"b,,4\n1,2\n1,?,n,never,5.5',
    )
    rows = index_by_key(
        plans.import_training_files(spark, folder, out, "csv", "t", SCHEMA), "id"
    )
    assert rows.keys() == {1, 2, 9007199254740993}
    assert list(rows[1].values())[1:] == [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        ' a,"b"\r\n\nż ',
        0.1,
    ]
    assert rows[2]["name"] == "" and math.isnan(rows[2]["x"])
    assert list(rows[9007199254740993].values())[1:] == [None, None, -math.inf]
    assert read_quarantine_reasons(spark, out) == {
        '1,?,a"b,,4': "the quotes are broken",
        "1,2": "the number of fields is not that of the header",
        "1,?,n,never,5.5": "id is no bigint; at is no timestamp_ntz",
    }


@pytest.fixture
def small_pieces(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


def test_unbalanced_quote_does_not_drop_valid_records(
    spark, tmp_path, out, small_pieces
):
    def make_unquoted_lines(start_id):
        return [f"{i},plain" for i in range(start_id, start_id + 2_500)]

    malformed = [
        '-1,pipe 5"',
        '-2,"never closed',
        '-3,"',
        '-4,"open',
        '-5,one,"too many',
        '-6,"last',
    ]
    long_name = "\n".join(f'{i},""line""' for i in range(1_201))
    lines = [
        "id,name",
        malformed[0],
        *make_unquoted_lines(10),
        malformed[1],
        *make_unquoted_lines(3_000),
        f'1,"{long_name}"',
        malformed[2],
    ]
    lines += [
        malformed[3],
        '2,"quoted"',
        malformed[0],
        '3,"',
        '"',
        '4,"',
        '"',
        malformed[4],
        "5,x",
        malformed[0],
        malformed[5],
    ]
    folder = write_input_folder(tmp_path, a="\n".join(lines))
    imported_df = plans.import_training_files(
        spark, folder, out, "csv", "t", "id int, name string"
    )
    names = {key: row["name"] for key, row in index_by_key(imported_df, "id").items()}
    expected = {1: long_name.replace('""', '"'), 2: "quoted", 3: "\n", 4: "\n", 5: "x"}
    assert names == expected | dict.fromkeys(
        [*range(10, 2_510), *range(3_000, 5_500)], "plain"
    )
    assert read_quarantine_reasons(spark, out).keys() == set(malformed)


@pytest.mark.parametrize("n_columns", [1, 3])
def test_random_valid_csv_round_trips(spark, tmp_path, out, small_pieces, n_columns):
    rng, tokens = random.Random(n_columns), [
        *'""",,\n\n\r\\ #\ta😀\0\'',
        "\r\n",
        "null",
    ]
    columns = [f"c{i}" for i in range(n_columns)]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in columns)
        for _ in range(3_000)
    ]
    with open(
        f"{write_input_folder(tmp_path)}/a.csv", "w", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file).writerows([columns, *rows])
    schema = ", ".join(f"{name} string" for name in columns)
    imported_df = plans.import_training_files(
        spark, write_input_folder(tmp_path), out, "csv", "t", schema
    )
    assert sorted(map(tuple, imported_df.collect()), key=repr) == sorted(rows, key=repr)


def test_header_missing_required_columns_raises_schema_error(spark, tmp_path, out):
    folder = write_input_folder(tmp_path, a="id,at,name,x\n1,,,\n", b="id,name\n1,a\n")
    with pytest.raises(SchemaError, match="/b lacks the needed columns at, x"):
        plans.import_training_files(spark, folder, out, "csv", "t", SCHEMA)


def test_jsonl_rerun_adds_new_file_without_duplicating_rows(spark, tmp_path, out):
    def make_line(record_id, **overrides):
        return json.dumps(
            {"id": record_id, "at": None, "name": "a\n", "x": 1e-300} | overrides
        )

    malformed = ["[1]", '{"id": 3, "name": null}', make_line(4, x="high")]
    folder = write_input_folder(
        tmp_path, a="\n".join([make_line(1), make_line(1), *malformed])
    )
    plans.import_training_files(spark, folder, out, "jsonl", "t", SCHEMA)
    write_input_folder(tmp_path, b=make_line(2))
    rows = to_records(
        plans.import_training_files(spark, folder, out, "jsonl", "t", SCHEMA)
    )
    assert sorted((row["id"], row["name"], row["x"]) for row in rows) == [
        (record_id, "a\n", 1e-300) for record_id in (1, 1, 2)
    ]
    assert spark.read.parquet(f"{out}/t_quarantine.parquet").count() == 3
    assert read_quarantine_reasons(spark, out)[malformed[1]] == "it lacks at, x"


def test_jsonl_import_does_not_checkpoint(spark, tmp_path, out):
    folder = write_input_folder(tmp_path, a='{"id": 1}\n{"id": 2}')
    checkpoint_dir = Path(ensure_checkpoint_dir(spark))
    existing_checkpoints = set(checkpoint_dir.glob("**/rdd-*"))
    assert (
        plans.import_training_files(spark, folder, out, "jsonl", "t", "id int").count()
        == 2
    )
    assert set(checkpoint_dir.glob("**/rdd-*")) <= existing_checkpoints


def test_query_plan_avoids_repeated_field_and_header_lookups(
    spark, tmp_path, configure
):
    configure({"spark.sql.debug.maxToStringFields": "200"})
    lines = read_lines(spark, write_input_folder(tmp_path, a="id,at,name,x\n1,,,"))

    def get_optimized_plan(file_format):
        parsed_df = parse_records(lines, file_format, to_struct_type(SCHEMA))
        return parsed_df._jdf.queryExecution().optimizedPlan().toString()

    assert len(re.findall(r"members#\d+\W+x\b", get_optimized_plan("jsonl"))) == 1
    assert "array_position" not in get_optimized_plan("csv")


@pytest.mark.parametrize(
    ("file_format", "contents", "bad"),
    [
        (
            "csv",
            {
                "a": 'id,text,id\n1,"a\nb",7\n\n,,\nx,,\n',
                "b": 'text,id\n"a\nb",1',
                "c": "id,text",
            },
            "x,,",
        ),
        (
            "jsonl",
            {
                "a": '{"id":1,"text":"a\\nb"}\n\n{"id":null,"text":null}\n{"id":"x","text":null}\n',
                "b": '{"text":"a\\nb","id":1}',
                "c": " \r\n",
            },
            '{"id":"x","text":null}',
        ),
    ],
)
def test_import_handles_nulls_duplicates_and_empty_files(
    spark, tmp_path, out, file_format, contents, bad
):
    folder = write_input_folder(tmp_path, empty="", **contents)
    imported_df = plans.import_training_files(
        spark, folder, out, file_format, "t", "id int, text string"
    )
    assert sorted(map(tuple, imported_df.collect()), key=repr) == [
        (1, "a\nb"),
        (1, "a\nb"),
        (None, None),
    ]
    assert read_quarantine_reasons(spark, out) == {bad: "id is no int"}


def test_request_log_imports_one_request_per_line(spark, tmp_path, out):
    folder = write_input_folder(
        tmp_path, log="\r\n".join([make_wine_payload(), make_wine_payload(), "{cut"])
    )
    for _ in range(2):
        assert all(
            row["received_at"]
            for row in to_records(plans.import_request_log(spark, folder, out))
        )
    parsed = to_records(plans.requests_parse(spark, out))
    assert sorted(row["is_object"] for row in parsed) == [False, True, True]


def test_request_ids_are_stable_when_files_are_added(spark, tmp_path, small_pieces):
    log = "\n".join(make_wine_payload(i, 1, 1, 1) for i in range(2_000))
    before = index_by_key(
        plans.import_request_log(spark, write_input_folder(tmp_path, log=log)),
        "request_id",
    )
    after = index_by_key(
        plans.import_request_log(spark, write_input_folder(tmp_path, a=log * 2)),
        "request_id",
    )
    assert len(before) == 2_000
    assert all(after[key]["payload"] == row["payload"] for key, row in before.items())
