"""Shared test helpers for loading sample data, building input tables and comparing results."""

import json
import math
import os
import threading
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from modelyard.datasets import WINE
from modelyard.session import to_arrow_table, to_struct_type
from modelyard.sources.inputs import SCHEMAS, table_path
from modelyard.sql_checks import load_sql

NAN, INF = float("nan"), float("inf")

Records = Iterable[Mapping[str, Any]]


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_input_table(data_dir: str | Path, name: str) -> pa.Table:
    return pq.read_table(table_path(str(data_dir), name))


def append_input_file(
    data_dir: str | Path, name: str, rows: Records | pa.Table
) -> None:
    """Append a Parquet file to an input table. Columns missing from a record are null."""
    table = (
        rows
        if isinstance(rows, pa.Table)
        else to_arrow_table(rows, to_struct_type(SCHEMAS[name]))
    )
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(path)


def make_data_dir(
    data_dir: Path, *sample_tables: str, **tables: Records | pa.Table
) -> str:
    """Populate ``data_dir`` with ``tables`` and the sf0.001 data for each of ``sample_tables``."""
    for name in sample_tables:
        append_input_file(
            data_dir, name, read_input_table(get_sample_data_dir("sf0.001"), name)
        )
    for name, rows in tables.items():
        append_input_file(data_dir, name, rows)
    return str(data_dir)


def split_table(data_dir: str | Path, name: str, n_parts: int) -> list[pa.Table]:
    """Shuffle a table with a fixed seed and split it, spreading duplicates across the parts."""
    table = read_input_table(data_dir, name)
    indices = np.random.default_rng(7).permutation(table.num_rows)
    return [table.take(part) for part in np.array_split(indices, n_parts)]


@contextmanager
def run_in_background(
    spark: SparkSession, job: Callable[[], Any]
) -> Iterator[Callable]:
    """Run a streaming job in a background thread and yield a ``wait_until`` polling function."""

    def run() -> None:
        # Stopping a query in the middle of a micro-batch raises an exception.
        with suppress(StreamingQueryException):
            job()

    def wait_until(condition: Callable[[], bool]) -> None:
        deadline = time.monotonic() + 180
        while not condition():
            assert thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.5)

    thread = threading.Thread(target=run)
    thread.start()
    try:
        yield wait_until
        for query in spark.streams.active:
            query.processAllAvailable()
    finally:
        for query in spark.streams.active:
            query.stop()
        thread.join()


def make_wine_payload(*values: Any) -> str:
    return json.dumps(dict(zip(WINE.features, values or (13.5, 2.0, 2.4, 15.0))))


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(str(data_dir), name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def to_records(data: DataFrame | pa.Table) -> list[dict[str, Any]]:
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()


def index_by_key(data: DataFrame | pa.Table, *keys: str) -> dict[Any, dict[str, Any]]:
    """Index rows by the given key columns, asserting that each key is unique."""
    records = to_records(data)
    index = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in records
    }
    assert len(index) == len(records), f"{keys} is not unique"
    return index


def _sort_key(row: Mapping[str, Any]) -> tuple[list[str], list[str]]:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.5e}" for value in row.values() if isinstance(value, float)
    ]


def _values_equal(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles to 8 digits."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in tables
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, job: str, data_dir: str | Path) -> None:
    assert_same_rows(
        result, connect_duckdb(data_dir).sql(load_sql(job)).to_arrow_table()
    )
