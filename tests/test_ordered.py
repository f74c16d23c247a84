"""Results over groups that span many range chunks match a plain Python implementation."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from modelyard.operators.ordered import (
    CHUNK_COLUMN,
    compute_exact_median,
    assign_range_chunks,
    with_running_aggregate,
)
from modelyard.session import create_local_dataframe
from tests.support import index_by_key

pytestmark = pytest.mark.usefixtures("many_chunks")

SCHEMA = "group string, step int, value bigint"


def make_skewed_rows():
    rng = random.Random(1)
    sizes = {"hot": 400, None: 61, "pair": 2, "single": 1}
    rows = [
        {
            "group": group,
            "step": step,
            "value": rng.choice([None, 7, rng.randint(-99, step)]),
        }
        for group, size in sizes.items()
        for step in range(size)
    ]
    return rows + [{"group": "void", "step": step, "value": None} for step in range(3)]


def test_large_group_is_split_across_chunks(spark):
    chunked_df = assign_range_chunks(
        create_local_dataframe(spark, make_skewed_rows(), SCHEMA), ["group"], ["step"]
    )
    assert chunked_df.groupBy(CHUNK_COLUMN).count().agg(F.max("count")).first()[0] < 100


@pytest.mark.parametrize(("aggregate", "plain"), [(F.sum, sum), (F.max, max)])
def test_running_aggregate(spark, aggregate, plain):
    rows = make_skewed_rows()
    chunked_df = assign_range_chunks(
        create_local_dataframe(spark, rows, SCHEMA), ["group"], ["step"]
    )
    running_df = with_running_aggregate(
        chunked_df, ["group"], ["step"], aggregate, "value", "so_far"
    )
    result = index_by_key(running_df, "group", "step")
    assert len(result) == len(rows)
    for row in rows:
        window_rows = (
            r for r in rows if r["group"] == row["group"] and r["step"] <= row["step"]
        )
        values = [r["value"] for r in window_rows if r["value"] is not None]
        assert result[row["group"], row["step"]]["so_far"] == (
            plain(values) if values else None
        )


@pytest.mark.parametrize("size", [1, 2, 13, 14, 26, 200])
def test_exact_median(spark, size):
    rows = [{"group": "distinct", "value": value**2} for value in range(size)]
    rows += make_skewed_rows() if size == 200 else []
    result = index_by_key(
        compute_exact_median(
            create_local_dataframe(spark, rows, SCHEMA), ["group"], "value"
        ),
        "group",
    )
    assert set(result) == {row["group"] for row in rows}
    for group, actual in result.items():
        group_values = [row["value"] for row in rows if row["group"] == group]
        non_null_values = [value for value in group_values if value is not None]
        assert (actual["n_rows"], actual["n_values"]) == (
            len(group_values),
            len(non_null_values),
        )
        assert actual["median"] == (
            statistics.median(non_null_values) if non_null_values else None
        )
        assert actual["maximum"] == max(non_null_values, default=None)
