"""The four quality gates a classifier must pass before release.

``count_predictions`` computes all required counts in one pass. Each gate is an expression over
those counts and returns a result row instead of raising, so one failure never masks another.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from modelyard.datasets import MIN_ACCURACY
from modelyard.functions.numbers import all_finite_sql
from modelyard.functions.sql_text import quote_identifier

PREDICTION_COUNT_COLUMNS = (
    "n_rows",
    "n_predictions",
    "n_labelled",
    "n_pairs",
    "n_correct",
)


def count_predictions(
    scored_df: DataFrame,
    label_col: str,
    is_allowed: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``PREDICTION_COUNT_COLUMNS``, ``n_classes`` and ``n_outside`` per group.

    ``is_allowed`` is true when a row's prediction is one of the model's classes. ``n_classes``
    counts the distinct predicted classes, and ``n_outside`` those that are not allowed.
    """
    is_valid_pair = (
        f"{all_finite_sql('prediction')} AND {quote_identifier(label_col)} IS NOT NULL"
    )
    class_counts_df = scored_df.groupBy(*group_cols, "prediction").agg(
        count("*").alias("n_rows"),
        count("prediction").alias("n_predictions"),
        count(label_col).alias("n_labelled"),
        expr(f"count_if({is_valid_pair}) AS n_pairs"),
        expr(
            f"count_if({is_valid_pair} AND prediction = {quote_identifier(label_col)}) AS n_correct"
        ),
        bool_or(is_allowed).alias("allowed"),
    )
    return class_counts_df.groupBy(*group_cols).agg(
        *(
            expr(f"coalesce(sum({name}), 0L) AS {name}")
            for name in PREDICTION_COUNT_COLUMNS
        ),
        count("prediction").alias("n_classes"),
        expr("count_if(prediction IS NOT NULL AND allowed IS NOT TRUE) AS n_outside"),
    )


def _build_gate_result(
    name: str, observed: Column, expected: Column, passed: Column
) -> Column:
    return struct(
        lit(name).alias("gate"),
        observed.cast("double").alias("observed"),
        expected.cast("double").alias("expected"),
        coalesce(passed, lit(False)).alias("passed"),
    )


def gate_not_null() -> Column:
    """Check that no prediction is null."""
    n_nulls = col("n_rows") - col("n_predictions")
    return _build_gate_result("not_null", n_nulls, lit(0), n_nulls == 0)


def gate_row_count(expected: Column) -> Column:
    """Check that the row count is non-zero and equals ``expected``."""
    n_rows = col("n_rows")
    return _build_gate_result(
        "row_count", n_rows, expected, (n_rows == expected) & (n_rows > 0)
    )


def gate_class_domain() -> Column:
    """Check that every predicted class is one of the model's classes."""
    n_outside = col("n_outside")
    return _build_gate_result("class_domain", n_outside, lit(0), n_outside == 0)


def gate_min_accuracy(threshold: float = MIN_ACCURACY) -> Column:
    """Check that accuracy is at least ``threshold``. Fails if there are no labelled predictions."""
    accuracy = try_divide("n_correct", "n_pairs")
    return _build_gate_result(
        "min_accuracy", accuracy, lit(threshold), accuracy >= threshold
    )


def build_release_gates(
    expected_rows: Column, threshold: float = MIN_ACCURACY
) -> Column:
    """Return all four gates as an array of (``gate``, ``observed``, ``expected``, ``passed``)."""
    return array(
        gate_not_null(),
        gate_row_count(expected_rows),
        gate_class_domain(),
        gate_min_accuracy(threshold),
    )


def evaluate_holdout_gates(
    scored_df: DataFrame,
    label_col: str,
    n_classes: int,
    n_test: int,
    threshold: float = MIN_ACCURACY,
) -> DataFrame:
    """Return one row per gate for a model's predictions on a holdout set of ``n_test`` rows."""
    counts_df = count_predictions(
        scored_df, label_col, col("prediction").isin(*range(n_classes))
    )
    return counts_df.select(inline(build_release_gates(lit(n_test), threshold)))
