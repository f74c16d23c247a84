"""Evaluation metrics as aggregate expressions, so any number can be computed in a single pass.

Each metric compares the ``prediction`` column with a label, ignoring rows where either is null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from modelyard.functions.sql_text import quote_identifier


def _error_sql(label: str) -> str:
    return f"(prediction - {quote_identifier(label)})"


def _mse_sql(label: str) -> str:
    return f"avg({_error_sql(label)} * {_error_sql(label)})"


def _scored_label_sql(label: str) -> str:
    return f"IF(prediction IS NULL, NULL, {quote_identifier(label)})"


def count_pairs(label: str) -> Column:
    return expr(f"count({_scored_label_sql(label)}) AS n")


def count_correct(label: str) -> Column:
    return expr(f"count_if(prediction = {quote_identifier(label)}) AS n_correct")


def metric_accuracy(label: str) -> Column:
    """Return the fraction of predictions that equal the label, or null if there are no rows."""
    n_correct_sql = f"count_if(prediction = {quote_identifier(label)})"
    return expr(
        f"try_divide({n_correct_sql}, count({_scored_label_sql(label)})) AS accuracy"
    )


def metric_bias(label: str) -> Column:
    """Return the mean signed error (prediction minus label)."""
    return expr(f"avg({_error_sql(label)}) AS bias")


def metric_mae(label: str) -> Column:
    return expr(f"avg(abs({_error_sql(label)})) AS mae")


def metric_mse(label: str) -> Column:
    return expr(f"{_mse_sql(label)} AS mse")


def label_varies(label: str) -> Column:
    return expr(
        f"coalesce(min({_scored_label_sql(label)}) < max({_scored_label_sql(label)}), false) AS label_varies"
    )


def metric_r2(label: str) -> Column:
    """Return R-squared: one minus the ratio of the MSE to the label's population variance.

    Null for fewer than two rows. A constant label gives 1 for a perfect fit and 0 otherwise.
    """
    label_sql = _scored_label_sql(label)
    mse_sql = _mse_sql(label)
    return expr(f"""CASE
            WHEN count({label_sql}) < 2 THEN NULL
            WHEN min({label_sql}) = max({label_sql}) THEN IF({mse_sql} = 0, 1D, 0D)
            ELSE 1 - try_divide({mse_sql}, var_pop({label_sql}))
        END AS r2""")


def regression_errors(label: str) -> list[Column]:
    """Return the ``n``, ``mae``, ``mse`` and ``r2`` aggregates."""
    return [count_pairs(label), metric_mae(label), metric_mse(label), metric_r2(label)]


def accuracy_counts(label: str) -> list[Column]:
    """Return the ``n``, ``n_correct`` and ``accuracy`` aggregates."""
    return [count_pairs(label), count_correct(label), metric_accuracy(label)]
