"""Error metrics and drift monitoring for deployed regression models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from modelyard.datasets import MIN_R2
from modelyard.functions.metrics import regression_errors
from modelyard.functions.numbers import finite_or_null
from modelyard.functions.periods import truncate_to_week
from modelyard.operators.drift import compute_metric_drift
from modelyard.operators.profile import expand_quantile_columns, quantiles_sql
from modelyard.plans.prepared import (
    REGRESSION,
    VERSION_KEY_COLUMNS,
    read_predictions_with_outcomes,
    read_prediction_actual_pairs,
)
from modelyard.session import resolve_output_dir
from modelyard.sources.tables import Table

ERROR_QUANTILES = (0.5, 0.9, 0.99)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each version's MAE, MSE and R-squared, with total and evaluated prediction counts."""
    predictions_df = read_predictions_with_outcomes(
        spark, data_dir, REGRESSION, finite_or_null("prediction")
    )
    prediction_count = count("*").alias("n_answers")
    return predictions_df.groupBy(*VERSION_KEY_COLUMNS).agg(
        prediction_count, *regression_errors("actual")
    )


def regression_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = MIN_R2,
) -> DataFrame:
    """Track each version's weekly error metrics, and flag weeks with R-squared below the threshold.

    Writes ``regression_quality``. A rerun overwrites the weeks it has labelled predictions for.
    """
    pairs_df = read_prediction_actual_pairs(
        spark, data_dir, REGRESSION, truncate_to_week("served_at")
    )
    weekly_df = compute_metric_drift(
        pairs_df, "actual", [*VERSION_KEY_COLUMNS, "week_start"], "r2", threshold
    )
    report_table = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/regression_quality"
    )
    return report_table.replace_groups(weekly_df, *VERSION_KEY_COLUMNS, "week_start")


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of each version's absolute error."""
    abs_error_sql = "abs(prediction - actual)"
    error_stats_df = (
        read_prediction_actual_pairs(spark, data_dir, REGRESSION)
        .groupBy(*VERSION_KEY_COLUMNS)
        .agg(
            count("*").alias("n"),
            expr(f"max({abs_error_sql}) AS max_error"),
            expr(quantiles_sql(abs_error_sql, ERROR_QUANTILES)).alias("quantiles"),
        )
    )
    return expand_quantile_columns(error_stats_df, ERROR_QUANTILES)
