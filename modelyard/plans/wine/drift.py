"""Feature drift between inference requests and the model's training data."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.datasets import WINE
from modelyard.functions.periods import truncate_to_week
from modelyard.operators.drift import (
    MAX_KS_DISTANCE,
    MAX_PSI,
    compute_binned_baselines,
    compute_baseline_stats,
    compute_ks_distance,
    compute_feature_drift,
    compute_mean_shift,
)
from modelyard.operators.profile import expand_quantile_columns, quantiles_sql
from modelyard.operators.rows import aggregate_per_feature
from modelyard.plans.prepared import read_labelled_table, read_scorable_requests
from modelyard.session import resolve_output_dir
from modelyard.sources.tables import Table

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def request_feature_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: float = MAX_PSI,
) -> DataFrame:
    """Flag the weeks and features whose population stability index (PSI) exceeds ``limit``.

    Writes ``feature_drift``. A rerun overwrites only the weeks present in its input.
    """
    baselines = compute_binned_baselines(
        read_labelled_table(spark, data_dir, WINE), WINE.features
    )
    requests_df = read_scorable_requests(
        spark, data_dir, truncate_to_week("received_at")
    )
    drift_table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/feature_drift")
    drift_df = compute_feature_drift(requests_df, baselines, ["week_start"], limit)
    return drift_table.replace_groups(drift_df, "week_start")


def request_drift_distance_approx(
    spark: SparkSession, data_dir: str, limit: float = MAX_KS_DISTANCE
) -> DataFrame:
    """Estimate the weekly Kolmogorov-Smirnov distance from the training data, without binning."""
    requests_df = read_scorable_requests(
        spark, data_dir, truncate_to_week("received_at")
    )
    baseline_df = read_labelled_table(spark, data_dir, WINE)
    distances_df = compute_ks_distance(
        requests_df, baseline_df, WINE.features, ["week_start"], limit
    )
    return distances_df.select(
        "week_start", "feature", "n", "n_baseline", "distance", "drifted"
    )


def request_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's weekly quantiles, which are more robust to outliers than means."""
    weekly_df = aggregate_per_feature(
        read_scorable_requests(spark, data_dir, truncate_to_week("received_at")),
        ["week_start"],
        WINE.features,
        lambda feature: {
            "n": "count(*)",
            "quantiles": quantiles_sql(feature, QUANTILES),
        },
    )
    return expand_quantile_columns(weekly_df, QUANTILES)


def caller_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each caller's mean shift and out-of-range values relative to the training data."""
    baselines = compute_baseline_stats(
        read_labelled_table(spark, data_dir, WINE), WINE.features
    )
    return compute_mean_shift(
        read_scorable_requests(spark, data_dir, "caller_id"), baselines, ["caller_id"]
    )
