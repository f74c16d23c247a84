"""Resolve ground-truth labels from late-arriving, duplicate and corrected reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lag, lead, lit, struct


def get_latest_reports(
    reports_df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return the latest ``value_col`` and ``reported_at`` per key; ties go to the greater value.

    ``corrected`` flags keys whose reported values differ. For incremental processing, the result
    can be passed back in together with new reports.
    """
    is_corrected = F.min(value_col) != F.max(value_col)
    if "corrected" in reports_df.columns:
        is_corrected |= coalesce(bool_or("corrected"), lit(False))
    latest_report = F.max(struct("reported_at", value_col))
    return (
        reports_df.groupBy(key_col)
        .agg(latest_report.alias("latest"), is_corrected.alias("corrected"))
        .select(key_col, f"latest.{value_col}", "latest.reported_at", "corrected")
    )


def join_latest_label(
    df: DataFrame,
    reports_df: DataFrame,
    key_col: str,
    value_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join the latest reported ``value_col`` to ``df``, deduplicating reports by key first."""
    return df.join(
        get_latest_reports(reports_df, key_col, value_col).select(key_col, value_col),
        key_col,
        how,
    )


def build_label_history(
    reports_df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Build an SCD Type 2 history of ``value_col``, valid from ``known_from`` to ``known_until``.

    ``known_until`` is null for each key's current row. The value at any point in time comes from
    the latest report received by then, according to ``arrived_at``. Reports that arrive together
    take effect together, and a report that leaves the value unchanged does not start a new period.
    """
    arrivals_df = (
        reports_df.where(col("arrived_at").isNotNull())
        .groupBy(key_col, col("arrived_at").alias("known_from"))
        .agg(F.max(struct("reported_at", value_col)).alias("latest"))
    )
    window = Window.partitionBy(key_col).orderBy("known_from")
    effective_df = arrivals_df.withColumn(
        value_col, F.max("latest").over(window)[value_col]
    )
    lagged_df = effective_df.withColumn("before", lag(value_col).over(window))
    return lagged_df.where(~col(value_col).eqNullSafe(col("before"))).select(
        key_col,
        "known_from",
        lead("known_from").over(window).alias("known_until"),
        value_col,
    )


def filter_as_of(history_df: DataFrame, as_of: Column) -> DataFrame:
    """Return the rows from ``build_label_history`` that were valid at ``as_of``."""
    has_not_ended = col("known_until").isNull() | (col("known_until") > as_of)
    return history_df.where((col("known_from") <= as_of) & has_not_ended)
