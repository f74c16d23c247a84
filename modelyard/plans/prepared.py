"""Shared helpers for reading and cleaning the input tables.

Filters and projections are applied before deduplication to reduce the amount of data shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.datasets import HOUSING, WINE, Dataset
from modelyard.functions.numbers import all_finite
from modelyard.functions.periods import truncate_to_month
from modelyard.operators.features import select_valid_rows
from modelyard.operators.feed import validate_records
from modelyard.operators.labels import join_latest_label
from modelyard.operators.requests import parse_requests
from modelyard.operators.rows import (
    deduplicate,
    deduplicate_and_partition,
    repartition_if_small,
)
from modelyard.sources.inputs import load_dataset, read_table, table_path

CLASSIFICATION = "classification"
REGRESSION = "regression"
VERSION_KEY_COLUMNS = ("model_name", "model_version")
PREDICTION_KEY_COLUMNS = ("record_id", *VERSION_KEY_COLUMNS)


def read_labelled_table(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    """Read a training table as stored and validate its schema."""
    path = table_path(data_dir, dataset.table)
    return load_dataset(spark, path, dataset.key, dataset.features, dataset.label)


def read_training_rows(
    spark: SparkSession, data_dir: str, dataset: Dataset, *extra_cols: Column | str
) -> DataFrame:
    """Read the deduplicated training rows that have finite features and a valid label."""
    return select_valid_rows(
        read_labelled_table(spark, data_dir, dataset), dataset, *extra_cols
    )


def read_monthly_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid housing blocks that have a timestamp, and add ``month_start``."""
    dated_df = read_labelled_table(spark, data_dir, HOUSING).where(
        col("recorded_at").isNotNull()
    )
    return select_valid_rows(dated_df, HOUSING, truncate_to_month("recorded_at"))


def validate_housing_feed(feed_df: DataFrame) -> DataFrame:
    """Return the housing feed records with their validation results."""
    return validate_records(repartition_if_small(feed_df, "feed_id"), HOUSING)


def parse_wine_requests(raw_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse and deduplicate requests from a batch or streaming DataFrame.

    Returns ``request_id``, ``extra_cols`` and the parsed payload. Parsing happens before
    deduplication, so only the parsed values are shuffled rather than the raw payloads.
    """
    projected_df = raw_df.select("payload", "request_id", *extra_cols)
    return deduplicate_and_partition(
        parse_requests(projected_df, WINE.features, projected_df.columns[1:]),
        "request_id",
    )


def filter_scorable(requests_df: DataFrame) -> DataFrame:
    """Keep parsed requests whose features are all finite, and drop the parse metadata columns."""
    parse_metadata_cols = (
        "is_object",
        "n_extra",
        *(f"has_{name}" for name in WINE.features),
    )
    return requests_df.where(all_finite(*WINE.features)).drop(*parse_metadata_cols)


def read_distinct_requests(
    spark: SparkSession, data_dir: str, *extra_cols: Column | str
) -> DataFrame:
    return parse_wine_requests(
        read_table(spark, data_dir, "wine_requests"), *extra_cols
    )


def read_scorable_requests(
    spark: SparkSession, data_dir: str, *extra_cols: Column | str
) -> DataFrame:
    return filter_scorable(read_distinct_requests(spark, data_dir, *extra_cols))


def is_valid_wine_label() -> Column:
    return col("label").isin(*range(WINE.n_classes))


def wine_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feedback records whose label is a valid wine class."""
    return read_table(spark, data_dir, "wine_feedback").where(is_valid_wine_label())


def read_outcome_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read outcome reports with a finite value, so invalid reports never supersede earlier ones."""
    return read_table(spark, data_dir, "outcomes").where(all_finite("actual"))


def read_served_predictions(
    spark: SparkSession, data_dir: str, task: str | None
) -> DataFrame:
    """Read logged predictions, including duplicates, for ``task`` or for all tasks if None."""
    served_df = read_table(spark, data_dir, "served_predictions")
    return served_df if task is None else served_df.where(col("task") == task)


def deduplicate_predictions(
    served_df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    return deduplicate(
        served_df.select(*PREDICTION_KEY_COLUMNS, *extra_cols), *PREDICTION_KEY_COLUMNS
    )


def read_predictions_with_outcomes(
    spark: SparkSession, data_dir: str, task: str, prediction_col: Column | str
) -> DataFrame:
    """Read the task's deduplicated predictions, left-joined to each record's latest ``actual``."""
    predictions_df = deduplicate_predictions(
        read_served_predictions(spark, data_dir, task), prediction_col
    )
    return join_latest_label(
        predictions_df,
        read_outcome_reports(spark, data_dir),
        "record_id",
        "actual",
        "left",
    )


def read_prediction_actual_pairs(
    spark: SparkSession, data_dir: str, task: str | None, *extra_cols: Column | str
) -> DataFrame:
    """Read the deduplicated predictions with both a finite ``prediction`` and an ``actual``."""
    finite_df = read_served_predictions(spark, data_dir, task).where(
        all_finite("prediction")
    )
    predictions_df = deduplicate_predictions(finite_df, "prediction", *extra_cols)
    return join_latest_label(
        predictions_df, read_outcome_reports(spark, data_dir), "record_id", "actual"
    )


def join_class_names(
    df: DataFrame, class_names_df: DataFrame, class_col: str, how: str = "left"
) -> DataFrame:
    """Look up ``class_index`` and ``class_name`` by joining on ``model_name`` and ``class_col``."""
    lookup_df = class_names_df.withColumn(class_col, col("class_index").cast("double"))
    return df.join(lookup_df, ["model_name", class_col], how)
