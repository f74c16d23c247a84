"""Input schemas and readers. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, NumericType

from modelyard.datasets import ALL_WINE, HOUSING, TUMOR
from modelyard.functions.sql_text import quote_identifier
from modelyard.model import NODE_SCHEMA
from modelyard.sources import files


def double_columns_ddl(columns: Sequence[str]) -> str:
    return ", ".join(f"{column} double" for column in columns)


SCHEMAS = {
    "housing_blocks": (
        f"block_id bigint, recorded_at timestamp_ntz, district string, {double_columns_ddl(HOUSING.fields)}"
    ),
    "housing_feed": (
        "feed_id bigint, block_id bigint, recorded_at timestamp_ntz, origin string, "
        "body_format string, body string"
    ),
    "tumor_samples": f"sample_id bigint, {double_columns_ddl(TUMOR.features)}, label int",
    "wine_samples": f"sample_id bigint, {double_columns_ddl(ALL_WINE.features)}, label int",
    "wine_requests": (
        "request_id bigint, received_at timestamp_ntz, caller_id bigint, model_version string, "
        "payload string"
    ),
    "wine_feedback": "request_id bigint, reported_at timestamp_ntz, label int",
    "wine_feedback_arrivals": (
        "delivery_id bigint, request_id bigint, reported_at timestamp_ntz, label int, "
        "arrived_at timestamp_ntz"
    ),
    "served_predictions": (
        "record_id bigint, model_name string, model_version string, task string, "
        "served_at timestamp_ntz, prediction double, probabilities array<double>"
    ),
    "outcomes": "record_id bigint, reported_at timestamp_ntz, actual double",
    "tracking_log": (
        "entry_id bigint, run_id string, experiment string, logged_at timestamp_ntz, kind string, "
        "entry_name string, text_value string, metric_value double"
    ),
    "model_history": (
        "publication_id bigint, model_name string, published_at timestamp_ntz, algorithm string, "
        "feature_names array<string>, target_name string, "
        "params array<struct<param_name string, param_value string>>, data_fingerprint string, "
        "preprocessing string, dataset string, description string, environment string, "
        "run_id string"
    ),
    "saved_models": (
        "run_id string, model_name string, model_version string, saved_at timestamp_ntz, "
        "algorithm string, feature_names array<string>, intercept double, "
        f"coefficients array<double>, nodes array<struct<{NODE_SCHEMA}>>"
    ),
    "class_names": "model_name string, class_index int, class_name string",
}

# Metadata column holding each row's source file in imported tables. Not part of the dataset.
SOURCE_FILE_COLUMN = "_source_file"

# By default, file streams skip files over a week older than the newest. Include these late files.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an unsupported type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, path: str, name: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream the Parquet files at ``path`` with the declared schema of table ``name``."""
    if files.is_file(spark, path):
        # The streaming file source requires a directory or glob, so wrap a single file in a glob.
        parent_dir, file_name = path.rsplit("/", 1)
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**ALL_FILES_OPTIONS, **options)
        .parquet(path)
    )


def load_dataset(
    spark: SparkSession, path: str, key: str, features: Sequence[str], label: str
) -> DataFrame:
    """Load a labelled table with all its data columns and validate its stored schema.

    Numeric feature columns are cast to double.
    """
    df = spark.read.parquet(path).drop(SOURCE_FILE_COLUMN)
    dtypes = {field.name: field.dataType for field in df.schema}
    missing = [column for column in (key, *features, label) if column not in dtypes]
    if missing:
        raise SchemaError(f"{path} lacks the needed columns {', '.join(missing)}.")
    non_numeric = [
        column
        for column in (*features, label)
        if not isinstance(dtypes[column], NumericType)
    ]
    if non_numeric:
        raise SchemaError(
            f"In {path}, these columns are not numeric: {', '.join(non_numeric)}."
        )
    # Each redundant alias doubles the constraints Catalyst infers from a filter on all features.
    columns_to_cast = (
        name for name in features if not isinstance(dtypes[name], DoubleType)
    )
    cast_exprs = {
        name: f"double({quote_identifier(name)}) AS {quote_identifier(name)}"
        for name in columns_to_cast
    }
    return df.selectExpr(
        [cast_exprs.get(name, quote_identifier(name)) for name in dtypes]
    )
