"""Incremental ingestion of user-supplied files into the input tables that other jobs read.

Each job appends to ``<output_dir>/<table>.parquet``, so ``output_dir`` can serve as the
``data_dir`` of other jobs. Each row records its source file, and a rerun skips files that were
already imported. Files must not be modified after import.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_replace, when

from modelyard.datasets import HOUSING
from modelyard.session import to_struct_type, cached, resolve_output_dir
from modelyard.sources import files
from modelyard.sources.inputs import SCHEMAS, SOURCE_FILE_COLUMN, table_path
from modelyard.sources.lines import line_id, read_lines
from modelyard.sources.text_files import CSV, parse_records


def _append_new_files(df: DataFrame, path: str) -> DataFrame:
    """Append rows whose source file is not yet in the table, and return the full table."""
    spark = df.sparkSession
    reader = df.sparkSession.read.schema(df.schema)
    if files.exists(spark, path):
        df = df.join(
            reader.parquet(path).select(SOURCE_FILE_COLUMN).distinct(),
            SOURCE_FILE_COLUMN,
            "left_anti",
        )
    df.write.mode("append").parquet(path)
    return reader.parquet(path)


def import_training_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    file_format: str = CSV,
    table: str = HOUSING.table,
    schema: str | None = None,
) -> DataFrame:
    """Import a directory of 'csv' or 'jsonl' files into a typed table, and return the table.

    ``schema`` is a DDL string such as 'id bigint, x double', and defaults to the schema of the
    input table named ``table``. Records that fail schema validation are written to
    ``<table>_quarantine.parquet`` with their source file, raw text and rejection reason.
    """
    if schema is None and table not in SCHEMAS:
        raise ValueError(
            f"{table!r} is none of the known tables, so it needs a schema."
        )
    output_path = resolve_output_dir(spark, output_dir)
    lines_df = read_lines(spark, source_dir, with_numbers=file_format == CSV)
    records_df = parse_records(
        lines_df, file_format, to_struct_type(schema or SCHEMAS[table])
    )
    is_invalid = col("reason").isNotNull()
    # Cache the raw text only for quarantined records, since it is larger than the typed record.
    with cached(
        records_df.withColumn("text", when(is_invalid, col("text")))
    ) as validated_df:
        invalid_df = validated_df.where(is_invalid).select(
            SOURCE_FILE_COLUMN, "text", "reason"
        )
        _append_new_files(invalid_df, table_path(output_path, f"{table}_quarantine"))
        valid_df = validated_df.where(~is_invalid).select(
            "record.*", SOURCE_FILE_COLUMN
        )
        return _append_new_files(valid_df, table_path(output_path, table)).drop(
            SOURCE_FILE_COLUMN
        )


def import_request_log(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a log of request bodies, one per line, into the ``wine_requests`` table.

    Every line becomes a request; validation is deferred to serving time. ``request_id`` is derived
    from the file name and line number, so log file names must be unique. ``received_at`` is the
    file's modification time, and ``caller_id`` and ``model_version`` are null.
    """
    received_at = expr("convert_timezone(current_timezone(), 'UTC', modified_at)")
    requests_df = read_lines(spark, source_dir).select(
        line_id().alias("request_id"),
        received_at.alias("received_at"),
        lit(None).cast("bigint").alias("caller_id"),
        lit(None).cast("string").alias("model_version"),
        regexp_replace("line", r"\r\z", "").alias("payload"),
        SOURCE_FILE_COLUMN,
    )
    path = table_path(resolve_output_dir(spark, output_dir), "wine_requests")
    return _append_new_files(requests_df, path).drop(SOURCE_FILE_COLUMN)
