"""Request parsing, schema validation and per-caller data quality reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, inline, when

from modelyard.datasets import WINE
from modelyard.functions.numbers import all_finite, finite_or_null
from modelyard.functions.periods import truncate_to_day
from modelyard.operators.requests import (
    FAILED,
    OK,
    REFUSED,
    assign_request_status,
    parse_requests,
)
from modelyard.operators.rows import deduplicate
from modelyard.plans.prepared import read_distinct_requests
from modelyard.session import cached, run_in_parallel, resolve_output_dir
from modelyard.sources.inputs import read_table
from modelyard.sources.tables import Table


def requests_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each distinct request's JSON body into a typed row and write ``typed_requests``.

    Numbers, numeric strings and booleans are cast to double. An invalid field becomes null without
    affecting the other fields.
    """
    typed_df = read_distinct_requests(spark, data_dir).select(
        "request_id", "is_object", *map(finite_or_null, WINE.features), "n_extra"
    )
    return Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/typed_requests"
    ).replace(typed_df)


def requests_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per error for requests that are refused (422) or can't be scored (500).

    Invalid requests are quarantined in ``refused`` with their raw payload and errors. Valid
    requests are written to ``passed``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    raw_df = read_table(spark, data_dir, "wine_requests")
    parsed_df = parse_requests(raw_df, WINE.features, raw_df.columns)
    # Keep the payload only for invalid requests to reduce shuffle size.
    pruned_df = parsed_df.withColumn(
        "payload", when(~all_finite(*WINE.features), col("payload"))
    )
    metadata_columns = [column for column in raw_df.columns if column != "payload"]
    with cached(deduplicate(pruned_df, "request_id")) as requests_df:
        validated_df = assign_request_status(requests_df, WINE.features)
        invalid_df = validated_df.where(col("status") != OK).select(
            *metadata_columns, "payload", "status", "errors"
        )
        valid_df = validated_df.where(col("status") == OK).select(
            *metadata_columns, *WINE.features
        )
        refused_df, _ = run_in_parallel(
            spark,
            lambda: Table(spark, f"{output_path}/refused").replace(invalid_df),
            lambda: Table(spark, f"{output_path}/passed").replace(valid_df),
        )
    errors_df = refused_df.select("request_id", "status", inline("errors"))
    return errors_df.select("request_id", "field", "code", "status", "message")


def caller_request_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, refused, failed and duplicate requests per caller."""
    raw_df = read_table(spark, data_dir, "wine_requests")
    metadata_columns = ["request_id", "caller_id", "received_at"]
    validated_df = assign_request_status(
        parse_requests(raw_df, WINE.features, metadata_columns), WINE.features
    )
    request_counts_df = validated_df.groupBy(*metadata_columns, "status").count()
    is_error = col("status") != OK
    return request_counts_df.groupBy("caller_id").agg(
        count("*").alias("n_requests"),
        count_if(~is_error).alias("n_ok"),
        count_if(col("status") == REFUSED).alias("n_refused"),
        count_if(col("status") == FAILED).alias("n_failed"),
        F.sum(col("count") - 1).alias("n_repeats"),
        (count_if(is_error) / count("*")).alias("error_share"),
        F.max(when(is_error, col("received_at"))).alias("last_error_at"),
    )


def request_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors by day, field and error code, with the top caller for each group."""
    received_day = truncate_to_day("received_at").alias("received_day")
    validated_df = assign_request_status(
        read_distinct_requests(spark, data_dir, received_day, "caller_id"),
        WINE.features,
    )
    # Add a null-field sentinel row per request so the same aggregation also yields daily totals.
    exploded_df = validated_df.selectExpr(
        "received_day", "caller_id", "inline(concat(errors, array(NULL)))"
    ).withColumn("caller_id", expr("IF(field IS NULL, NULL, caller_id)"))
    caller_counts_df = exploded_df.groupBy(
        "received_day", "field", "code", "caller_id"
    ).count()
    caller_sort_key = "IF(caller_id IS NULL, NULL, struct(-count, caller_id))"
    error_counts_df = caller_counts_df.groupBy("received_day", "field", "code").agg(
        F.sum("count").alias("n"),
        count("caller_id").alias("n_callers"),
        expr(f"min({caller_sort_key}).caller_id AS top_caller_id"),
    )
    n_requests = F.max("n").over(Window.partitionBy("received_day"))
    return (
        error_counts_df.withColumn("share", col("n") / n_requests)
        .where(col("field").isNotNull())
        .select(
            "received_day", "field", "code", "n", "share", "n_callers", "top_caller_id"
        )
    )
