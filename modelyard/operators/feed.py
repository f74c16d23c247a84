"""Validate raw CSV and JSON records against a training table's schema and upsert them into it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, first, struct

from modelyard.datasets import Dataset
from modelyard.functions.numbers import all_finite_sql
from modelyard.functions.periods import truncate_to_week
from modelyard.functions.sql_text import array_sql, quote_identifier, string_literal
from modelyard.operators.parsing import (
    csv_numbers_sql,
    select_with_pushdown_barrier,
    parse_json_fields,
)
from modelyard.operators.rows import join_skewed_lookup

ACCEPTED = "accepted"
VALIDATION_STATUSES = (ACCEPTED, "no_key", "malformed", "bad_value")

QUARANTINE_SCHEMA = (
    "feed_id bigint, block_id bigint, recorded_at timestamp_ntz, origin string, "
    "body_format string, body string, verdict string, bad_fields string"
)


def validate_records(feed_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add ``verdict`` and ``bad_fields``; for accepted records, parse the fields and null the body.

    The first matching verdict applies: 'no_key' if the key or timestamp is null; 'malformed' unless
    the body is a CSV line with exactly the expected fields or a strict JSON object, according to
    ``body_format``; 'bad_value' if a field is missing or not a finite number; else 'accepted'.
    """
    fields = dataset.fields
    json_df = parse_json_fields(feed_df, "IF(body_format = 'json', body, NULL)", fields)
    numbers_sql = (
        f"IF(body_format = 'csv', {csv_numbers_sql('body', len(fields))}, numbers)"
    )
    parsed_df = select_with_pushdown_barrier(
        json_df.withColumn("numbers", expr(numbers_sql)),
        feed_df.columns,
        {
            "_well_formed": "numbers IS NOT NULL",
            **{
                name: f"get(numbers, {position})"
                for position, name in enumerate(fields)
            },
        },
    )
    status_sql = f"""CASE
        WHEN {quote_identifier(dataset.key)} IS NULL OR recorded_at IS NULL THEN 'no_key'
        WHEN NOT _well_formed THEN 'malformed'
        WHEN NOT {all_finite_sql(*map(quote_identifier, fields))} THEN 'bad_value'
        ELSE '{ACCEPTED}'
    END"""
    bad_field_exprs = (
        f"IF({all_finite_sql(quote_identifier(name))}, NULL, {string_literal(name)})"
        for name in fields
    )
    return parsed_df.selectExpr("*", f"{status_sql} AS verdict").selectExpr(
        *(quote_identifier(column) for column in feed_df.columns if column != "body"),
        f"IF(verdict = '{ACCEPTED}', NULL, body) AS body",
        "verdict",
        f"IF(verdict = 'bad_value', concat_ws(',', {', '.join(bad_field_exprs)}), NULL) AS bad_fields",
        *(
            f"IF(verdict = '{ACCEPTED}', {quote_identifier(name)}, NULL) AS {quote_identifier(name)}"
            for name in fields
        ),
    )


def get_accepted_records(validated_df: DataFrame, dataset: Dataset) -> DataFrame:
    accepted_df = validated_df.where(col("verdict") == ACCEPTED)
    return accepted_df.select("feed_id", dataset.key, "recorded_at", *dataset.fields)


def get_rejected_records(validated_df: DataFrame, dataset: Dataset) -> DataFrame:
    return validated_df.where(col("verdict") != ACCEPTED).drop(*dataset.fields)


def count_validation_results(
    validated_df: DataFrame, dataset: Dataset, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Count records by validation status per group and report the most often invalid field.

    Ties go to the field that comes first in the schema.
    """
    error_counts_sql = array_sql(
        f"struct(count_if(find_in_set({name}, bad_fields) > 0) AS n, {-i} AS rank, {name} AS name)"
        for i, name in enumerate(map(string_literal, dataset.fields))
    )
    return validated_df.groupBy(*group_cols).agg(
        count("*").alias("n_records"),
        *(
            count_if(col("verdict") == status).alias(f"n_{status}")
            for status in VALIDATION_STATUSES
        ),
        expr(f"avg(double(verdict != '{ACCEPTED}')) AS rejected_share"),
        expr(
            f"array_max(filter({error_counts_sql}, fault -> fault.n > 0)).name AS worst_field"
        ),
    )


def get_latest_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest record for each key, with the key's record count in ``n_valid``.

    Ties go to the highest ``feed_id``. The result can be re-aggregated with further records or
    results, in any order.
    """
    n_valid = F.sum("n_valid") if "n_valid" in records.columns else count("*")
    latest = F.max(struct("recorded_at", "feed_id", *dataset.fields))
    return (
        records.groupBy(dataset.key)
        .agg(latest.alias("latest"), n_valid.alias("n_valid"))
        .select(dataset.key, "latest.*", "n_valid")
        .select(dataset.key, "feed_id", "recorded_at", *dataset.fields, "n_valid")
    )


def upsert_records(
    target_df: DataFrame, records: DataFrame, dataset: Dataset
) -> DataFrame:
    """Upsert accepted records into ``target_df`` and label each row with its ``action``.

    The action is 'inserted' for a new key, 'updated' if the key's latest record is at least as
    recent as the existing row, and 'kept' otherwise. Columns that the records lack keep their
    existing values. One aggregation deduplicates the target, finds the latest records and matches
    the two by key.
    """
    key = dataset.key
    update_cols = ["recorded_at", *dataset.fields]
    non_key_cols = [column for column in target_df.columns if column != key]
    union_df = target_df.select(key, struct(*non_key_cols).alias("old")).unionByName(
        records.select(
            key, struct("recorded_at", "feed_id", *dataset.fields).alias("new")
        ),
        allowMissingColumns=True,
    )
    merged_df = union_df.groupBy(key).agg(
        first("old", ignorenulls=True).alias("old"), F.max("new").alias("new")
    )
    action_sql = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL OR old.recorded_at > new.recorded_at THEN 'kept'
        ELSE 'updated'
    END"""
    return merged_df.selectExpr("*", f"{action_sql} AS action").selectExpr(
        quote_identifier(key),
        "action",
        *(
            (
                f"IF(action = 'kept', old.{name}, new.{name}) AS {name}"
                if column in update_cols
                else f"old.{name}"
            )
            for column, name in zip(non_key_cols, map(quote_identifier, non_key_cols))
        ),
    )


def detect_schema_drift(feed_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count JSON records with a missing or unexpected key, per origin, week and key."""
    json_df = feed_df.where("body_format = 'json' AND recorded_at IS NOT NULL")
    weekly_df = json_df.select("origin", truncate_to_week("recorded_at"), "body")
    parsed_df = parse_json_fields(weekly_df, "body", dataset.fields)
    expected_keys = array_sql(map(string_literal, dataset.fields))
    schema_diff_df = select_with_pushdown_barrier(
        parsed_df,
        ["origin", "week_start"],
        {
            "missing": f"array_except({expected_keys}, keys)",
            "unexpected": f"array_except(keys, {expected_keys})",
        },
    ).where("unexpected IS NOT NULL")

    # A null sentinel key counts every record, so one aggregation gives per-key counts and totals.
    key_names_sql = (
        "explode(concat(array(string(NULL)), missing, unexpected)) AS key_name"
    )
    counts_df = (
        schema_diff_df.selectExpr("origin", "week_start", key_names_sql)
        .groupBy("origin", "week_start", "key_name")
        .agg(count("*").alias("n"))
    )
    totals_df = counts_df.groupBy("origin", "week_start").agg(
        F.max("n").alias("n_records")
    )
    finding_sql = f"IF(array_contains({expected_keys}, key_name), 'missing', 'unexpected') AS finding"
    return (
        join_skewed_lookup(counts_df, totals_df, ["origin", "week_start"])
        .where("IF(key_name IS NULL, 0, n_records) > 0")
        .selectExpr(
            "origin",
            "week_start",
            "key_name",
            finding_sql,
            "n",
            "n / n_records AS share",
        )
    )
