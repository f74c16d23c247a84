"""Turn raw JSON requests into responses. Every step is a projection, in batch and streaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from modelyard.functions.numbers import all_finite_sql
from modelyard.functions.sql_text import (
    array_sql,
    quote_identifier,
    named_struct_sql,
    string_literal,
)
from modelyard.model import Model
from modelyard.operators.parsing import select_with_pushdown_barrier, parse_json_fields
from modelyard.operators.scoring import decode_class, predict

OK, REFUSED, FAILED = 200, 422, 500

STATUS_MESSAGES = {
    OK: "The prediction succeeded.",
    REFUSED: "The request does not fit the schema.",
    FAILED: "The request could not be scored: a value is NaN or infinite.",
}
ERROR_MESSAGES = {
    "malformed": "The body must be one JSON object without repeated keys.",
    "missing": "This field is required.",
    "not_a_number": "This field must be a number.",
    "not_finite": "This field must be finite.",
}
ERRORS_TYPE = "array<struct<field:string,code:string,message:string>>"


def parse_requests(
    raw_df: DataFrame, fields: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Parse the JSON ``payload`` into typed columns, passing ``keep_columns`` through.

    The parsed columns are ``is_object``, each field's value (including NaN and infinities),
    ``has_<field>`` and ``n_extra``, the number of unrecognized keys.
    """
    presence_checks = {
        name: f"array_contains(keys, {string_literal(name)})" for name in fields
    }
    n_known = " + ".join(f"int({check})" for check in presence_checks.values())
    columns = {
        "is_object": "keys IS NOT NULL",
        **{name: f"get(numbers, {index})" for index, name in enumerate(fields)},
        **{f"has_{name}": check for name, check in presence_checks.items()},
        "n_extra": f"size(keys) - ({n_known})",
    }
    return select_with_pushdown_barrier(
        parse_json_fields(raw_df, "payload", fields), keep_columns, columns
    )


def validate_requests(requests_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``status`` and ``errors``, listing every schema violation in each request."""
    field_errors = array_sql(f"""CASE
            WHEN NOT {quote_identifier(f"has_{name}")} THEN {_error_struct_sql(name, "missing")}
            WHEN {quote_identifier(name)} IS NULL THEN {_error_struct_sql(name, "not_a_number")}
        END""" for name in fields)
    is_valid = " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in fields)
    errors = f"""CASE
        WHEN {is_valid} THEN CAST(array() AS {ERRORS_TYPE})
        WHEN is_object THEN array_compact({field_errors})
        ELSE array({_error_struct_sql("body", "malformed")})
    END"""
    return requests_df.selectExpr(
        "*", f"IF({is_valid}, {OK}, {REFUSED}) AS status", f"{errors} AS errors"
    )


def flag_unscorable_requests(
    validated_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Mark valid requests as failed if they have NaN or infinite values, which no model can score."""
    is_unscorable = expr(
        f"status = {OK} AND NOT {all_finite_sql(*map(quote_identifier, fields))}"
    )
    field_errors = array_sql(
        f"IF({all_finite_sql(quote_identifier(name))}, NULL, {_error_struct_sql(name, 'not_finite')})"
        for name in fields
    )
    return validated_df.withColumns(
        {
            "status": when(is_unscorable, FAILED).otherwise(col("status")),
            "errors": when(
                is_unscorable, expr(f"array_compact({field_errors})")
            ).otherwise(col("errors")),
        }
    )


def assign_request_status(requests_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the final ``status`` and ``errors`` to the output of ``parse_requests``."""
    return flag_unscorable_requests(validate_requests(requests_df, fields), fields)


def _error_struct_sql(field: str, code: str) -> str:
    error = {"field": field, "code": code, "message": ERROR_MESSAGES[code]}
    return named_struct_sql(
        {name: string_literal(value) for name, value in error.items()}
    )


def format_responses(
    scored_df: DataFrame,
    fields: Sequence[str],
    echo_input: bool = True,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Build a response for each validated, scored and decoded request. Only successes echo input."""
    succeeded = col("status") == OK
    echo_columns = (
        [when(succeeded, struct(*fields)).alias("input_data")] if echo_input else []
    )
    return scored_df.select(
        "request_id",
        "status",
        when(succeeded, col("prediction")).alias("prediction"),
        when(succeeded, col("predicted_class")).alias("predicted_class"),
        _map_values("status", STATUS_MESSAGES).alias("message"),
        *echo_columns,
        "errors",
        *extra,
    )


def _map_values(column: str, mapping: Mapping[int, str]) -> Column:
    cases = " ".join(
        f"WHEN {key} THEN {string_literal(value)}" for key, value in mapping.items()
    )
    return expr(f"CASE {quote_identifier(column)} {cases} END")


def build_response_schema(fields: Sequence[str], echo_input: bool = True) -> str:
    input_schema = ", ".join(f"{quote_identifier(name)} double" for name in fields)
    return (
        "request_id bigint, status int, prediction int, predicted_class string, message string, "
        + (f"input_data struct<{input_schema}>, " if echo_input else "")
        + f"errors {ERRORS_TYPE}"
    )


def build_response_body(echo_input: bool = True) -> Column:
    """Build the struct that a client receives as the body of a successful response."""
    echo_columns = ["input_data"] if echo_input else []
    return struct("prediction", "predicted_class", "message", *echo_columns)


def serve_requests(
    requests_df: DataFrame,
    fields: Sequence[str],
    model: Model,
    class_names_df: DataFrame,
    echo_input: bool = True,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Validate and score the output of ``parse_requests``, decode classes and format responses."""
    scored_df = assign_request_status(predict(model, requests_df), fields)
    decoded_df = decode_class(scored_df, class_names_df, model.model_name)
    return format_responses(decoded_df, fields, echo_input, extra)
