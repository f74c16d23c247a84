"""Parse numeric fields from JSON and CSV text without failing the job on malformed input.

A strict JSON object is a single RFC 8259 object with no duplicate keys at any level. A JSON value
is treated as numeric if it is a number, a numeric string or a boolean.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr

from modelyard.functions.large_json import (
    DEEP,
    JSON_NUMBER_PATTERN,
    LONG_KEY,
    LONG_NUMBER,
    WHITESPACE_PATTERN,
    shrink_json,
)
from modelyard.functions.numbers import DECIMAL_PATTERN, parse_double_sql
from modelyard.functions.sql_text import (
    array_sql,
    quote_identifier,
    row_generator_sql,
    string_literal,
)

SIMPLE_MEMBER_PATTERN = rf'{WHITESPACE_PATTERN}"\w++":{WHITESPACE_PATTERN}{JSON_NUMBER_PATTERN}{WHITESPACE_PATTERN}'


def parse_json_fields(
    df: DataFrame, json_expr: str, fields: Sequence[str]
) -> DataFrame:
    """Parse the SQL expression ``json_expr`` and add ``keys`` and ``numbers`` columns.

    ``keys`` holds the top-level keys. ``numbers`` holds each field's value, or null if the field is
    missing or non-numeric. Both columns are null unless the input is a strict JSON object.

    Most producers send exactly the expected fields as unquoted numbers. A regex detects this case
    and a fast path extracts the numbers by substring. All other input goes through the JSON parser.
    """
    if not all(field.isidentifier() for field in fields):
        raise ValueError(f"Field names must be identifiers: {list(fields)}.")
    pattern = rf"\A{WHITESPACE_PATTERN}[{{]{','.join([SIMPLE_MEMBER_PATTERN] * len(fields))}[}}]{WHITESPACE_PATTERN}\z"
    has_all_fields = " AND ".join(
        f"""contains({json_expr}, '"{field}":')""" for field in fields
    )
    numbers_expr = f"""CASE
        WHEN _plain THEN {array_sql(_extract_number_sql(json_expr, field) for field in fields)}
        WHEN _members IS NOT NULL THEN {array_sql(map(_member_number_sql, fields))}
    END"""
    flagged_df = df.selectExpr(
        "*", f"{json_expr} RLIKE r'{pattern}' AND {has_all_fields} AS _plain"
    )
    return with_json_members(flagged_df, f"IF(_plain, NULL, {json_expr})").selectExpr(
        *map(quote_identifier, df.columns),
        f"IF(_plain, {array_sql(map(string_literal, fields))}, map_keys(_members)) AS keys",
        f"{numbers_expr} AS numbers",
    )


def with_json_members(df: DataFrame, json_expr: str) -> DataFrame:
    """Parse the SQL expression ``json_expr`` into ``_object`` (variant) and ``_members`` (string map).

    Both are null unless the input is a strict JSON object. The Python UDF fallback only receives
    the rare input that Spark's parser rejects and that may simply have exceeded its size limits.
    """
    needs_fallback = rf"""length({json_expr}) > {LONG_NUMBER} AND (
        length({json_expr}) > {LONG_KEY} OR {json_expr} RLIKE '[0-9]{{{LONG_NUMBER}}}'
        OR regexp_count({json_expr}, r'[\[{{]') > {DEEP}) AND {_strict_object_sql(json_expr)} IS NULL"""
    shrunk_json = arrow_udf(shrink_json, "string")(
        expr(f"IF({needs_fallback}, binary({json_expr}), NULL)")
    )
    return (
        df.withColumn("_text", coalesce(shrunk_json, expr(json_expr)))
        .selectExpr("*", f"{_strict_object_sql('_text')} AS _object")
        .selectExpr("*", "try_cast(_object AS MAP<STRING, STRING>) AS _members")
    )


def _extract_number_sql(json_expr: str, field: str) -> str:
    """Build the fast-path SQL that extracts the number between a key and the next comma or brace."""
    after_key = f"""substring_index({json_expr}, '"{field}":', -1)"""
    return f"double(substring_index(substring_index({after_key}, ',', 1), '}}', 1))"


def _member_number_sql(field: str) -> str:
    """Build SQL that converts a parsed member to a double.

    Booleans are read from the variant, since only it distinguishes ``true`` from the string "true".
    """
    string_value = f"_members['{field}']"
    boolean_value = f"try_variant_get(_object, '$.{field}', 'double')"
    return f"IF({string_value} IN ('true', 'false'), {boolean_value}, {parse_double_sql(string_value)})"


def _strict_object_sql(json_expr: str) -> str:
    """Build SQL that parses a strict JSON object into a variant, or returns null.

    Spark's parser is strict but ignores trailing content after the first value. There is none if
    the only closing brace ends the input or, with multiple braces, if the input parses both when
    wrapped in an array and when wrapped in an object.
    """
    return rf"""IF(
        {json_expr} RLIKE r'\A{WHITESPACE_PATTERN}[{{][^}}]*+[}}]{WHITESPACE_PATTERN}\z' OR (
            {json_expr} RLIKE r'\A{WHITESPACE_PATTERN}[{{][^}}]*+[}}]'
            AND try_parse_json(concat('[', {json_expr}, ']')) IS NOT NULL
            AND try_parse_json(concat('{{"":', {json_expr}, '}}')) IS NOT NULL),
        try_parse_json({json_expr}),
        NULL)"""


def csv_numbers_sql(line_expr: str, n_fields: int) -> str:
    """Build SQL that parses an unquoted CSV line into an array of doubles.

    Non-numeric values become null. The array is null unless the line has exactly ``n_fields``.
    """
    split_expr = f"split({line_expr}, ',', {n_fields + 1})"
    return rf"""CASE
        WHEN {line_expr} RLIKE r'\A{",".join([DECIMAL_PATTERN] * n_fields)}\z'
            THEN CAST({split_expr} AS ARRAY<DOUBLE>)
        WHEN size({split_expr}) = {n_fields}
            THEN transform({split_expr}, spelling -> {parse_double_sql("spelling")})
    END"""


def select_with_pushdown_barrier(
    df: DataFrame, keep_cols: Sequence[str], column_exprs: Mapping[str, str]
) -> DataFrame:
    """Select ``keep_cols`` and the SQL ``column_exprs``, blocking pushdown of downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which here
    would re-parse the input once per condition. Filters are not pushed through a generator.
    """
    return df.selectExpr(
        *map(quote_identifier, keep_cols), row_generator_sql([column_exprs])
    )
