"""Parse CSV and JSON Lines into typed records, flagging malformed ones without failing the job."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    from_csv,
    lag,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from modelyard.functions.numbers import parse_double_sql
from modelyard.functions.sql_text import array_sql, quote_identifier, string_literal
from modelyard.operators.parsing import select_with_pushdown_barrier, with_json_members
from modelyard.operators.rows import broadcast_if_small
from modelyard.session import checkpoint_dataframe
from modelyard.sources.inputs import SOURCE_FILE_COLUMN, SchemaError

CSV, JSON_LINES = "csv", "jsonl"

# Patterns for RFC 4180 fields and for lines that open, continue or close a quoted field. Unquoted
# fields exclude the noncharacter U+FFFF, which Spark's parser would treat as the end of the record.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|[^",\r\n\uffff]*+)'
OPENS_FIELD_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}\z'
CONTINUES_FIELD_PATTERN = rf'\A{QUOTED_CONTENT_PATTERN}(?:",(?:{FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN})?+\z'
CLOSES_FIELD_PATTERN = rf'\A{QUOTED_CONTENT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?\z'

# Spark reads a quoted empty field as null by default, so set nullValue to an unused sentinel.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "nullValue": "\ufffe\0null\0\ufffe",
}
LINES_PER_WINDOW = 65_536


def _count_delimiters(*parts: Column | str) -> Column:
    """Count the unquoted commas in the concatenated parts. Quotes must be balanced."""
    return length(regexp_replace(concat(*map(lit, parts)), '"[^"]*+"|[^",]++', ""))


def _parse_csv_fields(record: Column, max_fields: int) -> Column:
    """Return a record's values, or null for invalid CSV. Only unquoted empty fields become null."""
    field_names = [f"field_{index}" for index in range(max_fields)]
    parsed = from_csv(
        record, ", ".join(f"{name} string" for name in field_names), CSV_OPTIONS
    )
    values = transform(
        array(parsed), lambda row: array(*(row[name] for name in field_names))
    )[0]
    is_valid_csv = record.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")
    return when(is_valid_csv, F.slice(values, 1, _count_delimiters(record) + 1))


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _find_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Map each ``line_number`` in a multiline record to that record's ``first_line``.

    Spark's multiline reader processes each file in a single task and lets one unbalanced quote
    consume all subsequent lines. Here, lines are joined only if they form a valid record with the
    header's field count. Only numeric metadata for lines with unbalanced quotes is shuffled to a
    single task.
    """
    line, quote = col("line"), '"'
    quoted_lines_df = lines_df.where(line.contains(quote)).select(
        SOURCE_FILE_COLUMN,
        "line_number",
        "n_fields",
        when(line.rlike(OPENS_FIELD_PATTERN), _count_delimiters(line, quote)).alias(
            "opening"
        ),
        when(
            line.rlike(CONTINUES_FIELD_PATTERN), _count_delimiters(quote, line, quote)
        ).alias("staying"),
        when(line.rlike(CLOSES_FIELD_PATTERN), _count_delimiters(quote, line)).alias(
            "closing"
        ),
    )
    # Lines that match no pattern only act as separators, so keep just the first of each run.
    chunk_window = Window.partitionBy(
        SOURCE_FILE_COLUMN, floor(col("line_number") / LINES_PER_WINDOW)
    )
    is_relevant = coalesce("opening", "staying", "closing").isNotNull()
    is_relevant |= lag(is_relevant, default=True).over(
        chunk_window.orderBy("line_number")
    )

    file_window = Window.partitionBy(SOURCE_FILE_COLUMN).orderBy("line_number")
    n_inner_commas = zeroifnull(F.sum("staying").over(file_window))
    n_commas = lag(expr("opening - n_inner")).over(file_window) + expr(
        "n_inner + closing"
    )
    boundaries_df = (
        quoted_lines_df.withColumn("matters", is_relevant)
        .where("matters")
        .withColumn("n_inner", n_inner_commas)
        .where(col("staying").isNull())
        .withColumn("fits", col("n_fields").eqNullSafe(n_commas + 1))
        .withColumn("first_line", lag("line_number").over(file_window))
        .withColumn("place", row_number().over(file_window))
    )
    # A line that closes one record cannot also open the next.
    n_consecutive_matches = col("place") - F.max(when(~col("fits"), col("place"))).over(
        file_window
    )
    records_df = boundaries_df.withColumn("n_fitting", n_consecutive_matches).where(
        col("n_fitting") % 2 == 1
    )
    line_numbers = explode(sequence("first_line", "line_number")).alias("line_number")
    return records_df.select(SOURCE_FILE_COLUMN, "first_line", line_numbers)


def _parse_csv_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return each record's ``text`` and ``fields``, along with its file's header metadata.

    ``n_fields`` is the header's field count, and ``places`` holds each schema column's position.
    """
    header_lines_df = checkpoint_dataframe(
        lines_df.where(col("line_number") == 1).select(SOURCE_FILE_COLUMN, "line")
    )
    line = _strip_carriage_return(col("line"))
    max_fields = (
        header_lines_df.agg(F.max(_count_delimiters(line))).first()[0] or 0
    ) + 1
    headers_df = header_lines_df.select(
        SOURCE_FILE_COLUMN, _parse_csv_fields(line, max_fields).alias("header")
    )
    _validate_headers(headers_df, schema)
    positions_expr = array_sql(
        f"int(array_position(header, {string_literal(name)}))" for name in schema.names
    )
    layouts_df = headers_df.selectExpr(
        SOURCE_FILE_COLUMN, "size(header) AS n_fields", f"{positions_expr} AS places"
    )

    body_df = lines_df.where(col("line_number") > 1).join(
        broadcast_if_small(layouts_df), SOURCE_FILE_COLUMN
    )
    body_df = body_df.join(
        broadcast_if_small(_find_multiline_records(body_df)),
        [SOURCE_FILE_COLUMN, "line_number"],
        "left",
    )
    sorted_lines = sort_array(collect_list(struct("line_number", "line")))
    multiline_df = (
        body_df.where(col("first_line").isNotNull())
        .groupBy(SOURCE_FILE_COLUMN, "n_fields", "places", "first_line")
        .agg(array_join(sorted_lines["line"], "\n").alias("line"))
    )
    records_df = (
        body_df.where(col("first_line").isNull())
        .select(multiline_df.columns)
        .union(multiline_df)
    )
    records_df = records_df.withColumn("text", line).where(col("text") != "")
    # Parsing one field beyond the widest header is enough to detect records with extra fields.
    return records_df.withColumn(
        "fields", _parse_csv_fields(col("text"), max_fields + 1)
    )


def _validate_headers(headers_df: DataFrame, schema: StructType) -> None:
    missing_columns = array_except(
        lit(schema.names), coalesce("header", array())
    ).alias("lacking")
    invalid_header = (
        headers_df.select(SOURCE_FILE_COLUMN, missing_columns)
        .where(size("lacking") > 0)
        .first()
    )
    if invalid_header:
        raise SchemaError(
            f"{invalid_header[SOURCE_FILE_COLUMN]} lacks the needed columns {', '.join(invalid_header['lacking'])}."
        )


def _cast_field_sql(raw_expr: str, field: StructField) -> str:
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return raw_expr
    if isinstance(data_type, (DoubleType, FloatType)):
        return f"CAST({parse_double_sql(raw_expr)} AS {data_type.simpleString()})"
    cast_expr = f"try_cast({raw_expr} AS {data_type.simpleString()})"
    return (
        rf"IF({raw_expr} RLIKE r'\A *[+-]?[0-9]+ *\z', {cast_expr}, NULL)"
        if isinstance(data_type, IntegralType)
        else cast_expr
    )


def parse_records(
    lines_df: DataFrame, file_format: str, schema: StructType
) -> DataFrame:
    """Parse ``read_lines`` output into source file, raw ``text``, typed ``record`` and ``reason``.

    Columns are matched by name, using each CSV file's own header, and extra columns are ignored.
    ``reason`` is null for valid records. Values may be null, but JSON objects must contain every
    key. Blank lines are skipped. Raises ``SchemaError`` if a header is missing a ``schema`` column.
    Line numbers are only required for CSV.
    """
    name_literals = [string_literal(name) for name in schema.names]
    if file_format == CSV:
        records_df = _parse_csv_records(lines_df, schema)
        raw_exprs = [
            f"try_element_at(fields, get(places, {index}))"
            for index in range(len(name_literals))
        ]
        parse_error_expr = """CASE
            WHEN fields IS NULL THEN 'the quotes are broken'
            WHEN size(fields) != n_fields THEN 'the number of fields is not that of the header'
        END"""
    elif file_format == JSON_LINES:
        records_df = lines_df.where(col("line").rlike(r"\S")).withColumnRenamed(
            "line", "text"
        )
        records_df = with_json_members(records_df, "text")
        records_df = select_with_pushdown_barrier(
            records_df, [SOURCE_FILE_COLUMN, "text"], {"members": "_members"}
        )
        raw_exprs = [f"try_element_at(members, {name})" for name in name_literals]
        missing_keys_expr = f"array_join(array_except(array({', '.join(name_literals)}), map_keys(members)), ', ')"
        parse_error_expr = f"""CASE
            WHEN members IS NULL THEN 'it is not one JSON object without repeated keys'
            WHEN {missing_keys_expr} != '' THEN concat('it lacks ', {missing_keys_expr})
        END"""
    else:
        raise ValueError(
            f"The format is {CSV!r} or {JSON_LINES!r}, not {file_format!r}."
        )

    # Casting and validation reference each raw value several times, so extract it once up front.
    raw_columns = {
        f"cell_{index}": expr(raw_expr) for index, raw_expr in enumerate(raw_exprs)
    }
    records_df = records_df.withColumns(raw_columns)
    cast_exprs = (
        f"{_cast_field_sql(raw_col, field)} AS {quote_identifier(field.name)}"
        for raw_col, field in zip(raw_columns, schema)
    )
    cast_error_exprs = (
        f"IF({raw_col} IS NOT NULL AND record.{quote_identifier(field.name)} IS NULL, "
        f"{string_literal(f'{field.name} is no {field.dataType.simpleString()}')}, NULL)"
        for raw_col, field in zip(raw_columns, schema)
    )
    reason_expr = f"coalesce({parse_error_expr}, nullif(concat_ws('; ', {', '.join(cast_error_exprs)}), '')) AS reason"
    typed_df = records_df.selectExpr("*", f"struct({', '.join(cast_exprs)}) AS record")
    return typed_df.selectExpr(SOURCE_FILE_COLUMN, "text", "record", reason_expr)
