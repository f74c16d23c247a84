"""Expressions for parsing numbers and checking that they are finite."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from modelyard.functions.sql_text import quote_identifier

# ASCII digits with optional sign, decimal point and exponent. Spark's cast would also accept "5d"
# and "0x1p3". Possessive quantifiers prevent backtracking on long runs of digits.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def all_finite_sql(*exprs: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    condition = " AND ".join(f"abs({expr}) < double('Infinity')" for expr in exprs)
    return f"coalesce({condition}, false)"


def all_finite(*columns: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite. The result is never null."""
    return F.expr(all_finite_sql(*map(quote_identifier, columns)))


def finite_or_null_sql(expr: str) -> str:
    return f"IF({all_finite_sql(expr)}, {expr}, NULL)"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null, keeping the column name."""
    return F.expr(
        f"{finite_or_null_sql(quote_identifier(column))} AS {quote_identifier(column)}"
    )


def parse_double_sql(expr: str) -> str:
    """Return SQL that parses a string as a double, including NaN and infinity; null if invalid."""
    pattern = rf"\A *+(?:{DECIMAL_PATTERN}|(?i:[+-]?(?:nan|inf|infinity))) *+\z"
    # Among strings that match the pattern, the cast rejects only some signed NaNs.
    cast_sql = f"coalesce(try_cast({expr} AS DOUBLE), double('NaN'))"
    return f"IF({expr} RLIKE r'{pattern}', {cast_sql}, NULL)"


def parse_finite_double(column: str) -> Column:
    """Parse a string column as a double, returning null for invalid or non-finite values."""
    return F.expr(finite_or_null_sql(parse_double_sql(quote_identifier(column))))


def to_exact_int(value: Column) -> Column:
    """Cast a double to int without truncation, returning null if fractional or out of range."""
    as_int = value.try_cast("int")
    return when(as_int == value, as_int)
