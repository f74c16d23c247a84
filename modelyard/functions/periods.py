"""Calendar period expressions for TIMESTAMP_NTZ columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    pmod,
    to_timestamp_ntz,
    trunc,
)

from modelyard.functions.sql_text import quote_identifier


def microseconds_between(start_col: str, end_col: str) -> Column:
    # Avoid timestamp_diff, which would interpret both timestamps in the session time zone.
    return expr(
        f"({quote_identifier(end_col)} - {quote_identifier(start_col)}) DIV INTERVAL 1 MICROSECOND"
    )


def microseconds_since_epoch(timestamp_col: Column | str) -> Column:
    elapsed = to_timestamp_ntz(timestamp_col) - expr("TIMESTAMP_NTZ '1970-01-01'")
    return call_function("div", elapsed, expr("INTERVAL 1 MICROSECOND"))


def tumbling_window_start(timestamp_col: str, window_micros: int) -> Column:
    """Return the start of the timestamp's epoch-aligned tumbling window as ``window_start``."""
    offset_micros = pmod(microseconds_since_epoch(timestamp_col), lit(window_micros))
    return (col(timestamp_col) - offset_micros * expr("INTERVAL 1 MICROSECOND")).alias(
        "window_start"
    )


def truncate_to_day(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def truncate_to_week(timestamp_col: str) -> Column:
    """Return the Monday of the timestamp's week as ``week_start``."""
    return trunc(truncate_to_day(timestamp_col), "week").alias("week_start")


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month as ``month_start``."""
    return trunc(truncate_to_day(timestamp_col), "month").alias("month_start")
