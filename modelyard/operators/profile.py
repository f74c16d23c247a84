"""Single-pass table and column profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get
from pyspark.sql.types import StructField

from modelyard.functions.numbers import finite_or_null_sql, all_finite_sql
from modelyard.functions.sql_text import (
    array_sql,
    quote_identifier,
    row_generator_sql,
    string_literal,
)

MIB = 1024 * 1024

# Logical bytes per value for types narrower than eight bytes.
NARROW_TYPE_BYTES = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2^14 HyperLogLog registers estimate distinct counts with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def compute_table_shape(df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return one row with ``n_rows``, ``n_columns`` and any extra SQL aggregates, in one pass."""
    return df.selectExpr(
        "count(*) AS n_rows", f"{len(df.columns)} AS n_columns", *agg_exprs
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, null count, non-finite count and logical size.

    Every row also includes the table's shape and total logical size in MiB.
    """
    profile_exprs = (
        _column_profile_sql(field, position)
        for position, field in enumerate(df.schema, 1)
    )
    totals_df = compute_table_shape(df, f"{array_sql(profile_exprs)} AS columns")
    table_mib = (
        f"aggregate(columns, 0L, (total, c) -> total + c.n_bytes) / {MIB} AS table_mib"
    )
    return totals_df.selectExpr("inline(columns)", "n_rows", "n_columns", table_mib)


def _column_profile_sql(field: StructField, position: int) -> str:
    column = quote_identifier(field.name)
    data_type = field.dataType.simpleString()
    n_not_finite = "0L"
    if data_type in ("double", "float"):
        n_not_finite = (
            f"count_if({column} IS NOT NULL AND NOT {all_finite_sql(column)})"
        )
    n_bytes = f"count(*) * {NARROW_TYPE_BYTES.get(data_type, 8)}"
    if data_type in ("string", "binary"):
        n_bytes = f"coalesce(sum(octet_length({column})), 0L)"
    return f"""struct(
        {string_literal(field.name)} AS column_name, {position} AS position,
        {string_literal(data_type)} AS data_type, count(*) - count({column}) AS n_null,
        {n_not_finite} AS n_not_finite, {n_bytes} AS n_bytes)"""


def quantiles_sql(value_expr: str, probabilities: Sequence[float]) -> str:
    """Build a SQL aggregate that returns an array of approximate quantiles from a mergeable sketch."""
    literals = ", ".join(f"{p!r}D" for p in probabilities)
    return f"approx_percentile({value_expr}, array({literals}), {QUANTILE_ACCURACY})"


def expand_quantile_columns(df: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Expand the ``quantiles`` array into columns such as ``p05`` and ``p50``."""
    quantile_cols = {
        f"p{p * 100:02.0f}": get("quantiles", i) for i, p in enumerate(probabilities)
    }
    return df.withColumns(quantile_cols).drop("quantiles")


def sketch_features(
    df: DataFrame, features: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each feature's exact count and range, and its approximate cardinality and quantiles.

    Non-finite values are excluded per feature. Features are unpivoted before aggregating, so the
    query plan stays the same size regardless of the table's width.
    """
    unpivoted_df = df.selectExpr(
        row_generator_sql(
            {"feature": string_literal(name), "value": quote_identifier(name)}
            for name in features
        )
    )
    # Add a null placeholder per feature so that it still gets a result row when the table is empty.
    placeholders_df = df.sparkSession.range(1).selectExpr(
        row_generator_sql(
            {"feature": string_literal(name), "value": "double(NULL)"}
            for name in features
        )
    )
    # Adding zero normalises -0.0 to 0.0, which would otherwise hash as distinct values.
    hash_expr = "IF(value IS NULL, NULL, xxhash64(value + 0D))"
    approx_distinct = (
        f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {DISTINCT_SKETCH_BITS}))"
    )
    stats_df = (
        unpivoted_df.unionByName(placeholders_df)
        .selectExpr("feature", f"{finite_or_null_sql('value')} AS value")
        .groupBy("feature")
        .agg(
            count("value").alias("n_finite"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            expr(f"least({approx_distinct}, count(value))").alias("n_distinct"),
            expr(quantiles_sql("value", probabilities)).alias("quantiles"),
        )
    )
    return expand_quantile_columns(stats_df, probabilities)
