"""Ordinary least squares with an intercept, for a single model or one model per group.

Spark sums the cross products of all column pairs in one aggregation, leaving a linear system with
one equation per feature. The same sums give the squared error of any linear model, so models can
be compared on a dataset without scanning it again.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import median_low

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    broadcast,
    col,
    lit,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.functions.moments import Moments, find_preconditioning_axes
from modelyard.functions.sql_text import array_sql, double_literal, quote_identifier
from modelyard.model import LINEAR, Model
from modelyard.operators.rows import join_skewed_lookup
from modelyard.session import (
    to_struct_type,
    checkpoint_dataframe,
    create_local_dataframe,
)

ORIGIN_SAMPLE_ROWS = 15


def estimate_origin(df: DataFrame, columns: Sequence[str]) -> list[float]:
    """Estimate a centering point from the column medians of a small sample.

    Any origin gives the same fit, but one close to the data loses less floating-point precision.
    """
    sample_rows = df.select(*columns).take(ORIGIN_SAMPLE_ROWS)
    return [float(median_low(values)) for values in zip(*sample_rows)] or [0.0] * len(
        columns
    )


def _sum_cross_products(
    df: DataFrame, terms: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    aliases = [f"_z{position}" for position in range(len(terms))]
    terms_df = df.selectExpr(
        *map(quote_identifier, group_cols),
        *(f"{t} AS {z}" for t, z in zip(terms, aliases)),
    )
    sum_exprs = [
        "double(count(*))",
        *(f"sum({z})" for z in aliases),
        *(f"sum({a} * {b})" for a, b in combinations_with_replacement(aliases, 2)),
    ]
    return (
        terms_df.groupBy(*group_cols)
        .agg(F.expr(array_sql(sum_exprs)).alias("sums"))
        .where("sums[0] > 0")
    )


def _center_columns_sql(columns: Sequence[str], origin: Sequence[float]) -> list[str]:
    return [
        f"({quote_identifier(name)} - {double_literal(value)})"
        for name, value in zip(columns, origin)
    ]


def compute_moments_per_group(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Return ``group_cols`` and the packed ``moments`` for any number of groups.

    This is the distributed version of ``collect_moments``: the linear algebra runs on the
    executors. Cache ``df`` first if it is expensive to compute.
    """
    origin = estimate_origin(df, columns)
    n_cols = len(columns)

    @arrow_udf("array<double>")
    def find_axes_udf(sums: pa.Array) -> pa.Array:
        axes_per_group = (
            find_preconditioning_axes(group_sums, n_cols)
            for group_sums in sums.to_pylist()
        )
        return pa.array(
            [None if axes is None else axes.ravel() for axes in axes_per_group],
            sums.type,
        )

    @arrow_udf("array<double>")
    def pack_moments_udf(sums: pa.Array, axes: pa.Array) -> pa.Array:
        packed = []
        for group_sums, group_axes in zip(sums.to_pylist(), axes.to_pylist()):
            moments = Moments.from_sums(
                group_sums,
                origin,
                group_axes and np.reshape(group_axes, (n_cols, n_cols)),
            )
            packed.append(moments.packed())
        return pa.array(packed, sums.type)

    first_pass_df = _sum_cross_products(
        df, _center_columns_sql(columns, origin), group_cols
    )
    groups_df = checkpoint_dataframe(
        first_pass_df.withColumn("_axes", find_axes_udf("sums"))
    )
    ill_conditioned_df = groups_df.where(col("_axes").isNotNull()).drop("sums")
    if not ill_conditioned_df.isEmpty():
        second_pass_df = _sum_along_axes(
            df, ill_conditioned_df, columns, origin, group_cols
        )
        groups_df = groups_df.where(col("_axes").isNull()).unionByName(
            join_skewed_lookup(second_pass_df, ill_conditioned_df, group_cols)
        )
    return groups_df.select(
        *group_cols, pack_moments_udf("sums", "_axes").alias("moments")
    )


def _sum_along_axes(
    df: DataFrame,
    axes_df: DataFrame,
    columns: Sequence[str],
    origin: Sequence[float],
    group_cols: Sequence[str],
) -> DataFrame:
    """Sum the cross products of each group in ``axes_df``, projected onto that group's ``_axes``."""
    centered_exprs = _center_columns_sql(columns, origin)
    n_cols = len(columns)
    terms = [
        " + ".join(
            f"_axes[{axis * n_cols + i}] * {expr}"
            for i, expr in enumerate(centered_exprs)
        )
        for axis in range(n_cols)
    ]
    return _sum_cross_products(
        join_skewed_lookup(df, axes_df, group_cols, "inner"), terms, group_cols
    )


def collect_moments(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Collect the moments of a few groups, such as months, keyed by their ``group_cols`` values.

    ``columns`` lists the features followed by the label. Takes one pass, plus a second over any
    ill-conditioned groups whose sums lost too much precision.
    """
    origin = estimate_origin(df, columns)
    key_cols = ["_all", *group_cols]
    df = df.withColumn("_all", lit(0))
    first_pass_df = _sum_cross_products(
        df, _center_columns_sql(columns, origin), key_cols
    )
    sums = {tuple(row[:-1]): row["sums"] for row in first_pass_df.collect()}
    axes = {
        key: find_preconditioning_axes(group_sums, len(columns))
        for key, group_sums in sums.items()
    }
    ill_conditioned_groups = [
        {**dict(zip(key_cols, key)), "_axes": group_axes.ravel()}
        for key, group_axes in axes.items()
        if group_axes is not None
    ]
    if ill_conditioned_groups:
        schema = first_pass_df.withColumnRenamed("sums", "_axes").schema
        axes_df = broadcast(
            create_local_dataframe(df.sparkSession, ill_conditioned_groups, schema)
        )
        second_pass_rows = _sum_along_axes(
            df, axes_df, columns, origin, key_cols
        ).collect()
        sums |= {tuple(row[:-1]): row["sums"] for row in second_pass_rows}
    return {
        key[1:]: Moments.from_sums(group_sums, origin, axes[key])
        for key, group_sums in sums.items()
    }


def solve_linear_model(moments: Moments, features: Sequence[str]) -> Model:
    """Solve for a model on ``features``, which must be the leading feature columns of ``moments``."""
    intercept, coefficients = moments.solve(len(features))
    return Model(LINEAR, list(features), intercept, coefficients.tolist())


def fit_linear(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> Model | None:
    """Regress ``label_col`` on ``features``, or return None if there are no rows.

    All values must be finite. Cache ``train_df`` first if it is expensive to compute.
    """
    moments = collect_moments(train_df, [*features, label_col]).get(())
    return moments and solve_linear_model(moments, features)


def fit_expanding_windows(
    df: DataFrame,
    columns: Sequence[str],
    group_col: str,
    period_col: str,
    min_rows: int,
) -> DataFrame:
    """Fit a model per group and period on an expanding window of at least ``min_rows`` rows.

    ``columns`` lists the features followed by the label. Each fit has a zero-based ``number``
    within its group, ``n_fitted``, a ``data`` fingerprint, ``intercept`` and ``coefficients``.
    Each row is aggregated only into its own period, and the executors accumulate the periods.
    Cache ``df`` first if it is expensive to compute.
    """
    n_cols = len(columns)
    quoted_cols = list(map(quote_identifier, columns))
    period_stats_df = df.groupBy(group_col, period_col).agg(
        array(*map(F.min, quoted_cols)).alias("lowest"),
        array(*map(F.max, quoted_cols)).alias("highest"),
        bit_xor(xxhash64("*")).alias("digest"),
    )
    fit_ddl = "number int, n_fitted bigint, data string, intercept double, coefficients array<double>"
    schema = StructType(
        [*df.select(group_col, period_col).schema, *to_struct_type(fit_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_periods(periods: pa.Table) -> pa.Table:
        total = None
        col_min = np.inf
        col_max = -np.inf
        digest = 0
        fits = []
        for row in periods.sort_by(period_col).to_pylist():
            moments = Moments.unpacked(row["moments"], n_cols)
            total = moments if total is None else total + moments
            digest = digest ^ row["digest"]
            col_min = np.minimum(col_min, row["lowest"])
            col_max = np.maximum(col_max, row["highest"])
            # Zero out constant columns so rounding error in their means isn't fitted as signal.
            total.factor[:, col_min == col_max] = 0
            if total.n >= min_rows:
                fingerprint = f"{total.n}-{digest % 2**64:X}"
                fit = (
                    row[group_col],
                    row[period_col],
                    len(fits),
                    total.n,
                    fingerprint,
                    *total.solve(),
                )
                fits.append(dict(zip(arrow_schema.names, fit)))
        return pa.Table.from_pylist(fits, arrow_schema)

    periods_df = compute_moments_per_group(df, columns, [group_col, period_col])
    periods_df = periods_df.join(
        checkpoint_dataframe(period_stats_df), [group_col, period_col]
    )
    return periods_df.groupBy(group_col).applyInArrow(fit_periods, schema)


def build_coefficient_table(
    spark: SparkSession, model: Model | None, n_fitted: int
) -> DataFrame:
    """Return one row per term, intercept first, or an empty DataFrame if ``model`` is None."""
    terms = []
    if model is not None:
        terms = [
            ("intercept", model.intercept),
            *zip(model.feature_names, model.coefficients),
        ]
    records = (
        {"term": term, "position": position, "coefficient": value, "n_fitted": n_fitted}
        for position, (term, value) in enumerate(terms)
    )
    schema = "term string, position int, coefficient double, n_fitted bigint"
    return create_local_dataframe(spark, records, schema)


def fit_and_evaluate_groups(
    train_moments_col: str, test_moments_col: str, baseline: Model
) -> Column:
    """Fit each group's model on the executors and evaluate it and ``baseline`` on the test moments.

    Returns a struct of ``intercept``, ``coefficients``, ``own_mse`` and the baseline's
    ``rival_mse``. Both errors are null for a group with no test rows.
    """
    baseline_weights = (baseline.intercept, baseline.coefficients)
    n_cols = len(baseline.coefficients) + 1

    def fit_and_evaluate(train: list[float], test: list[float] | None) -> dict:
        intercept, coefficients = Moments.unpacked(train, n_cols).solve()
        holdout = test and Moments.unpacked(test, n_cols)
        return {
            "intercept": intercept,
            "coefficients": coefficients.tolist(),
            "own_mse": holdout and holdout.mse(intercept, coefficients),
            "rival_mse": holdout and holdout.mse(*baseline_weights),
        }

    @arrow_udf(
        "intercept double, coefficients array<double>, own_mse double, rival_mse double"
    )
    def fit_and_evaluate_udf(train: pa.Array, test: pa.Array) -> pa.Array:
        double_type = pa.float64()
        fit_fields = {"intercept": double_type, "coefficients": pa.list_(double_type)}
        result_type = pa.struct(
            fit_fields | {"own_mse": double_type, "rival_mse": double_type}
        )
        return pa.array(
            map(fit_and_evaluate, train.to_pylist(), test.to_pylist()), result_type
        )

    return fit_and_evaluate_udf(train_moments_col, test_moments_col)
