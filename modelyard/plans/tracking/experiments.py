"""Reports on tracked training runs.

A run is eligible if its status is FINISHED and its latest accuracy is finite. The jobs read the
``tracking_log`` input table or, if ``store`` is set, the log written there by this library's
training jobs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, expr, struct

from modelyard.functions.numbers import parse_finite_double
from modelyard.functions.sql_text import (
    double_literal,
    row_generator_sql,
    string_literal,
)
from modelyard.operators.rows import join_skewed_lookup
from modelyard.operators.runs import (
    RUN_KEY_COLUMNS,
    HYPERPARAMETER_NAMES,
    get_best_runs,
    get_eligible_runs,
    build_runs_table,
    summarize_runs,
)
from modelyard.operators.tuning import (
    ESTIMATORS,
    LEARNING_RATES,
    MAX_DEPTHS,
    make_grid,
    with_grid_position,
)
from modelyard.session import resolve_output_dir
from modelyard.sources.run_log import read_run_log
from modelyard.sources.tables import Table


def runs_table_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Aggregate the tracking log to one row per run and merge it into the ``runs`` table.

    The table also stores all parameters and metrics in the ``params`` and ``metrics`` map columns.
    Each file is sorted by experiment, so filtering on one experiment skips the others' data pages.
    """
    runs_table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/runs")
    existing_df = runs_table.read() if runs_table.exists() else None
    runs_df = build_runs_table(read_run_log(spark, data_dir, store), existing_df)
    return runs_table.replace(runs_df.sortWithinPartitions(*RUN_KEY_COLUMNS)).drop(
        "params", "metrics", "entries"
    )


def read_experiment(spark: SparkSession, output_dir: str, experiment: str) -> DataFrame:
    """Read one experiment's runs from the table written by ``runs_table_build``."""
    return (
        Table(spark, f"{output_dir}/runs").read().where(col("experiment") == experiment)
    )


def best_runs(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each experiment's most accurate run with its logged hyperparameters and tie count.

    Ties are broken by earliest start time, then by lowest run ID.
    """
    runs_df = get_eligible_runs(
        read_run_log(spark, data_dir, store), HYPERPARAMETER_NAMES
    )
    earliest_run = F.min(struct("started_at", "run_id", *HYPERPARAMETER_NAMES))
    return (
        runs_df.groupBy("experiment", "accuracy")
        .agg(count("*").alias("n_tied"), earliest_run.alias("run"))
        .groupBy("experiment")
        .agg(
            F.sum("n_tied").alias("n_runs"),
            F.max(struct("accuracy", "n_tied", "run")).alias("top"),
        )
        .select(
            "experiment",
            "top.run.run_id",
            "top.accuracy",
            "n_runs",
            "top.n_tied",
            *(f"top.run.{name}" for name in HYPERPARAMETER_NAMES),
        )
    )


def best_regression_runs(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    metric: str = "mse",
    places: int = 3,
) -> DataFrame:
    """Rank each regression experiment's finished runs by ``metric``, since accuracy doesn't apply.

    ``metric`` is 'mae', 'mse' or 'r2'. A run is eligible if its latest value for it is finite.
    """
    runs_df = get_eligible_runs(read_run_log(spark, data_dir, store), metric=metric)
    top_runs_df = get_best_runs(runs_df, metric, places)
    return top_runs_df.select("experiment", "place", "run_id", "ended_at", metric)


def sweep_missing_runs(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    estimators: Sequence[int] = ESTIMATORS,
    max_depths: Sequence[int] = MAX_DEPTHS,
    learning_rates: Sequence[float] = LEARNING_RATES,
) -> DataFrame:
    """List each boosting experiment's remaining grid points with their failed attempt counts."""
    grid = make_grid(estimators, max_depths, learning_rates)
    runs_df = with_grid_position(
        summarize_runs(read_run_log(spark, data_dir, store), HYPERPARAMETER_NAMES), grid
    )
    grid_points_sql = row_generator_sql(
        {
            "run_seq": str(run_seq),
            "estimators": str(point.estimators),
            "max_depth": str(point.max_depth),
            "learning_rate": double_literal(point.learning_rate),
            "n_attempts": f"count_if(run_seq = {run_seq} AND NOT counts)",
            "n_done": f"count_if(run_seq = {run_seq} AND counts)",
        }
        for run_seq, point in enumerate(grid, 1)
    )
    is_sweep = bool_or("has_estimators").alias("is_sweep")
    grid_status_df = runs_df.groupBy("experiment").agg(is_sweep, expr(grid_points_sql))
    return grid_status_df.where("is_sweep AND n_done = 0").drop("is_sweep", "n_done")


def hyperparameter_effects(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compare accuracy by hyperparameter value across all experiments.

    Experiments vary in difficulty, so each run is also measured by its accuracy gap to the best
    run in the same experiment.
    """
    runs_df = get_eligible_runs(
        read_run_log(spark, data_dir, store), HYPERPARAMETER_NAMES
    )
    unpivot_sql = row_generator_sql(
        {"param_name": string_literal(name), "setting": name}
        for name in HYPERPARAMETER_NAMES
    )
    counts_df = (
        runs_df.withColumns(
            {name: parse_finite_double(name) for name in HYPERPARAMETER_NAMES}
        )
        .selectExpr("experiment", "accuracy", unpivot_sql)
        .groupBy("experiment", "param_name", "setting", "accuracy")
        .count()
    )
    best_accuracy_df = counts_df.groupBy("experiment").agg(
        F.max("accuracy").alias("best")
    )
    return (
        join_skewed_lookup(counts_df, best_accuracy_df, ["experiment"], "inner")
        .groupBy("param_name", "setting")
        .agg(
            F.sum("count").alias("n_runs"),
            count_distinct("experiment").alias("n_experiments"),
            expr("sum(count * accuracy) / sum(count) AS mean_accuracy"),
            expr("sum(count * (best - accuracy)) / sum(count) AS mean_gap"),
            expr("sum(IF(accuracy = best, count, 0)) AS n_best"),
        )
        .where(col("setting").isNotNull())
    )
