"""Reconstruct training runs from a log whose entries may be late, duplicated or superseded.

A run is keyed by (``experiment``, ``run_id``). For each entry kind and name, the latest entry is
used, ordered by ``logged_at`` and then ``entry_id``. There is no fallback to an earlier value if
the latest one is invalid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    size,
    struct,
    try_element_at,
)

from modelyard.functions.numbers import (
    all_finite,
    parse_finite_double,
    finite_or_null,
    to_exact_int,
)
from modelyard.functions.sql_text import quote_identifier, string_literal
from modelyard.operators.rows import top_k_per_group
from modelyard.sources.run_log import FINISHED, RUNNING

RUN_KEY_COLUMNS = ("experiment", "run_id")
HYPERPARAMETER_NAMES = ("estimators", "max_depth", "learning_rate")
LOWER_IS_BETTER = ("mae", "mse")

RUN_STATE_SCHEMA = (
    "experiment string, run_id string, started_at timestamp_ntz, "
    "ending struct<logged_at timestamp_ntz, entry_id bigint, value string>, "
    "score struct<logged_at timestamp_ntz, entry_id bigint, value double>"
)


def _entry_struct_sql(kind: str, name: str | None, value_col: str, alias: str) -> str:
    condition = f"kind = {string_literal(kind)}"
    if name is not None:
        condition += f" AND entry_name = {string_literal(name)}"
    return f"IF({condition}, struct(logged_at, entry_id, {value_col} AS value), NULL) AS {quote_identifier(alias)}"


def to_run_states(
    log_df: DataFrame, params: Sequence[str] = (), metric: str = "accuracy"
) -> DataFrame:
    """Convert each log entry to a partial run state with its end status, ``metric`` and ``params``."""
    return log_df.selectExpr(
        *RUN_KEY_COLUMNS,
        "logged_at AS started_at",
        _entry_struct_sql("end", None, "text_value", "ending"),
        _entry_struct_sql("metric", metric, "metric_value", "score"),
        *(_entry_struct_sql("param", name, "text_value", name) for name in params),
    )


def merge_run_states(standings: DataFrame) -> DataFrame:
    """Merge partial states into one per run. The result can be merged again with further states."""
    entry_cols = (
        name
        for name in standings.columns
        if name not in (*RUN_KEY_COLUMNS, "started_at")
    )
    return standings.groupBy(*RUN_KEY_COLUMNS).agg(
        F.min("started_at").alias("started_at"),
        *(F.max(name).alias(name) for name in entry_cols),
    )


def flatten_run_states(
    standings: DataFrame, params: Sequence[str] = (), metric: str = "accuracy"
) -> DataFrame:
    """Flatten merged run states. ``counts`` flags runs that finished with a finite metric."""
    runs_df = standings.selectExpr(
        *RUN_KEY_COLUMNS,
        "started_at",
        "ending.logged_at AS ended_at",
        "ending.value AS status",
        f"score.value AS {quote_identifier(metric)}",
        *(
            f"{quote_identifier(name)}.value AS {quote_identifier(name)}"
            for name in params
        ),
        *(
            f"{quote_identifier(name)} IS NOT NULL AS {quote_identifier(f'has_{name}')}"
            for name in params
        ),
    )
    return runs_df.withColumn(
        "counts", col("status").eqNullSafe(FINISHED) & all_finite(metric)
    )


def summarize_runs(
    log_df: DataFrame, params: Sequence[str] = (), metric: str = "accuracy"
) -> DataFrame:
    """Return one row per run, with ``params`` as string columns, using a single aggregation."""
    return flatten_run_states(
        merge_run_states(to_run_states(log_df, params, metric)), params, metric
    )


def get_eligible_runs(
    log_df: DataFrame, params: Sequence[str] = (), metric: str = "accuracy"
) -> DataFrame:
    return (
        summarize_runs(log_df, params, metric).where("counts").drop("counts", "status")
    )


def get_best_runs(
    runs_df: DataFrame, metric: str = "accuracy", k: int = 1
) -> DataFrame:
    """Return each experiment's ``k`` best runs, breaking ties by earliest start, then lowest ID."""
    metric_order = asc(metric) if metric in LOWER_IS_BETTER else desc(metric)
    return top_k_per_group(
        runs_df, ["experiment"], [metric_order, "started_at", "run_id"], k
    )


def get_latest_entries(log_df: DataFrame) -> DataFrame:
    """Return the latest entry per run, kind and name, along with the earliest ``started_at``.

    The result can be unioned with new entries and passed in again.
    """
    latest_entry = F.max(struct("logged_at", "entry_id", "text_value", "metric_value"))
    return (
        log_df.groupBy(*RUN_KEY_COLUMNS, "kind", "entry_name")
        .agg(F.min("started_at").alias("started_at"), latest_entry.alias("last"))
        .select(*RUN_KEY_COLUMNS, "started_at", "kind", "entry_name", "last.*")
    )


def build_runs_table(
    log_df: DataFrame, previous_df: DataFrame | None = None
) -> DataFrame:
    """Build one row per run with all its parameters and metrics, merging in ``previous_df`` if given.

    ``entries`` holds the latest entry of each kind and name, which is enough for incremental merges.
    """
    entries_df = log_df.withColumn("started_at", col("logged_at"))
    if previous_df is not None:
        entries_df = entries_df.unionByName(
            previous_df.select(*RUN_KEY_COLUMNS, "started_at", inline("entries"))
        )
    entry = struct(
        "logged_at", "entry_id", "kind", "entry_name", "text_value", "metric_value"
    )
    runs_df = (
        get_latest_entries(entries_df)
        .groupBy(*RUN_KEY_COLUMNS)
        .agg(
            F.min("started_at").alias("started_at"),
            collect_list(entry).alias("entries"),
        )
        .select(
            "*",
            _latest_entry_of_kind("end").alias("ending"),
            _latest_entry_of_kind("model")["text_value"].alias("model_path"),
            _entries_to_map("param", "text_value").alias("params"),
            _entries_to_map("metric", "metric_value").alias("metrics"),
        )
    )
    raw_params = {
        name: try_element_at("params", lit(name)) for name in HYPERPARAMETER_NAMES
    }
    extracted_df = runs_df.withColumns(
        raw_params | {"accuracy": try_element_at("metrics", lit("accuracy"))}
    )
    parsed_df = extracted_df.withColumns(
        {name: parse_finite_double(name) for name in HYPERPARAMETER_NAMES}
    )
    return parsed_df.select(
        *RUN_KEY_COLUMNS,
        "started_at",
        col("ending.logged_at").alias("ended_at"),
        expr(f"IF(ending IS NULL, '{RUNNING}', ending.text_value) AS status"),
        to_exact_int(col("estimators")).alias("estimators"),
        to_exact_int(col("max_depth")).alias("max_depth"),
        "learning_rate",
        finite_or_null("accuracy"),
        "model_path",
        size("params").alias("n_params"),
        "params",
        "metrics",
        "entries",
    )


def _latest_entry_of_kind(kind: str) -> Column:
    return expr(f"array_max(filter(entries, e -> e.kind = '{kind}'))")


def _entries_to_map(kind: str, value_field: str) -> Column:
    named_entries = (
        f"filter(entries, e -> e.kind = '{kind}' AND e.entry_name IS NOT NULL)"
    )
    return expr(
        f"map_from_entries(transform({named_entries}, e -> struct(e.entry_name, e.{value_field})))"
    )
