"""Small monitoring tables updated incrementally from requests, predictions, outcomes and run logs.

Rows are attributed to their event date, regardless of how late they arrive.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, try_divide, unix_date

from modelyard.datasets import MIN_ACCURACY, WINE
from modelyard.functions.numbers import all_finite
from modelyard.functions.periods import truncate_to_day
from modelyard.operators.drift import flag_degraded
from modelyard.operators.requests import FAILED, REFUSED, assign_request_status
from modelyard.operators.rows import join_skewed_lookup, aggregate_per_feature
from modelyard.operators.runs import (
    RUN_STATE_SCHEMA,
    to_run_states,
    get_best_runs,
    flatten_run_states,
    merge_run_states,
)
from modelyard.plans.prepared import (
    PREDICTION_KEY_COLUMNS,
    CLASSIFICATION,
    VERSION_KEY_COLUMNS,
    filter_scorable,
    parse_wine_requests,
)
from modelyard.session import cached, resolve_output_dir
from modelyard.sources.tables import MergeOnReadTable, ShardedTable, Table
from modelyard.streaming.runner import TriggerConfig, run_foreach_batch

STATS_SCHEMA = (
    "received_day date, feature string, n bigint, mean_value double, std_value double, "
    "min_value double, max_value double"
)
HEALTH_SCHEMA = (
    "window_start timestamp_ntz, n_requests bigint, n_refused bigint, n_failed bigint, "
    "alarm boolean"
)
EVENTS_SCHEMA = (
    "record_id bigint, model_name string, model_version string, time timestamp_ntz, value double, "
    "batch_id bigint"
)
ACCURACY_SCHEMA = (
    "model_name string, model_version string, served_day date, n bigint, n_correct bigint, "
    "accuracy double, degraded boolean"
)
LEADERBOARD_SCHEMA = "experiment string, place int, run_id string, accuracy double"


def stream_feature_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``feature_stats``: each feature's daily mean, stddev and range in valid requests."""
    folder = resolve_output_dir(spark, output_dir)
    stats = Table(spark, f"{folder}/feature_stats", STATS_SCHEMA)

    def build_stat_exprs(feature: str) -> dict[str, str]:
        return {
            "n": "count(*)",
            "mean_value": f"avg({feature})",
            "std_value": f"stddev_pop({feature})",
            "min_value": f"min({feature})",
            "max_value": f"max({feature})",
        }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        daily_stats = aggregate_per_feature(
            batch, ["received_day"], WINE.features, build_stat_exprs
        )
        stats.merge(daily_stats, _pool_statistics, batch_id)

    day = truncate_to_day("received_at").alias("received_day")
    parsed = parse_wine_requests(pacing.read(spark, data_dir, "wine_requests"), day)
    run_foreach_batch(filter_scorable(parsed), process_batch, folder, pacing)
    return stats.read()


def _pool_statistics(parts: DataFrame) -> DataFrame:
    """Merge stored and new daily statistics, summing within-group and between-group variance."""
    key_columns = ("received_day", "feature")
    window = Window.partitionBy(*key_columns)
    mean = F.sum(col("n") * col("mean_value")).over(window) / F.sum("n").over(window)
    variance = (
        "sum(n * (pow(std_value, 2) + pow(mean_value - pooled_mean, 2))) / sum(n)"
    )
    return (
        parts.withColumn("pooled_mean", mean)
        .groupBy(*key_columns)
        .agg(
            F.sum("n").alias("n"),
            F.max("pooled_mean").alias("mean_value"),
            expr(
                f"IF(min(min_value) = max(max_value), 0D, sqrt({variance})) AS std_value"
            ),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def stream_request_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_hours: int = 6,
    max_error_rate: float = 0.1,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``request_health``, flagging sliding windows that exceed ``max_error_rate``.

    A window starts every hour, on the hour. Requests are pre-aggregated by hour before being
    expanded into the overlapping windows.
    """
    folder = resolve_output_dir(spark, output_dir)
    health = Table(spark, f"{folder}/request_health", HEALTH_SCHEMA)
    count_columns = ("n_requests", "n_refused", "n_failed")

    def merge_window_counts(df: DataFrame) -> DataFrame:
        totals = df.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        error_rate = expr("(n_refused + n_failed) / n_requests")
        return totals.withColumn("alarm", error_rate > max_error_rate)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        hourly_counts = batch.groupBy(
            F.window("received_at", "1 hour")["start"].alias("hour")
        ).agg(
            count("*").alias("n_requests"),
            count_if(col("status") == REFUSED).alias("n_refused"),
            count_if(col("status") == FAILED).alias("n_failed"),
        )
        start = F.window("hour", f"{window_hours} hours", "1 hour")["start"].alias(
            "window_start"
        )
        health.merge(
            hourly_counts.select(start, *count_columns), merge_window_counts, batch_id
        )

    parsed = parse_wine_requests(
        pacing.read(spark, data_dir, "wine_requests"), "received_at"
    )
    statuses = assign_request_status(parsed, WINE.features).select(
        "received_at", "status"
    )
    run_foreach_batch(statuses, process_batch, folder, pacing)
    return health.read()


def stream_accuracy_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_delay_days: int = 7,
    threshold: float = MIN_ACCURACY,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``daily_accuracy`` for each classifier from its predictions and delayed outcomes.

    A prediction is compared with its record's latest outcome within ``max_delay_days`` of it. Both
    streams are stored in ``events``, sharded by day. Each batch reads only the shards near its own
    dates and merges deltas into the totals, so a corrected outcome replaces the earlier result.
    """
    folder = resolve_output_dir(spark, output_dir)
    events = ShardedTable(
        spark, f"{folder}/events", EVENTS_SCHEMA, unix_date(truncate_to_day("time"))
    )
    accuracy = Table(spark, f"{folder}/daily_accuracy", ACCURACY_SCHEMA)
    max_delay = timedelta(days=max_delay_days)

    def merge_daily_accuracy(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*VERSION_KEY_COLUMNS, "served_day").agg(
            F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct")
        )
        with_accuracy = totals.withColumn("accuracy", try_divide("n_correct", "n"))
        return flag_degraded(with_accuracy, "accuracy", threshold)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated = batch.distinct().withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        with cached(deduplicated.where(col("time").isNotNull())) as new_events:
            events.append(new_events, batch_id)
            related = _get_related_events(
                events, new_events, batch_id, 2 * max_delay_days
            )
            accuracy.merge(
                _compute_accuracy_deltas(related, batch_id, max_delay),
                merge_daily_accuracy,
                batch_id,
            )

    served = pacing.read(spark, data_dir, "served_predictions")
    predictions = served.where(
        (col("task") == CLASSIFICATION) & all_finite("prediction")
    ).selectExpr(*PREDICTION_KEY_COLUMNS, "served_at AS time", "prediction AS value")
    outcomes = pacing.read(spark, data_dir, "outcomes").where(all_finite("actual"))
    outcomes = outcomes.selectExpr(
        "record_id", "reported_at AS time", "actual AS value"
    )
    run_foreach_batch(
        predictions.unionByName(outcomes, allowMissingColumns=True),
        process_batch,
        folder,
        pacing,
    )
    return accuracy.read()


def _get_related_events(
    events: ShardedTable, new_events: DataFrame, batch_id: int, range_days: int
) -> DataFrame:
    """Return the new events plus prior ones for the same records within ``range_days`` of any."""
    if batch_id == 0:
        return new_events
    days = (row[0] for row in new_events.select(events.shard).distinct().collect())
    shards = {
        day + offset for day in days for offset in range(-range_days, range_days + 1)
    }
    prior_events = events.read(shards).where(col("batch_id") < batch_id)
    affected_ids = new_events.select("record_id").distinct()
    return new_events.unionByName(
        join_skewed_lookup(prior_events, affected_ids, ["record_id"], "left_semi")
    )


def _compute_accuracy_deltas(
    events: DataFrame, batch_id: int, max_delay: timedelta
) -> DataFrame:
    """Compute ``n`` and ``n_correct`` deltas: the counts with this batch minus those without it."""
    predictions = (
        events.where(col("model_name").isNotNull())
        .groupBy(
            *PREDICTION_KEY_COLUMNS,
            col("time").alias("served_at"),
            col("value").alias("prediction"),
        )
        .agg((F.min("batch_id") < batch_id).alias("answer_known"))
    )
    outcomes = events.where(col("model_name").isNull()).select(
        "record_id", "time", "value", (col("batch_id") < batch_id).alias("report_known")
    )
    within_max_delay = col("time").between(
        col("served_at") - max_delay, col("served_at") + max_delay
    )
    outcome_struct = "struct(time, value)"
    matched = (
        predictions.join(outcomes, "record_id")
        .where(within_max_delay)
        .groupBy(
            *PREDICTION_KEY_COLUMNS,
            truncate_to_day("served_at").alias("served_day"),
            "prediction",
        )
        .agg(
            expr(f"max({outcome_struct}).value AS now"),
            expr(
                f"max(IF(answer_known AND report_known, {outcome_struct}, NULL)).value AS before"
            ),
        )
    )
    return matched.selectExpr(
        *VERSION_KEY_COLUMNS,
        "served_day",
        "bigint(before IS NULL) AS n",
        "bigint(now = prediction) - bigint(before <=> prediction) AS n_correct",
    )


def stream_run_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_k: int = 3,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``leaderboard``: each experiment's most accurate finished runs, as sweeps progress.

    A later log entry can lower a run's rank, so every run's state is kept in ``standings``. Each
    batch re-ranks only the experiments it affects.
    """
    folder = resolve_output_dir(spark, output_dir)
    run_states = MergeOnReadTable(
        spark, f"{folder}/standings", RUN_STATE_SCHEMA, merge_run_states
    )
    leaderboard = Table(spark, f"{folder}/leaderboard", LEADERBOARD_SCHEMA)

    def rank_runs(runs: DataFrame) -> DataFrame:
        top_runs = get_best_runs(flatten_run_states(runs).where("counts"), k=top_k)
        return top_runs.select(leaderboard.schema.names)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_states.upsert(to_run_states(batch), batch_id)
        if not leaderboard.exists():
            leaderboard.replace(rank_runs(run_states.read()), batch_id)
            return
        affected_experiments = batch.select("experiment").distinct()
        runs = run_states.read(
            lambda df: join_skewed_lookup(
                df, affected_experiments, ["experiment"], "left_semi"
            )
        )
        unchanged = leaderboard.read().join(
            affected_experiments, "experiment", "left_anti"
        )
        leaderboard.replace(rank_runs(runs).unionByName(unchanged), batch_id)

    run_foreach_batch(
        pacing.read(spark, data_dir, "tracking_log"), process_batch, folder, pacing
    )
    return leaderboard.read()
