"""Watermarked stream-stream join of predictions to their delayed outcomes.

A prediction stays in the state of an outer interval join until it closes, while an aggregation
tracks its latest match. Spark then emits it once and evicts its state. Rows may arrive in any
order, as long as the prediction is still open.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from modelyard.datasets import MIN_R2
from modelyard.functions.metrics import regression_errors
from modelyard.functions.numbers import all_finite, finite_or_null
from modelyard.functions.periods import tumbling_window_start
from modelyard.operators.drift import flag_degraded
from modelyard.operators.rows import deduplicate_within_batches
from modelyard.plans.prepared import (
    PREDICTION_KEY_COLUMNS,
    REGRESSION,
    VERSION_KEY_COLUMNS,
)
from modelyard.session import cached, resolve_output_dir
from modelyard.sources.tables import Table
from modelyard.streaming.event_time import (
    HOUR,
    SECOND,
    WatermarkPolicy,
    EventTimeIngestor,
    to_event_micros,
    with_event_time,
)
from modelyard.streaming.runner import TriggerConfig

ANSWERS = "served_predictions"
REPORTS = "outcomes"
MAX_WAIT_HOURS = 168.0
WINDOW_KEYS = (*VERSION_KEY_COLUMNS, "window_start")

PREDICTION_SCHEMA = (
    "record_id bigint, model_name string, model_version string, served_at timestamp_ntz"
)
OUTCOME_SCHEMA = "actual double, reported_at timestamp_ntz"
MATCHED_SCHEMA = (
    f"{PREDICTION_SCHEMA}, prediction double, status string, {OUTCOME_SCHEMA}"
)
LATE_RECORD_SCHEMA = f"{PREDICTION_SCHEMA}, status string, {OUTCOME_SCHEMA}"
METRICS_SCHEMA = (
    "model_name string, model_version string, window_start timestamp_ntz, n_answers bigint, "
    "n bigint, mae double, mse double, r2 double, degraded boolean"
)
LABELLED, EXPIRED = "labelled", "expired"


def _hours_to_microseconds(hours: float, at_least: int = 0) -> int:
    if round(hours * HOUR) < at_least:
        raise ValueError(f"{hours} hours is too short a time.")
    return round(hours * HOUR)


def _build_timeline(
    folder: str,
    served: DataFrame,
    outcomes: DataFrame,
    closes_at: Column,
    clock: WatermarkPolicy,
) -> EventTimeIngestor:
    predictions = served.select(
        *PREDICTION_KEY_COLUMNS, "served_at", finite_or_null("prediction")
    )
    outcomes = outcomes.where(all_finite("actual"))
    sources = {
        ANSWERS: deduplicate_within_batches(
            predictions, *PREDICTION_KEY_COLUMNS
        ).withColumns({"moment": to_event_micros("served_at"), "closes_at": closes_at}),
        REPORTS: deduplicate_within_batches(outcomes, *outcomes.columns).withColumn(
            "moment", to_event_micros("reported_at")
        ),
    }
    return EventTimeIngestor(served.sparkSession, folder, sources, clock)


def match_predictions_to_outcomes(
    predictions: DataFrame,
    outcomes: DataFrame,
    lookback: int,
    lookahead: int,
    spread: int = 1,
) -> DataFrame:
    """Emit each distinct prediction once, when it closes, with its latest outcome if any.

    Both inputs are ``EventTimeIngestor`` streams. An outcome matches from ``lookback`` microseconds
    before the prediction until its ``closes_at``, which is at most ``lookahead`` after it. The join
    key is salted: a record's outcomes are hashed into ``spread`` buckets, and its predictions are
    replicated to each.
    """
    # Spark's interval arithmetic uses the session calendar, so this bound adds a one-day margin.
    join_range_seconds = -(-(lookback + lookahead + 24 * HOUR) // SECOND)
    pending = with_event_time(predictions.drop("known_at"), "closes_at")
    pending = pending.dropDuplicates([*PREDICTION_KEY_COLUMNS, "closes_at"])
    pending = pending.withColumn("share", explode(lit(list(range(spread)))))
    salted_outcomes = with_event_time(outcomes, "known_at").select(
        col("record_id").alias("reported_id"),
        pmod(F.hash("moment", "actual"), lit(spread)).alias("reported_share"),
        col("moment").alias("reported_moment"),
        "known_at",
        struct("reported_at", "actual").alias("report"),
    )
    join_condition = expr(f"""record_id = reported_id AND share = reported_share
        AND known_at <= closes_at AND known_at >= closes_at - INTERVAL {join_range_seconds} SECONDS
        AND reported_moment >= moment - {lookback}""")
    joined = pending.join(salted_outcomes, join_condition, "left_outer")

    # Downstream of the join, the watermark lags by the join range. Shifting the event time to match
    # finalizes a prediction one second after the join has evicted it.
    shifted_time = timestamp_micros(
        unix_micros("closes_at") - (join_range_seconds - 1) * SECOND
    )
    shifted_time = shifted_time.alias(
        "lagging", metadata=joined.schema["closes_at"].metadata
    )
    prediction_columns = (*PREDICTION_KEY_COLUMNS, "served_at", "prediction")
    grouped = joined.select(*prediction_columns, shifted_time, "report").groupBy(
        *prediction_columns, "lagging"
    )
    status = when(col("report").isNull(), EXPIRED).otherwise(LABELLED).alias("status")
    return grouped.agg(F.max("report").alias("report")).select(
        *prediction_columns, status, "report.actual", "report.reported_at"
    )


def stream_label_or_expire(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictions_dir: str | None = None,
    outcomes_dir: str | None = None,
    waiting_hours: float = MAX_WAIT_HOURS,
    spread: int = 1,
    clock: WatermarkPolicy = WatermarkPolicy(),
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Emit each served prediction once, labelled with its outcome or expired if none came in time.

    A prediction is matched to its record's latest finite outcome within ``waiting_hours`` before or
    after it, and is appended to ``settled`` when that period ends. Predictions that arrive after
    that go to ``set_aside``. The two sources default to the input tables. Increase ``spread``, the
    number of salt buckets, before the first run if a record can have too many outcomes for one task.
    """
    folder = resolve_output_dir(spark, output_dir)
    wait_micros = _hours_to_microseconds(waiting_hours)
    served = pacing.read_backlog(spark, data_dir, ANSWERS, predictions_dir)
    outcomes = pacing.read_backlog(spark, data_dir, REPORTS, outcomes_dir)
    ingestor = _build_timeline(
        folder, served, outcomes, to_event_micros("served_at") + wait_micros, clock
    )
    settled = Table(spark, f"{folder}/settled", MATCHED_SCHEMA)
    streams = ingestor.stream(ANSWERS), ingestor.stream(REPORTS)
    ingestor.run(
        match_predictions_to_outcomes(*streams, wait_micros, wait_micros, spread),
        settled.append,
        pacing,
    )
    return settled.read()


def stream_regression_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_hours: float = 24.0,
    waiting_hours: float = MAX_WAIT_HOURS,
    threshold: float = MIN_R2,
    spread: int = 1,
    clock: WatermarkPolicy = WatermarkPolicy(),
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Report regression errors once per model version and closed window, and count late outcomes.

    A window closes ``waiting_hours`` after its end. Each of its predictions is then compared with
    its record's latest outcome, if that is no more than ``waiting_hours`` older than the prediction.
    Predictions are appended to ``settled`` and errors to ``window_metrics``; both are final.
    Outcomes that arrive after the window closes go to ``late_outcomes``, and late predictions to
    ``set_aside``. ``n_late`` counts the predictions with only late outcomes, and can still increase.

    A late outcome can match any row of ``settled``, so that table is scanned once per
    ``window_hours`` of event time and at the end of a run, regardless of the number of batches.
    """
    folder = resolve_output_dir(spark, output_dir)
    window_micros = _hours_to_microseconds(window_hours, at_least=1)
    wait_micros = _hours_to_microseconds(waiting_hours)
    window_start = tumbling_window_start("served_at", window_micros)
    closes_at = to_event_micros(window_start) + (window_micros + wait_micros - 1)
    served = pacing.read_backlog(spark, data_dir, ANSWERS)
    served = served.where((col("task") == REGRESSION) & all_finite("prediction"))
    outcomes = pacing.read_backlog(spark, data_dir, REPORTS)
    ingestor = _build_timeline(folder, served, outcomes, closes_at, clock)
    settled = Table(spark, f"{folder}/settled", MATCHED_SCHEMA)
    metrics = Table(spark, f"{folder}/window_metrics", METRICS_SCHEMA)
    late_outcomes = Table(spark, f"{folder}/late_outcomes", LATE_RECORD_SCHEMA)

    def write_closed_windows(batch: DataFrame, batch_id: int) -> None:
        # All predictions in a window close at the same time, so they arrive in a single batch.
        with cached(batch) as predictions:
            if predictions.count():
                errors = predictions.groupBy(*VERSION_KEY_COLUMNS, window_start).agg(
                    count("*").alias("n_answers"), *regression_errors("actual")
                )
                settled.append(predictions, batch_id)
                metrics.append(flag_degraded(errors, "r2", threshold), batch_id)

    def append_late_outcomes(since: int) -> None:
        recent_outcomes = ingestor.taken_in(REPORTS).where(col("known_at") >= since)
        late_matches = (
            settled.read()
            .drop("actual", "reported_at")
            .join(recent_outcomes, "record_id")
        )
        late_matches = late_matches.where(col("known_at") > closes_at)
        late_matches = late_matches.where(
            col("moment") >= to_event_micros("served_at") - wait_micros
        )
        with cached(
            late_matches.select(late_outcomes.schema.names).subtract(
                late_outcomes.read()
            )
        ) as new_rows:
            if new_rows.count():
                late_outcomes.append(new_rows)

    streams = ingestor.stream(ANSWERS), ingestor.stream(REPORTS)
    predictions = match_predictions_to_outcomes(
        *streams, wait_micros, window_micros + wait_micros, spread
    )
    ingestor.run(
        predictions,
        write_closed_windows,
        pacing,
        append_late_outcomes,
        period=window_micros,
    )

    expired_by_window = (
        late_outcomes.read()
        .where(col("status") == EXPIRED)
        .groupBy(*VERSION_KEY_COLUMNS, window_start)
    )
    late_counts = expired_by_window.agg(count_distinct("record_id").alias("n_late"))
    windows = (
        metrics.read()
        .join(late_counts, list(WINDOW_KEYS), "left")
        .fillna(0, ["n_late"])
    )
    return windows.select(
        *WINDOW_KEYS, "n_answers", "n", "n_late", "mae", "mse", "r2", "degraded"
    )
