"""Streaming inference for wine requests, with exactly one response per request despite duplicates."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, lit

from modelyard.datasets import MIN_ACCURACY, WINE
from modelyard.functions.versions import INITIAL_VERSION
from modelyard.model import Model
from modelyard.operators.requests import (
    serve_requests,
    parse_requests,
    build_response_schema,
)
from modelyard.operators.routing import VersionRouter
from modelyard.operators.rows import deduplicate_within_batches
from modelyard.operators.trees import Forest, fit_forest, training_set
from modelyard.operators.versioning import DEFAULT_ENVIRONMENT
from modelyard.plans.prepared import (
    filter_scorable,
    parse_wine_requests,
    read_training_rows,
)
from modelyard.plans.wine.serving import (
    DEFAULT_RELEASE,
    RESPONSE_COLUMNS,
    record_model_info,
    publish_forest,
)
from modelyard.plans.wine.training import check_release, fit_on_holdout
from modelyard.session import cached, resolve_output_dir
from modelyard.sources.inputs import read_table, table_path
from modelyard.sources.lines import file_name, line_id, with_line_numbers, stream_lines
from modelyard.sources.model_store import ModelStore, open_store
from modelyard.sources.tables import Table
from modelyard.streaming.event_time import (
    HOUR,
    WatermarkPolicy,
    EventTimeIngestor,
    to_event_micros,
    with_event_time,
)
from modelyard.streaming.runner import TriggerConfig, run_foreach_batch

log = logging.getLogger(__name__)

SCORES_SCHEMA = (
    "request_id bigint, used_version string, prediction int, confidence double"
)


def score_stream(
    raw_df: DataFrame, model: Model, class_names: DataFrame, echo_input: bool = True
) -> DataFrame:
    """Parse a stream of raw requests and score it with a fixed model, returning the responses."""
    return serve_requests(
        parse_wine_requests(raw_df), WINE.features, model, class_names, echo_input
    )


def _get_responses_table(spark: SparkSession, folder: str, echo_input: bool) -> Table:
    return Table(
        spark, f"{folder}/responses", build_response_schema(WINE.features, echo_input)
    )


def _run_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    model: Model,
    echo_input: bool,
    pacing: TriggerConfig,
) -> None:
    raw_df = pacing.read(spark, data_dir, "wine_requests")
    responses_df = score_stream(
        raw_df, model, read_table(spark, data_dir, "class_names"), echo_input
    )
    run_foreach_batch(
        responses_df,
        _get_responses_table(spark, folder, echo_input).append,
        folder,
        pacing,
    )


def wine_serve_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
    version: str = INITIAL_VERSION,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Serve the request stream with a fixed version of the saved random forest.

    Appends to ``responses``. Each row has a message, plus the echoed ``input_data`` on success or
    the ``errors`` if the request was rejected (422) or could not be scored (500).
    """
    folder = resolve_output_dir(spark, output_dir)
    model = open_store(spark, data_dir, store).load(WINE.model_name, version)
    _run_scoring_stream(spark, data_dir, folder, model, echo_input=True, pacing=pacing)
    responses_df = _get_responses_table(spark, folder, echo_input=True).read()
    return responses_df.select(*RESPONSE_COLUMNS, "input_data.*")


def stream_serve_within_horizon(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
    version: str = INITIAL_VERSION,
    horizon_hours: float = 168.0,
    clock: WatermarkPolicy = WatermarkPolicy(),
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Serve an unbounded request stream, retaining deduplication state for ``horizon_hours``.

    State is bounded to the request IDs within the horizon, however long the stream runs. Appends
    to ``responses`` like ``wine_serve_stream``. A request that arrives more than the horizon after
    its ``received_at`` cannot be distinguished from a duplicate, so the full row is written to
    ``set_aside``. Late requests with no response appear in the result with a null status. A later
    run can always resume the stream.
    """
    if horizon_hours <= 0:
        raise ValueError(f"The horizon must be longer than {horizon_hours} hours.")
    folder = resolve_output_dir(spark, output_dir)
    model = open_store(spark, data_dir, store).load(WINE.model_name, version)
    raw_df = pacing.read_backlog(spark, data_dir, "wine_requests")
    raw_df = raw_df.withColumn("moment", to_event_micros("received_at"))
    raw_df = raw_df.withColumn("closes_at", col("moment") + round(horizon_hours * HOUR))
    ingestor = EventTimeIngestor(
        spark, folder, {"requests": raw_df}, replace(clock, more_to_come=True)
    )

    dedup_keys = ["request_id", "closes_at"]
    parsed_df = deduplicate_within_batches(
        parse_requests(ingestor.stream("requests"), WINE.features, dedup_keys),
        *dedup_keys,
    )
    requests_df = with_event_time(parsed_df, "closes_at").dropDuplicates(dedup_keys)
    class_names = read_table(spark, data_dir, "class_names")
    responses_table = _get_responses_table(spark, folder, echo_input=True)
    responses_df = serve_requests(requests_df, WINE.features, model, class_names)
    ingestor.run(responses_df, responses_table.append, pacing)

    served_df = responses_table.read().select(*RESPONSE_COLUMNS)
    unserved_df = (
        ingestor.set_aside.read()
        .select("request_id")
        .subtract(served_df.select("request_id"))
    )
    return served_df.unionByName(unserved_df, allowMissingColumns=True)


def serve_request_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    store: str | None = None,
    version: str = INITIAL_VERSION,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Serve each line of the JSON Lines logs arriving in ``log_dir``, including blank lines.

    ``log_dir`` defaults to ``request_logs`` under ``data_dir``. Files must have unique names and be
    fully written when they appear. Appends to ``responses``, with each row's ``log_file``,
    ``line_number`` and a ``request_id`` derived from both. The stream is stateless.
    """
    folder = resolve_output_dir(spark, output_dir)
    lineage_cols = ["log_file", "line_number"]
    model = open_store(spark, data_dir, store).load(WINE.model_name, version)
    class_names = read_table(spark, data_dir, "class_names")
    schema = (
        f"{build_response_schema(WINE.features)}, log_file string, line_number bigint"
    )
    responses_table = Table(spark, f"{folder}/responses", schema)

    def serve_batch(batch_df: DataFrame, batch_id: int) -> None:
        request_cols = {
            "request_id": line_id(),
            "log_file": file_name(),
            "payload": col("line"),
        }
        raw_df = with_line_numbers(batch_df).withColumns(request_cols)
        requests_df = parse_requests(
            raw_df, WINE.features, ["request_id", *lineage_cols]
        )
        responses_df = serve_requests(
            requests_df, WINE.features, model, class_names, extra=lineage_cols
        )
        responses_table.append(responses_df, batch_id)

    lines_df = stream_lines(spark, log_dir or f"{data_dir}/request_logs", pacing.limit)
    run_foreach_batch(lines_df, serve_batch, folder, pacing)
    return responses_table.read().select(*lineage_cols, *RESPONSE_COLUMNS)


def wine_release_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = MIN_ACCURACY,
    environment: str = DEFAULT_ENVIRONMENT,
    model_version: str = DEFAULT_RELEASE,
    pacing: TriggerConfig = TriggerConfig(),
    forest: Forest = Forest(),
) -> DataFrame:
    """Validate a random forest on a holdout, refit on all data, publish it and serve the stream.

    ``n_fitted`` is the number of usable rows. If it exceeds ``max_rows``, the forest is trained on
    a sample, whose size is saved with the model as ``n_sampled``.

    If a release gate fails, only ``gate_report`` is written. Responses use the short form, without
    ``input_data``. On restart, the published model is loaded and training is skipped.
    """
    folder = resolve_output_dir(spark, output_dir)
    model_store = ModelStore(spark, folder)
    if model_store.table.exists():
        model = model_store.load(WINE.model_name)
        record_model_info(spark, folder, model)
    else:
        samples = read_training_rows(spark, data_dir, WINE)
        model = _train_release_model(spark, samples, folder, threshold, forest)
        model = model and publish_forest(
            spark, folder, model, samples, environment, model_version
        )
    if model is not None:
        _run_scoring_stream(
            spark, data_dir, folder, model, echo_input=False, pacing=pacing
        )
    details = model.details if model else {}
    responses_df = _get_responses_table(spark, folder, echo_input=False).read()
    return responses_df.select(
        *RESPONSE_COLUMNS,
        lit(details.get("n_fitted")).cast("bigint").alias("n_fitted"),
        lit(details.get("holdout_accuracy")).cast("double").alias("holdout_accuracy"),
    )


def _train_release_model(
    spark: SparkSession,
    samples: DataFrame,
    folder: str,
    threshold: float,
    forest: Forest,
) -> Model | None:
    """Return a forest refit on all data, or None if the train-split model fails a release gate."""
    candidate_model, split = fit_on_holdout(samples, forest)
    gates = check_release(spark, folder, candidate_model, split, threshold).collect()
    failed_gates = [gate["gate"] for gate in gates if not gate["passed"]]
    if failed_gates:
        log.error(
            "Nothing is published, because these gates failed: %s.",
            ", ".join(failed_gates),
        )
        return None
    accuracy = next(
        gate["observed"] for gate in gates if gate["gate"] == "min_accuracy"
    )
    n_fitted = split.n_train + split.n_test
    model = fit_forest(training_set(samples, WINE, n_fitted), forest)
    return model.with_details(n_fitted=n_fitted, holdout_accuracy=accuracy)


def stream_score_current_version(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score each scorable request with the model version that was current when it was received.

    Appends to ``scores``. Each micro-batch rereads ``saved_models`` and ``store``, so new versions
    are picked up without a restart. Only the versions that the batch needs are loaded.
    """
    folder = resolve_output_dir(spark, output_dir)
    model_store = ModelStore(spark, store, table_path(data_dir, "saved_models"))
    router = VersionRouter(model_store, WINE.model_name)
    scores_table = Table(spark, f"{folder}/scores", SCORES_SCHEMA)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as requests_df:
            scored_df = router.predict(requests_df, "received_at")
            scores_table.append(
                scored_df.withColumn("confidence", array_max("probabilities")), batch_id
            )

    parsed_df = parse_wine_requests(
        pacing.read(spark, data_dir, "wine_requests"), "received_at"
    )
    run_foreach_batch(filter_scorable(parsed_df), score_batch, folder, pacing)
    return scores_table.read()
