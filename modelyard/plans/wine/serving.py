"""Batch scoring of stored wine requests, and request replay across saved model versions."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    to_json,
    when,
)

from modelyard.datasets import MIN_ACCURACY, WINE
from modelyard.functions.metrics import accuracy_counts
from modelyard.functions.numbers import all_finite
from modelyard.functions.periods import truncate_to_week
from modelyard.functions.sql_text import array_sql, string_literal
from modelyard.functions.versions import INITIAL_VERSION, version_sort_key
from modelyard.model import Model
from modelyard.operators.drift import flag_degraded
from modelyard.operators.fleet import classify_with_ensembles
from modelyard.operators.labels import join_latest_label
from modelyard.operators.publishing import publish, with_provenance
from modelyard.operators.requests import serve_requests, build_response_body
from modelyard.operators.routing import map_version_batches
from modelyard.operators.scoring import (
    predicted_classes_array,
    class_probability_columns,
    classify,
)
from modelyard.operators.trees import Forest, fit_forest, training_set
from modelyard.operators.versioning import DEFAULT_ENVIRONMENT
from modelyard.plans.prepared import (
    read_distinct_requests,
    read_scorable_requests,
    read_training_rows,
    wine_feedback,
)
from modelyard.session import cached, checkpoint_dataframe, resolve_output_dir
from modelyard.sources.inputs import read_table
from modelyard.sources.model_store import ModelStore, open_store
from modelyard.sources.tables import Table

DEFAULT_RELEASE = "1.0.0-local"

MODEL_INFO_SCHEMA = (
    "run_id string, published_at timestamp_ntz, environment string, model_version string, "
    "model_type string, features_count int, feature_names array<string>, dataset string, "
    "description string"
)

RESPONSE_COLUMNS = ("request_id", "status", "prediction", "predicted_class")


def publish_forest(
    spark: SparkSession,
    output_dir: str,
    model: Model,
    samples: DataFrame,
    environment: str,
    model_version: str,
) -> Model:
    """Publish the forest trained on ``samples`` to ``models``, versioned by what changed."""
    release = model.with_details(environment=environment, model_version=model_version)
    store = ModelStore(spark, output_dir)
    published_model = publish(
        with_provenance(release, WINE, samples), store, WINE.model_name
    ).model
    record_model_info(
        spark, output_dir, published_model.with_details(**release.details)
    )
    return published_model


def record_model_info(spark: SparkSession, output_dir: str, model: Model) -> None:
    """Append a published model's metadata to ``model_info`` unless an identical record exists."""
    detail_keys = ("environment", "model_version", "dataset", "description")
    record = {name: model.details[name] for name in detail_keys} | {
        "run_id": model.run_id,
        "published_at": model.saved_at,
        "model_type": model.algorithm,
        "features_count": len(model.feature_names),
        "feature_names": model.feature_names,
    }
    table = Table(spark, f"{output_dir}/model_info", MODEL_INFO_SCHEMA)
    existing_records = table.read().where(col("run_id") == model.run_id)
    if not table.exists() or record not in existing_records.toArrow().to_pylist():
        table.append_records([record])


def wine_train_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
    model_version: str = DEFAULT_RELEASE,
    forest: Forest = Forest(),
) -> DataFrame:
    """Train the forest once, without a holdout, then validate, score and respond to every request.

    Publishes the model and its metadata, and writes one row per request to ``responses``, with a
    message and either the echoed ``input_data`` on success or the ``errors`` on failure.
    """
    output_path = resolve_output_dir(spark, output_dir)
    samples = read_training_rows(spark, data_dir, WINE)
    fitted_model = fit_forest(training_set(samples, WINE, samples.count()), forest)
    model = publish_forest(
        spark, output_path, fitted_model, samples, environment, model_version
    )
    class_names = read_table(spark, data_dir, "class_names")
    responses = serve_requests(
        read_distinct_requests(spark, data_dir), WINE.features, model, class_names
    )
    saved_responses = Table(spark, f"{output_path}/responses").replace(responses)
    return saved_responses.select(*RESPONSE_COLUMNS, "input_data.*")


def responses_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
    version: str = INITIAL_VERSION,
) -> DataFrame:
    """Return the JSON response for each scorable request, with and without the echoed input.

    Writes ``responses_json`` as JSON Lines, each record holding the request ID and both bodies.
    """
    model = open_store(spark, data_dir, store).load(WINE.model_name, version)
    class_names = read_table(spark, data_dir, "class_names")
    requests = read_distinct_requests(spark, data_dir).where(all_finite(*WINE.features))
    responses = serve_requests(requests, WINE.features, model, class_names)
    # The write and the result share this checkpoint, which is much smaller before JSON encoding.
    bodies = checkpoint_dataframe(responses.drop("status", "errors")).select(
        "request_id",
        "prediction",
        build_response_body(echo_input=True).alias("full_body"),
        build_response_body(echo_input=False).alias("short_body"),
    )
    path = f"{resolve_output_dir(spark, output_dir)}/responses_json"
    Table(spark, path, file_format="json").replace(bodies)
    return bodies.withColumns(
        {column: to_json(column) for column in ("full_body", "short_body")}
    )


def wine_score_requested_version(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Score each scorable request with its requested model version, defaulting to the highest.

    Writes ``scores``. Requests for an unknown version are kept with null scores and counted in
    ``unknown_versions``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    models = open_store(spark, data_dir, store).catalogue(
        col("model_name") == WINE.model_name
    )
    highest_version = models.agg(
        max_by("model_version", version_sort_key("model_version"))
    ).first()[0]
    requested_version = col("model_version").alias("requested_version")
    used_version = coalesce("requested_version", lit(highest_version))
    routing_columns = {"model_name": lit(WINE.model_name), "used_version": used_version}
    with cached(
        read_scorable_requests(spark, data_dir, requested_version).withColumns(
            routing_columns
        )
    ) as requests:
        scores = Table(spark, f"{output_path}/scores").replace(
            classify_with_ensembles(
                requests, models, WINE.features, "request_id"
            ).select(
                "request_id",
                "requested_version",
                when(col("found"), col("used_version")).alias("used_version"),
                "prediction",
                *class_probability_columns(WINE.n_classes),
            )
        )
    unmatched_by_version = scores.where(col("used_version").isNull()).groupBy(
        "requested_version"
    )
    Table(spark, f"{output_path}/unknown_versions").replace(
        unmatched_by_version.agg(count("*").alias("n"))
    )
    return scores.drop("requested_version")


def wine_version_disagreement(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count predicted class transitions between each pair of consecutive model versions.

    Versions are batched up to the load limit, and each batch scores the requests in one pass.
    """
    count_changes = partial(
        _count_prediction_changes, read_scorable_requests(spark, data_dir)
    )
    return map_version_batches(
        open_store(spark, data_dir, store), WINE.model_name, count_changes, True
    )


def _count_prediction_changes(requests: DataFrame, models: list[Model]) -> DataFrame:
    transitions_sql = array_sql(
        f"struct({string_literal(old.model_version)}, {string_literal(new.model_version)}, "
        f"classes[{index}], classes[{index + 1}])"
        for index, (old, new) in enumerate(pairwise(models))
    )
    row_type = (
        "struct<old_version:string,new_version:string,old_class:int,new_class:int>"
    )
    # Pre-aggregate requests with identical prediction arrays before exploding by version pair.
    by_predictions = requests.groupBy(predicted_classes_array(models).alias("classes"))
    transition_counts = (
        by_predictions.count()
        .selectExpr(f"inline(CAST({transitions_sql} AS array<{row_type}>))", "count")
        .groupBy("old_version", "new_version", "old_class", "new_class")
        .agg(F.sum("count").alias("n"))
    )
    n_requests = F.sum("n").over(Window.partitionBy("old_version"))
    return transition_counts.withColumn("share", col("n") / n_requests)


def wine_live_accuracy(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    version: str = INITIAL_VERSION,
    threshold: float = MIN_ACCURACY,
) -> DataFrame:
    """Compute the served model's weekly accuracy from raw requests and late-arriving feedback.

    Inference runs only on requests that have feedback.
    """
    model = open_store(spark, data_dir, store).load(WINE.model_name, version)
    requests = read_distinct_requests(spark, data_dir, truncate_to_week("received_at"))
    labelled = join_latest_label(
        requests, wine_feedback(spark, data_dir), "request_id", "label", "left"
    )
    scores = classify([model], when(all_finite("label", *WINE.features), 0))
    weekly_metrics = (
        labelled.withColumn("prediction", scores["prediction"])
        .groupBy("week_start")
        .agg(
            count("*").alias("n_requests"),
            count_if(all_finite(*WINE.features)).alias("n_scored"),
            *accuracy_counts("label"),
        )
    )
    return flag_degraded(
        weekly_metrics.withColumnRenamed("n", "n_labelled"), "accuracy", threshold
    )
