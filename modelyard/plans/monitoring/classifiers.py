"""Quality metrics and drift monitoring for deployed classifiers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    map_from_entries,
    struct,
    try_divide,
    unix_date,
    when,
)

from modelyard.datasets import MIN_ACCURACY
from modelyard.functions.metrics import count_correct, count_pairs, metric_accuracy
from modelyard.functions.numbers import all_finite, finite_or_null, to_exact_int
from modelyard.functions.periods import truncate_to_day, truncate_to_week
from modelyard.operators.drift import (
    MAX_PSI,
    compute_class_distribution_drift,
    find_low_accuracy_periods,
    compute_metric_drift,
)
from modelyard.operators.gates import build_release_gates, count_predictions
from modelyard.plans.prepared import (
    PREDICTION_KEY_COLUMNS,
    CLASSIFICATION,
    VERSION_KEY_COLUMNS,
    read_predictions_with_outcomes,
    deduplicate_predictions,
    read_prediction_actual_pairs,
    read_served_predictions,
    join_class_names,
)
from modelyard.session import resolve_output_dir
from modelyard.sources.inputs import read_table
from modelyard.sources.tables import Table

CALIBRATION_BINS = 10


def _confidence() -> Column:
    """Return the logged probability of the predicted class, or null if it has no array entry."""
    return get("probabilities", to_exact_int(col("prediction"))).alias("confidence")


def predictions_decode_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the class name and class probability to each logged prediction.

    Predictions that match none of the model's classes are kept with a null class name.
    """
    served_df = read_served_predictions(spark, data_dir, CLASSIFICATION)
    predictions_df = deduplicate_predictions(served_df, "prediction", _confidence())
    decoded_df = join_class_names(
        predictions_df, read_table(spark, data_dir, "class_names"), "prediction"
    )
    has_valid_confidence = col("class_index").isNotNull() & all_finite("confidence")
    confidence = when(has_valid_confidence, col("confidence")).alias("confidence")
    return decoded_df.select(
        *PREDICTION_KEY_COLUMNS, "class_index", "class_name", confidence
    )


def class_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List predicted values outside a model's classes, with counts and first and last served times.

    Valid predictions are filtered out in the scan stage, so only the violations are shuffled.
    """
    served_df = read_served_predictions(spark, data_dir, CLASSIFICATION).where(
        all_finite("prediction")
    )
    class_names_df = read_table(spark, data_dir, "class_names")
    violations_df = join_class_names(
        served_df, class_names_df, "prediction", "left_anti"
    )
    return (
        deduplicate_predictions(violations_df, "prediction", "served_at")
        .groupBy(*VERSION_KEY_COLUMNS, "prediction")
        .agg(
            count("*").alias("n"),
            F.min("served_at").alias("first_served_at"),
            F.max("served_at").alias("last_served_at"),
        )
    )


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each version's accuracy alongside the majority-class baseline."""
    predictions_df = read_predictions_with_outcomes(
        spark, data_dir, CLASSIFICATION, finite_or_null("prediction")
    )
    class_counts_df = predictions_df.groupBy(*VERSION_KEY_COLUMNS, "actual").agg(
        count("*").alias("n_answers"), count_pairs("actual"), count_correct("actual")
    )
    return class_counts_df.groupBy(*VERSION_KEY_COLUMNS).agg(
        F.sum("n_answers").alias("n_answers"),
        F.sum("n").alias("n"),
        F.sum("n_correct").alias("n_correct"),
        try_divide(F.sum("n_correct"), F.sum("n")).alias("accuracy"),
        try_divide(F.max("n"), F.sum("n")).alias("majority_share"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each version's predictions by actual and predicted class, including zero counts."""
    class_names_df = read_table(spark, data_dir, "class_names")
    model_classes_df = class_names_df.groupBy("model_name").agg(
        collect_list(struct("class_index", "class_name")).alias("classes")
    )
    grouped = read_prediction_actual_pairs(spark, data_dir, CLASSIFICATION).groupBy(
        *VERSION_KEY_COLUMNS, "actual", "prediction"
    )
    valid_counts_df = join_class_names(
        grouped.count(), class_names_df, "actual", "left_semi"
    )
    valid_counts_df = join_class_names(
        valid_counts_df, class_names_df, "prediction", "left_semi"
    )
    # Only known classes remain, which bounds each version's map at n_classes ** 2 entries.
    cell_entry = struct(array("actual", "prediction"), "count")
    version_cells_df = valid_counts_df.groupBy(*VERSION_KEY_COLUMNS).agg(
        map_from_entries(collect_list(cell_entry)).alias("cells")
    )
    matrix_df = (
        version_cells_df.join(model_classes_df, "model_name")
        .selectExpr(
            *VERSION_KEY_COLUMNS,
            "cells",
            "classes",
            "inline(classes) AS (actual_index, actual_class)",
        )
        .selectExpr("*", "inline(classes) AS (predicted_index, predicted_class)")
        .selectExpr(
            *VERSION_KEY_COLUMNS,
            "actual_index",
            "predicted_index",
            "actual_class",
            "predicted_class",
            "coalesce(cells[array(double(actual_index), double(predicted_index))], 0L) AS n",
        )
    )
    n_actual = F.sum("n").over(Window.partitionBy(*VERSION_KEY_COLUMNS, "actual_index"))
    return matrix_df.withColumn("share_of_actual", try_divide("n", n_actual))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each version's mean confidence with its accuracy across ten confidence bins."""
    pairs_df = read_prediction_actual_pairs(
        spark, data_dir, CLASSIFICATION, _confidence()
    )
    bin_index = least(
        floor(CALIBRATION_BINS * col("confidence")), lit(CALIBRATION_BINS - 1)
    )
    return (
        pairs_df.where(col("confidence").between(0, 1))
        .groupBy(*VERSION_KEY_COLUMNS, bin_index.cast("int").alias("bin"))
        .agg(
            count_pairs("actual"),
            avg("confidence").alias("mean_confidence"),
            metric_accuracy("actual"),
        )
    )


def served_quality_gates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = MIN_ACCURACY,
) -> DataFrame:
    """Run the four release gates on each deployed version's logged predictions.

    Writes ``gate_report``. The row count gate passes only if every prediction has an outcome.
    """
    predictions_df = read_predictions_with_outcomes(
        spark, data_dir, CLASSIFICATION, "prediction"
    )
    decoded_df = join_class_names(
        predictions_df, read_table(spark, data_dir, "class_names"), "prediction"
    )
    counts_df = count_predictions(
        decoded_df, "actual", col("class_index").isNotNull(), VERSION_KEY_COLUMNS
    )
    gates_df = counts_df.select(
        *VERSION_KEY_COLUMNS, inline(build_release_gates(col("n_labelled"), threshold))
    )
    return Table(spark, f"{resolve_output_dir(spark, output_dir)}/gate_report").replace(
        gates_df
    )


def accuracy_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = MIN_ACCURACY,
) -> DataFrame:
    """Track each version's weekly and previous-week accuracy, and flag weeks below the threshold.

    Writes ``classifier_quality``. A rerun overwrites the weeks it has labelled predictions for.
    """
    pairs_df = read_prediction_actual_pairs(
        spark, data_dir, CLASSIFICATION, truncate_to_week("served_at")
    )
    weekly_df = compute_metric_drift(
        pairs_df, "actual", [*VERSION_KEY_COLUMNS, "week_start"], "accuracy", threshold
    )
    report_table = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/classifier_quality"
    )
    version_window = Window.partitionBy(*VERSION_KEY_COLUMNS).orderBy(
        unix_date("week_start")
    )
    previous_accuracy = (
        F.max("accuracy")
        .over(version_window.rangeBetween(-7, -7))
        .alias("previous_accuracy")
    )
    all_weeks_df = report_table.with_other_groups(
        weekly_df, *VERSION_KEY_COLUMNS, "week_start"
    )
    return report_table.replace(
        all_weeks_df.select(
            *weekly_df.drop("degraded").columns, previous_accuracy, "degraded"
        )
    )


def prediction_drift(
    spark: SparkSession, data_dir: str, max_psi: float = MAX_PSI
) -> DataFrame:
    """Flag weeks in which a version's predicted class distribution drifts from its first week.

    This requires no outcomes, so it can detect drift days before accuracy metrics do.
    """
    served_df = read_served_predictions(spark, data_dir, CLASSIFICATION).where(
        all_finite("prediction")
    )
    predictions_df = deduplicate_predictions(
        served_df, "prediction", truncate_to_week("served_at")
    )
    drift_df = compute_class_distribution_drift(
        predictions_df, VERSION_KEY_COLUMNS, "week_start", max_psi
    )
    return drift_df.withColumnRenamed("baseline_period", "baseline_week")


def retrain_triggers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = MIN_ACCURACY,
    trailing_days: int = 7,
) -> DataFrame:
    """Find the periods in which a version's trailing accuracy stayed below the threshold.

    Appends one row per period to ``retraining_requests``. Late-arriving outcomes can shift a
    period's boundaries, so a period that overlaps an existing request is skipped as a duplicate.
    """
    output_path = resolve_output_dir(spark, output_dir)
    pairs_df = read_prediction_actual_pairs(
        spark, data_dir, CLASSIFICATION, truncate_to_day("served_at").alias("day")
    )
    daily_counts_df = pairs_df.groupBy(*VERSION_KEY_COLUMNS, "day").agg(
        count_pairs("actual"), count_correct("actual")
    )
    periods_df = Table(spark, f"{output_path}/low_periods").replace(
        find_low_accuracy_periods(
            daily_counts_df, VERSION_KEY_COLUMNS, threshold, trailing_days
        )
    )
    requests_table = Table(spark, f"{output_path}/retraining_requests")
    new_requests_df = periods_df.select(
        *VERSION_KEY_COLUMNS, "first_day", "last_day", "lowest_accuracy"
    )
    if requests_table.exists():
        overlap_condition = expr(
            """new.model_name = old.model_name AND new.model_version = old.model_version
            AND new.first_day <= old.last_day AND old.first_day <= new.last_day"""
        )
        new_requests_df = new_requests_df.alias("new").join(
            requests_table.read().alias("old"), overlap_condition, "left_anti"
        )
    requests_table.append(new_requests_df)
    return periods_df
