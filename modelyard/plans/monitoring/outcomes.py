"""Jobs that join logged predictions to delayed ground-truth outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from modelyard.functions.numbers import finite_or_null
from modelyard.functions.periods import microseconds_between, truncate_to_week
from modelyard.operators.labels import get_latest_reports
from modelyard.operators.ordered import compute_exact_median
from modelyard.operators.rows import deduplicate
from modelyard.plans.prepared import (
    PREDICTION_KEY_COLUMNS,
    REGRESSION,
    read_outcome_reports,
    read_prediction_actual_pairs,
    read_served_predictions,
)
from modelyard.session import resolve_output_dir
from modelyard.sources.tables import Table

MICROSECONDS_PER_HOUR = 3_600_000_000

LABELLED_SCHEMA = (
    "record_id bigint, model_name string, model_version string, prediction double, "
    "actual double, reported_at timestamp_ntz, corrected boolean, state string"
)


def predictions_attach_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each logged prediction to the latest outcome for its record.

    Writes ``labelled_predictions``, merging with the output of previous runs. Matched rows go to
    the ``state=labelled`` partition. Unmatched predictions and outcomes are retained in separate
    partitions, so either side can arrive in a later run.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/labelled_predictions"
    table = Table(spark, path, LABELLED_SCHEMA)
    predictions_df = read_served_predictions(spark, data_dir, None).select(
        *PREDICTION_KEY_COLUMNS, finite_or_null("prediction")
    )
    reports_df = read_outcome_reports(spark, data_dir)
    if table.exists():
        existing_df = table.read()
        predictions_df = predictions_df.unionByName(
            existing_df.where("state != 'no_answer'").select(predictions_df.columns)
        )
        reports_df = reports_df.unionByName(
            existing_df.where("state != 'no_outcome'").select(
                *reports_df.columns, "corrected"
            ),
            allowMissingColumns=True,
        )
    outcomes_df = get_latest_reports(reports_df, "record_id", "actual")
    state_sql = """CASE
        WHEN model_name IS NULL THEN 'no_answer'
        WHEN actual IS NULL THEN 'no_outcome'
        ELSE 'labelled'
    END"""
    merged_df = deduplicate(predictions_df, *PREDICTION_KEY_COLUMNS).join(
        outcomes_df, "record_id", "full"
    )
    written_df = table.replace(
        merged_df.withColumn("state", expr(state_sql)), partition_by=["state"]
    )
    return written_df.where("state = 'labelled'").drop("state")


def outcome_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outcome coverage and reporting delay per model and week.

    Coverage indicates which weekly metrics are reliable. The median delay is exact.
    """
    first_served_df = (
        read_served_predictions(spark, data_dir, None)
        .groupBy("model_name", "record_id")
        .agg(F.min("served_at").alias("served_at"))
    )
    first_reported_df = (
        read_outcome_reports(spark, data_dir)
        .groupBy("record_id")
        .agg(F.min("reported_at").alias("reported_at"))
    )
    delays_df = first_served_df.join(first_reported_df, "record_id", "left").select(
        "model_name",
        truncate_to_week("served_at"),
        microseconds_between("served_at", "reported_at").alias("delay"),
    )
    return compute_exact_median(
        delays_df, ["model_name", "week_start"], "delay"
    ).selectExpr(
        "model_name",
        "week_start",
        "n_rows AS n_records",
        "n_values AS n_covered",
        "n_values / n_rows AS coverage",
        f"median / {MICROSECONDS_PER_HOUR} AS median_delay_hours",
        f"maximum / {MICROSECONDS_PER_HOUR} AS max_delay_hours",
    )


def shadow_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of versions of a model on only the records that both scored.

    Uses squared error for regression and zero-one loss otherwise. The self-join fan-out is bounded
    because each record has a single prediction from each version that was live at the time.
    """
    is_regression = (col("task") == REGRESSION).alias("is_regression")
    loss_sql = (
        "IF(is_regression, pow(prediction - actual, 2), double(prediction != actual))"
    )
    losses_df = read_prediction_actual_pairs(
        spark, data_dir, None, is_regression
    ).selectExpr(*PREDICTION_KEY_COLUMNS, "prediction", f"{loss_sql} AS loss")
    joined_df = losses_df.alias("a").join(
        losses_df.alias("b"), ["model_name", "record_id"]
    )
    return (
        joined_df.where("a.model_version < b.model_version")
        .groupBy(
            "model_name",
            col("a.model_version").alias("version_a"),
            col("b.model_version").alias("version_b"),
        )
        .agg(
            count("*").alias("n"),
            avg("a.loss").alias("loss_a"),
            avg("b.loss").alias("loss_b"),
            expr("count_if(a.loss < b.loss) AS n_a_better"),
            expr("count_if(b.loss < a.loss) AS n_b_better"),
            expr("count_if(a.prediction != b.prediction) AS n_differ"),
        )
    )
