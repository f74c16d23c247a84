"""Scoring and evaluation jobs for saved tumor models. These jobs do no training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from modelyard.datasets import TUMOR
from modelyard.functions.numbers import all_finite
from modelyard.model import BOOSTED, Model
from modelyard.operators.routing import map_version_batches
from modelyard.operators.rows import take_lowest_keys
from modelyard.operators.runs import get_eligible_runs
from modelyard.operators.scoring import (
    compute_boosting_curves,
    class_probability_columns,
    decode_class,
    lookup_model_version,
    score_with_saved_model,
)
from modelyard.plans.prepared import read_labelled_table, read_training_rows
from modelyard.session import create_local_dataframe, resolve_output_dir
from modelyard.sources.inputs import read_table
from modelyard.sources.model_store import ModelStore, open_store
from modelyard.sources.run_log import read_run_log
from modelyard.sources.tables import Table

# Default run ID for the spot check.
SPOT_CHECK_RUN_ID = "3c5783cbe54b142eee63dddcb46b63a8"

SCORES_SCHEMA = "sample_id bigint, run_id string, prediction int, predicted_class string, p0 double, p1 double"


def _score_samples(
    samples_df: DataFrame, model_store: ModelStore, run_id: str
) -> DataFrame:
    """Score samples with a run's model.

    If any feature is null or non-finite, all of that sample's features are set to null, even if no
    tree splits on the invalid one.
    """
    flagged_df = samples_df.withColumn("_sound", all_finite(*TUMOR.features))
    feature_exprs = (f"IF(_sound, {name}, NULL) AS {name}" for name in TUMOR.features)
    masked_df = flagged_df.selectExpr(TUMOR.key, TUMOR.label, *feature_exprs)
    return score_with_saved_model(masked_df, model_store, run_id=run_id)


def tumor_spot_check(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    run_id: str = SPOT_CHECK_RUN_ID,
    n_samples: int = 10,
) -> DataFrame:
    """Return labels and a run's predictions and probabilities for the lowest sample IDs."""
    samples_df = take_lowest_keys(
        read_labelled_table(spark, data_dir, TUMOR), TUMOR.key, n_samples
    )
    scored_df = _score_samples(samples_df, open_store(spark, data_dir, store), run_id)
    return scored_df.select(
        TUMOR.key, "label", "prediction", *class_probability_columns(TUMOR.n_classes)
    )


def tumor_score_best_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Score every sample with the saved tumor model whose tracked run has the highest accuracy.

    Writes ``scores``. If no saved tumor model has an eligible run, returns an empty DataFrame and
    writes nothing.
    """
    model_store = open_store(spark, data_dir, store)
    saved_run_ids_df = (
        model_store.rows().where(col("model_name") == TUMOR.model_name).select("run_id")
    )
    run_log_df = read_run_log(spark, data_dir, store).join(
        saved_run_ids_df, "run_id", "left_semi"
    )
    best_run = get_eligible_runs(run_log_df).orderBy(desc("accuracy"), "run_id").first()
    if best_run is None:
        return create_local_dataframe(spark, [], SCORES_SCHEMA)
    scored_df = _score_samples(
        read_labelled_table(spark, data_dir, TUMOR), model_store, best_run["run_id"]
    )
    decoded_df = decode_class(
        scored_df, read_table(spark, data_dir, "class_names"), TUMOR.model_name
    )
    scores_table = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/scores", SCORES_SCHEMA
    )
    return scores_table.replace(
        decoded_df.select("*", *class_probability_columns(TUMOR.n_classes))
    )


def tumor_boosting_curve(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute each saved boosted model's accuracy and log loss after every boosting iteration.

    Use the curves to choose the number of trees without retraining.
    """
    samples_df = read_training_rows(spark, data_dir, TUMOR)

    def compute_batch_curves(models: list[Model]) -> DataFrame:
        boosted_models = [model for model in models if model.algorithm == BOOSTED]
        curves_df = compute_boosting_curves(boosted_models, samples_df, TUMOR.label)
        return curves_df.select(
            lookup_model_version(boosted_models), "n_trees", "n", "accuracy", "log_loss"
        )

    return map_version_batches(
        open_store(spark, data_dir, store), TUMOR.model_name, compute_batch_curves
    )
