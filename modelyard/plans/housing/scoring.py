"""Batch scoring and evaluation of saved price models. These jobs do no training."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from modelyard.datasets import HOUSING
from modelyard.functions.metrics import regression_errors
from modelyard.functions.versions import INITIAL_VERSION, version_sort_key
from modelyard.model import Model
from modelyard.operators.features import is_valid_training_row
from modelyard.operators.routing import map_version_batches
from modelyard.operators.rows import deduplicate, top_k_per_group
from modelyard.operators.scoring import (
    lookup_model_version,
    predict,
    predict_per_model,
    score_with_saved_model,
)
from modelyard.plans.prepared import read_labelled_table, read_monthly_blocks
from modelyard.session import resolve_output_dir
from modelyard.sources.model_store import open_store
from modelyard.sources.tables import Table


def housing_score_saved_version(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
    name: str = HOUSING.model_name,
    version: str = INITIAL_VERSION,
) -> DataFrame:
    """Load a price model by name and version, and score every distinct block.

    Writes ``predictions``. Blocks with a missing or non-finite feature get a null prediction.
    """
    blocks_df = read_labelled_table(spark, data_dir, HOUSING)
    scored_df = score_with_saved_model(
        blocks_df, open_store(spark, data_dir, store), name, version
    )
    predictions_df = deduplicate(
        scored_df.select(HOUSING.key, "model_version", "prediction"), HOUSING.key
    )
    return Table(spark, f"{resolve_output_dir(spark, output_dir)}/predictions").replace(
        predictions_df
    )


def housing_worst_errors(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    version: str = INITIAL_VERSION,
    per_district: int = 10,
) -> DataFrame:
    """Return the blocks with the largest absolute error in each district for a saved model."""
    model = open_store(spark, data_dir, store).load(HOUSING.model_name, version)
    scored_df = predict(
        model,
        read_labelled_table(spark, data_dir, HOUSING).where(
            is_valid_training_row(HOUSING)
        ),
    )
    errors_df = deduplicate(
        scored_df.select(HOUSING.key, "district", HOUSING.label, "prediction"),
        HOUSING.key,
    ).withColumn("abs_error", F.abs(col("prediction") - col(HOUSING.label)))
    top_errors_df = top_k_per_group(
        errors_df, ["district"], [desc("abs_error"), HOUSING.key], per_district
    )
    return top_errors_df.select(
        HOUSING.key, "district", "place", HOUSING.label, "prediction", "abs_error"
    )


def housing_compare_saved_versions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Evaluate every saved version on each month of blocks, and rank the versions by monthly MSE.

    Versions are scored in batches of hundreds per pass over the data. Ties go to the newer version.
    """
    blocks_df = read_monthly_blocks(spark, data_dir)

    def evaluate_batch(models: list[Model]) -> DataFrame:
        scored_df = predict_per_model(models, blocks_df, "month_start", HOUSING.label)
        grouped = scored_df.groupBy("month_start", "model_number")
        metrics_df = grouped.agg(*regression_errors(HOUSING.label))
        return metrics_df.select(
            lookup_model_version(models), "month_start", "n", "mae", "mse", "r2"
        )

    metrics_df = map_version_batches(
        open_store(spark, data_dir, store), HOUSING.model_name, evaluate_batch
    )
    version_desc = version_sort_key("model_version").desc()
    rank_window = Window.partitionBy("month_start").orderBy("mse", version_desc)
    return metrics_df.withColumn("place", row_number().over(rank_window))
