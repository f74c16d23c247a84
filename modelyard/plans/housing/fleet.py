"""Training and scoring of per-district price models, versioned weekly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    date_add,
    expr,
    format_string,
    lit,
)

from modelyard.datasets import HOUSING
from modelyard.functions.periods import truncate_to_week
from modelyard.model import LINEAR
from modelyard.operators.features import select_valid_rows
from modelyard.operators.fleet import resolve_versions_as_of, predict_with_linear_models
from modelyard.operators.least_squares import fit_expanding_windows
from modelyard.operators.publishing import get_dataset_metadata
from modelyard.operators.rows import deduplicate
from modelyard.plans.housing.training import MIN_FIT_ROWS, district_model_name
from modelyard.plans.prepared import read_labelled_table
from modelyard.session import cached, resolve_output_dir
from modelyard.sources.model_store import ModelStore, open_store
from modelyard.sources.tables import Table


def _model_name_column() -> Column:
    return concat(lit(district_model_name("")), "district").alias("model_name")


def _get_district_models(store: ModelStore) -> DataFrame:
    return store.catalogue(col("model_name").startswith(district_model_name("")))


def train_district_models(
    blocks_df: DataFrame, store: ModelStore, min_blocks: int = MIN_FIT_ROWS
) -> None:
    """Save a version of 'housing/<district>' for each week in which the district has valid blocks.

    Each version is fitted on an expanding window of the district's blocks up to the end of that
    week, and is timestamped with the week's end. Windows with fewer than ``min_blocks`` blocks are
    skipped, as are versions already in the store with the same training data.
    """
    eligible_df = blocks_df.where(
        col("district").isNotNull() & col("recorded_at").isNotNull()
    )
    with cached(
        select_valid_rows(
            eligible_df, HOUSING, "district", truncate_to_week("recorded_at")
        )
    ) as valid_df:
        fits_df = fit_expanding_windows(
            valid_df, HOUSING.fields, "district", "week_start", min_blocks
        )
    metadata = get_dataset_metadata(HOUSING) | {
        "data": col("data"),
        "n_fitted": expr("string(n_fitted)"),
    }
    models_df = fits_df.select(
        _model_name_column(),
        format_string("v1.%d", "number").alias("model_version"),
        date_add("week_start", 7).cast("timestamp_ntz").alias("saved_at"),
        lit(LINEAR).alias("algorithm"),
        lit(list(HOUSING.features)).alias("feature_names"),
        "intercept",
        "coefficients",
        create_map(*(lit(item) for entry in metadata.items() for item in entry)).alias(
            "details"
        ),
        "data",
    )
    existing_df = _get_district_models(store).select(
        "model_name", "model_version", "saved_at", "details.data"
    )
    with cached(
        models_df.join(existing_df, existing_df.columns, "left_anti").drop("data")
    ) as new_models_df:
        if new_models_df.count():
            store.save_table(new_models_df)


def housing_score_model_fleet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Score each block with its district's point-in-time model version, for any number of models.

    Each block uses the latest version from a week earlier than its own. If ``store`` is set, models
    are loaded from it and training is skipped; otherwise the weekly versions are first fitted and
    saved to ``models``. Writes ``predictions``. Blocks with no district, date or matching version
    get nulls, and blocks with a missing or non-finite feature get a null prediction.
    """
    output_path = resolve_output_dir(spark, output_dir)
    blocks_df = read_labelled_table(spark, data_dir, HOUSING)
    if store is None:
        train_district_models(blocks_df, ModelStore(spark, output_path))
    models_df = _get_district_models(open_store(spark, data_dir, store or output_path))
    models_df = models_df.withColumn("n_fitted", col("details.n_fitted").cast("bigint"))
    week_start = (
        truncate_to_week("recorded_at").cast("timestamp_ntz").alias("week_start")
    )
    features_df = blocks_df.select(
        HOUSING.key, "district", _model_name_column(), week_start, *HOUSING.features
    )
    versions_df = resolve_versions_as_of(features_df, models_df, "week_start")
    metadata_cols = ["used_version", "n_fitted"]
    scored_df = predict_with_linear_models(
        features_df,
        versions_df,
        HOUSING.features,
        ["model_name", "week_start"],
        metadata_cols,
    )
    predictions_df = scored_df.select(
        HOUSING.key, "district", *metadata_cols, "prediction"
    )
    return Table(spark, f"{output_path}/predictions").replace(
        deduplicate(predictions_df, HOUSING.key)
    )
