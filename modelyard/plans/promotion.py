"""Idempotent model promotion: record one retraining decision per batch of new data."""

import hashlib
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.datasets import Dataset
from modelyard.functions.versions import Version, next_minor_version
from modelyard.operators.features import compute_data_fingerprint
from modelyard.operators.retraining import retrain_and_compare
from modelyard.session import cached
from modelyard.sources.inputs import table_path
from modelyard.sources.model_store import ModelStore, save_model, utc_now
from modelyard.sources.tables import Table

DECISION_SCHEMA = (
    "run_id string, model_name string, decided_at timestamp_ntz, current_version string, "
    "n_fresh bigint, quality double, retrained boolean, current_score double, "
    "candidate_score double, promoted boolean, next_version string"
)


def get_or_create_promotion_decision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    dataset: Dataset,
    new_data_df: DataFrame,
    threshold: float,
    version: str | None,
    settings: Any = None,
) -> DataFrame:
    """Evaluate a model version (default: latest) on new data and return the recorded decision.

    A winning candidate is saved in ``output_dir`` under the next available minor version. The
    decision's run ID is derived from the data fingerprint, so a rerun returns the existing
    decision. If the job failed between saving the model and recording the decision, the rerun
    ignores that saved candidate when resolving versions and therefore reuses its version number.
    """
    model_name = dataset.model_name
    model_store = ModelStore(spark, output_dir, table_path(data_dir, "saved_models"))
    decisions_table = Table(spark, f"{output_dir}/decisions", DECISION_SCHEMA)
    with cached(new_data_df.select(dataset.key, *dataset.fields)) as cached_df:
        idempotency_key = (
            f"{model_name} {version} {threshold} {compute_data_fingerprint(cached_df)}"
        )
        run_id = hashlib.sha256(idempotency_key.encode()).hexdigest()[:32]
        matches_run_id = col("run_id") == run_id
        if (
            decisions_table.exists()
            and not decisions_table.read().where(matches_run_id).isEmpty()
        ):
            return decisions_table.read().where(matches_run_id)
        other_versions = [
            saved_version
            for saved_version, saved_run_id in model_store.run_ids(model_name).items()
            if saved_run_id != run_id
        ]
        current_model = model_store.load(
            model_name, version or max(other_versions, key=Version.parse, default=None)
        )
        result = retrain_and_compare(
            current_model, cached_df, dataset, threshold, settings
        )

    next_version = current_model.model_version
    if result.candidate_wins:
        next_version = next_minor_version(current_model.model_version, other_versions)
        save_model(
            replace(result.candidate, run_id=run_id),
            model_store,
            model_name,
            next_version,
        )
    decision = {
        "run_id": run_id,
        "model_name": model_name,
        "decided_at": utc_now(),
        "current_version": current_model.model_version,
        "n_fresh": result.n_fresh,
        "quality": result.quality,
        "retrained": result.retrained,
        "current_score": result.current_score,
        "candidate_score": result.candidate_score,
        "promoted": result.candidate_wins,
        "next_version": next_version,
    }
    decisions_table.append_records([decision])
    return decisions_table.read().where(matches_run_id)
