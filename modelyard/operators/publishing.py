"""Publish models under the version assigned by the versioning policy.

MAJOR is bumped when the algorithm, ordered features or target differ from the highest existing
version. Otherwise MINOR is bumped when the training data, hyperparameters or preprocessing differ.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lit,
    max_by,
    size,
    sort_array,
    struct,
)

from modelyard.datasets import Dataset
from modelyard.functions.versions import (
    INITIAL_VERSION,
    next_major_version,
    next_minor_version,
    version_sort_key,
)
from modelyard.model import Model
from modelyard.operators.features import compute_data_fingerprint
from modelyard.sources.model_store import SAVE_NUMBER_SQL, ModelStore

FIRST = "first"
MAJOR = "major"
MINOR = "minor"
NONE = "none"

PREPROCESSING = "distinct rows with finite features and a usable label"


class PublishResult(NamedTuple):
    """The result of ``publish``. ``model`` is the saved model, or the existing one if unchanged."""

    previous_version: str | None
    bump: str
    model: Model


def get_dataset_metadata(dataset: Dataset) -> dict[str, str]:
    """Return the descriptive metadata stored with models trained on ``dataset``."""
    classifier_purpose = (
        f"Tells the {dataset.n_classes} {dataset.model_name} classes apart"
    )
    purpose = classifier_purpose if dataset.n_classes else f"Predicts {dataset.label}"
    description = f"{purpose} by {len(dataset.features)} features."
    return {
        "dataset": dataset.table,
        "description": description,
        "target": dataset.label,
    }


def with_dataset_metadata(model: Model, dataset: Dataset) -> Model:
    return model.with_details(
        **get_dataset_metadata(dataset.with_features(model.feature_names))
    )


def with_provenance(model: Model, dataset: Dataset, train_df: DataFrame) -> Model:
    """Add the provenance the versioning policy compares. ``train_df`` must be deduplicated."""
    fingerprint = compute_data_fingerprint(
        train_df.select(dataset.key, *model.feature_names, dataset.label)
    )
    return with_dataset_metadata(model, dataset).with_details(
        data=fingerprint, preprocessing=PREPROCESSING
    )


def _model_signature(model: Model, default_target: str | None) -> tuple:
    return (
        model.algorithm,
        model.feature_names,
        model.details.get("target", default_target),
    )


def _training_signature(model: Model) -> tuple:
    n_trees = len(model.nodes["tree"].unique())
    return n_trees, *map(model.details.get, ("data", "params", "preprocessing"))


def _find_existing_publication(
    occasion: str, model: Model, store: ModelStore, name: str
) -> PublishResult | None:
    has_same_data = col("details.data") == model.details["data"]
    existing = store.find(
        name, also=has_same_data & (col("details.occasion") == occasion)
    )
    if existing is None or _determine_version_bump(existing, model) != NONE:
        return None
    return PublishResult(
        existing.details["previous"] or None, existing.details["bump"], existing
    )


def _determine_version_bump(current_model: Model | None, model: Model) -> str:
    if current_model is None:
        return FIRST
    if _model_signature(current_model, model.details["target"]) != _model_signature(
        model, None
    ):
        return MAJOR
    return (
        MINOR
        if _training_signature(current_model) != _training_signature(model)
        else NONE
    )


def publish(
    model: Model, store: ModelStore, name: str, occasion: str | None = None
) -> PublishResult:
    """Save a model from ``with_provenance`` under the next version, unless it is unchanged.

    Concurrent publishers use optimistic concurrency control. Each claims the successor of the
    highest version it has read and retries on conflict, so the version history stays linear.

    A version saved without provenance is assumed to have the same target and different training
    data. ``occasion`` is an idempotency key: retrying an interrupted call with the same key
    returns the original result.
    """
    conflicted_versions = set()
    while True:
        # Order matters: a duplicate call that publishes in between is either found or wins the claim.
        current_model = store.find(name)
        if occasion and (
            existing := _find_existing_publication(occasion, model, store, name)
        ):
            return existing
        previous_version = current_model and current_model.model_version
        bump = _determine_version_bump(current_model, model)
        if bump == NONE:
            return PublishResult(previous_version, NONE, current_model)
        if previous_version in conflicted_versions:
            raise OSError(
                f"The successor of {name} {previous_version} is taken, but can't be read."
            )
        bump_version = next_major_version if bump == MAJOR else next_minor_version
        version = (
            bump_version(previous_version) if previous_version else INITIAL_VERSION
        )
        annotated_model = model.with_details(
            previous=previous_version or "", bump=bump, occasion=occasion or ""
        )
        if saved_model := store.claim(
            replace(annotated_model, model_name=name, model_version=version),
            previous_version,
        ):
            return PublishResult(previous_version, bump, saved_model)
        conflicted_versions.add(previous_version)


def describe_versions(
    saves_df: DataFrame, class_names_df: DataFrame, environment: str
) -> DataFrame:
    """Return one row per model name and version, from its latest save. Tree nodes are not read."""
    metadata = expr(
        f"struct({SAVE_NUMBER_SQL}, algorithm, feature_names, details['dataset'] AS dataset, "
        "details['description'] AS description)"
    )
    versions_df = (
        saves_df.where(col("model_version").isNotNull())
        .groupBy("model_name", "model_version")
        .agg(F.max(metadata).alias("last"))
    )
    highest_version = max_by("model_version", version_sort_key("model_version")).alias(
        "highest"
    )
    sorted_classes = sort_array(collect_list(struct("class_index", "class_name")))[
        "class_name"
    ]
    classes_df = class_names_df.groupBy("model_name").agg(
        array_join(sorted_classes, ",").alias("class_list")
    )
    per_model_df = (
        versions_df.groupBy("model_name")
        .agg(highest_version)
        .join(classes_df, "model_name", "left")
    )
    return versions_df.join(per_model_df, "model_name").select(
        "model_name",
        "model_version",
        lit(environment).alias("environment"),
        col("last.algorithm").alias("model_type"),
        size("last.feature_names").alias("features_count"),
        array_join("last.feature_names", ",").alias("feature_list"),
        "class_list",
        "last.dataset",
        "last.description",
        (col("model_version") == col("highest")).alias("is_current"),
    )
