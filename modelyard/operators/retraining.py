"""Retrain a model when its quality drops, and promote the candidate only if it is better."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row

from modelyard.datasets import Dataset
from modelyard.functions.metrics import accuracy_counts, label_varies, regression_errors
from modelyard.model import LINEAR, Model
from modelyard.operators.learners import LEARNERS
from modelyard.operators.publishing import with_dataset_metadata
from modelyard.operators.scoring import predict_per_model
from modelyard.operators.split import Split, train_test_split
from modelyard.operators.trees import training_set


@dataclass(frozen=True)
class ModelComparison:
    """The current model's quality on fresh data and, if retrained, its comparison to a candidate.

    ``quality`` is R-squared for a linear model and accuracy for a classifier. The two scores are
    computed on the test set of ``split``, and are mean squared errors or accuracies respectively.
    """

    n_fresh: int
    quality: float | None
    retrained: bool = False
    current_score: float | None = None
    candidate_score: float | None = None
    candidate_wins: bool = False
    candidate: Model | None = None
    split: Split | None = None


def retrain_and_compare(
    current_model: Model,
    fresh_df: DataFrame,
    dataset: Dataset,
    threshold: float,
    settings: Any = None,
) -> ModelComparison:
    """Evaluate ``current_model`` on valid, cached rows, and retrain if it is below ``threshold``."""
    metrics = _measure([current_model], fresh_df, dataset.label).get(0)
    if metrics is None:
        return ModelComparison(0, None)
    if current_model.algorithm == LINEAR:
        quality = metrics["r2"] if metrics["label_varies"] else None
    else:
        quality = metrics["accuracy"]
    if quality is None or quality >= threshold:
        return ModelComparison(metrics["n"], quality)
    return evaluate_challenger(current_model, fresh_df, dataset, quality, settings)


def evaluate_challenger(
    current_model: Model,
    fresh_df: DataFrame,
    dataset: Dataset,
    quality: float,
    settings: Any = None,
) -> ModelComparison:
    """Fit a candidate with the same algorithm and features, and evaluate both on one holdout set.

    The candidate uses ``settings`` if their type matches the learner (for example, ``Forest``),
    and the current model's settings otherwise.
    """
    split = train_test_split(fresh_df, dataset.key)
    learner = LEARNERS[current_model.algorithm]
    is_linear = current_model.algorithm == LINEAR
    candidate = None
    if not isinstance(settings, learner.settings):
        settings = learner.settings_of(current_model)
    if split.n_train > 0:
        train_set = training_set(
            split.train, dataset, split.n_train, current_model.feature_names
        )
        candidate = with_dataset_metadata(learner.fit(train_set, settings), dataset)
    metrics = _measure(
        [current_model, candidate] if candidate else [current_model],
        split.test,
        dataset.label,
    )
    scores = {
        model_index: row["mse" if is_linear else "accuracy"]
        for model_index, row in metrics.items()
    }
    old_score, new_score = scores[0], scores.get(1)
    is_better = new_score is not None and (
        new_score < old_score if is_linear else new_score > old_score
    )
    return ModelComparison(
        split.n_train + split.n_test,
        quality,
        True,
        old_score,
        new_score,
        is_better,
        candidate,
        split,
    )


def _measure(models: Sequence[Model], df: DataFrame, label: str) -> dict[int, Row]:
    if models[0].algorithm == LINEAR:
        metric_exprs = [*regression_errors(label), label_varies(label)]
    else:
        metric_exprs = accuracy_counts(label)
    metrics_df = (
        predict_per_model(models, df, label).groupBy("model_number").agg(*metric_exprs)
    )
    return {row["model_number"]: row for row in metrics_df.collect()}
