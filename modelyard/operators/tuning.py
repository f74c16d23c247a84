"""Hyperparameter grid search on a single holdout set, with every fit logged as a run."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    lit,
    min_by,
    nullif,
    struct,
)

from modelyard.datasets import Dataset
from modelyard.functions.metrics import count_correct, metric_mae, metric_mse, metric_r2
from modelyard.functions.numbers import parse_finite_double
from modelyard.functions.sql_text import array_sql, double_literal
from modelyard.model import Model
from modelyard.operators.features import compute_data_fingerprint
from modelyard.operators.learners import Learner, Params
from modelyard.operators.publishing import with_dataset_metadata
from modelyard.operators.runs import build_runs_table
from modelyard.operators.scoring import predict_per_model
from modelyard.operators.split import Split
from modelyard.operators.trees import training_set
from modelyard.sources.run_log import FINISHED, Run, RunLog


class GridPoint(NamedTuple):
    estimators: int
    max_depth: int
    learning_rate: float


# Default hyperparameter grid.
ESTIMATORS = (32, 128)
MAX_DEPTHS = (3, 7)
LEARNING_RATES = (0.1, 1.0)


def make_grid(
    estimators: Sequence[int],
    max_depths: Sequence[int],
    learning_rates: Sequence[float],
) -> list[GridPoint]:
    """Return all combinations, learning rate varying fastest. ``run_seq`` is the 1-based position."""
    return [
        GridPoint(*values) for values in product(estimators, max_depths, learning_rates)
    ]


def with_grid_position(runs_df: DataFrame, grid: Sequence[GridPoint]) -> DataFrame:
    """Add ``run_seq``, the grid position that numerically matches a run's parameters, or null."""
    grid_sql = array_sql(array_sql(map(double_literal, point)) for point in grid)
    run_params = array(*map(parse_finite_double, GridPoint._fields))
    return runs_df.withColumn(
        "run_seq", nullif(array_position(expr(grid_sql), run_params), lit(0))
    )


def count_correct_predictions(
    models: Sequence[Model], test_df: DataFrame, label: str
) -> list[int]:
    """Count each classifier's correct predictions in a single pass."""
    scored_df = predict_per_model(models, test_df, label)
    counts = dict(
        scored_df.groupBy(col("model_number")).agg(count_correct(label)).collect()
    )
    return [counts.get(model_index, 0) for model_index in range(len(models))]


def compute_holdout_metrics(n_correct: int, split: Split) -> dict[str, float]:
    sizes = {"n_train": split.n_train, "n_test": split.n_test}
    return {"accuracy": n_correct / split.n_test, "n_correct": n_correct, **sizes}


def _evaluate(
    models: Sequence[Model], split: Split, dataset: Dataset
) -> list[dict[str, float]]:
    label = dataset.label
    if dataset.n_classes:
        return [
            compute_holdout_metrics(n, split)
            for n in count_correct_predictions(models, split.test, label)
        ]
    grouped = predict_per_model(models, split.test, label).groupBy("model_number")
    metrics_table = grouped.agg(
        metric_mse(label), metric_mae(label), metric_r2(label)
    ).toArrow()
    model_metrics = (
        metrics_table.sort_by("model_number").drop_columns("model_number").to_pylist()
    )
    return [
        metrics | {"n_train": split.n_train, "n_test": split.n_test}
        for metrics in model_metrics
    ]


def build_param_maps(
    learner: Learner, search_space: Mapping[str, Sequence[str | float]]
) -> list[Params]:
    """Return the Cartesian product of the parameter values, the last parameter varying fastest."""
    typed_values = (
        [learner.value_of(name, value) for value in values]
        for name, values in search_space.items()
    )
    return [dict(zip(search_space, values)) for values in product(*typed_values)]


def grid_search(
    split: Split,
    dataset: Dataset,
    learner: Learner,
    grid: Sequence[Params],
    log: RunLog,
    trials: Sequence[str] | None = None,
) -> list[Run]:
    """Fit a model per parameter map on the training set, and log its metrics on the test set.

    Runs are logged as soon as the learner finishes them. On error, the remaining runs are marked
    as failed. If ``trials`` is given, each run is tagged with the corresponding trial ID.
    """
    if learner.classifies != bool(dataset.n_classes):
        raise ValueError(f"The learner {learner.name!r} can't predict {dataset.label}.")
    if not grid:
        return []
    train_set = training_set(split.train, dataset, split.n_train)
    settings = [learner.configured(params) for params in grid]
    tags = [{"trial": trial} for trial in trials] if trials else [{}] * len(grid)
    runs = [
        Run({"algorithm": learner.name, **params, **tag})
        for params, tag in zip(grid, tags)
    ]
    log.start(runs)
    fitted_indices = set()
    try:
        for models in learner.fit_multiple(train_set, settings):
            for index, metrics in zip(
                models, _evaluate(list(models.values()), split, dataset)
            ):
                model = replace(
                    with_dataset_metadata(models[index], dataset),
                    model_name=dataset.model_name,
                )
                runs[index] = replace(runs[index], model=model, metrics=metrics)
            fitted_indices.update(models)
            log.finish(runs[index] for index in models)
    except Exception:
        log.fail(run for index, run in enumerate(runs) if index not in fitted_indices)
        raise
    return runs


def resume_search(
    split: Split,
    dataset: Dataset,
    learner: Learner,
    grid: Sequence[Params],
    log: RunLog,
) -> list[Run]:
    """Run ``grid_search`` for the parameter maps that have no finished run in the experiment.

    A run matches a parameter map if it used the same learner, settings, columns and split data.
    The runs for all parameter maps are then read back from the log, without their models.
    """
    search_key = (
        f"{learner.name} {dataset.fields} {compute_data_fingerprint(split.rows)}"
    )
    trials = [
        hashlib.md5(f"{search_key} {learner.configured(p)}".encode()).hexdigest()
        for p in grid
    ]

    def load_finished_runs() -> dict[str, Run]:
        runs_df = build_runs_table(log.entries()).withColumn(
            "trial", col("params.trial")
        )
        runs_df = runs_df.where((col("status") == FINISHED) & col("trial").isin(trials))
        run = struct("params", "metrics", "run_id")
        earliest_runs_df = runs_df.groupBy("trial").agg(
            min_by(run, struct("started_at", "run_id"))
        )
        return {trial: Run(**run.asDict()) for trial, run in earliest_runs_df.collect()}

    finished_runs = load_finished_runs() if log.table.exists() else {}
    pending_trials = {
        trial: params
        for trial, params in zip(trials, grid)
        if trial not in finished_runs
    }
    if pending_trials:
        grid_search(
            split,
            dataset,
            learner,
            list(pending_trials.values()),
            log,
            list(pending_trials),
        )
        finished_runs = load_finished_runs()
    return [finished_runs[trial] for trial in trials]
