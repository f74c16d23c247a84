"""Hyperparameter tuning for any learner on any labelled table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from modelyard.datasets import HOUSING, TUMOR, WINE, Dataset
from modelyard.model import FOREST
from modelyard.operators.features import infer_features_and_label
from modelyard.operators.learners import get_learner
from modelyard.operators.runs import LOWER_IS_BETTER
from modelyard.operators.split import train_test_split
from modelyard.operators.tuning import build_param_maps, resume_search
from modelyard.plans.prepared import read_training_rows
from modelyard.session import (
    checkpoint_dataframe,
    create_local_dataframe,
    resolve_output_dir,
)
from modelyard.sources.inputs import load_dataset, table_path
from modelyard.sources.run_log import RunLog


@dataclass(frozen=True)
class TrainingTable:
    """One of the three built-in training tables, or a custom table with a ``key`` and ``label``.

    For a custom table, ``features`` defaults to all remaining columns, and the label is treated as
    a regression target unless ``n_classes`` is set.
    """

    table: str = WINE.table
    key: str | None = None
    label: str | None = None
    features: Sequence[str] = ()
    n_classes: int | None = None

    def dataset(self, spark: SparkSession, data_dir: str) -> Dataset:
        builtin_dataset = {
            dataset.table: dataset for dataset in (HOUSING, TUMOR, WINE)
        }.get(self.table)
        if builtin_dataset and not (self.key or self.label):
            return builtin_dataset.with_features(
                self.features or builtin_dataset.features
            )
        if not (self.key and self.label):
            raise ValueError(f"The table {self.table!r} needs both a key and a label.")
        df = load_dataset(
            spark, table_path(data_dir, self.table), self.key, (), self.label
        )
        features = tuple(
            self.features or infer_features_and_label(df, self.key, self.label)[0]
        )
        return Dataset(
            self.table, self.table, self.key, features, self.label, self.n_classes, True
        )


def sweep_any_estimator(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: TrainingTable = TrainingTable(),
    learner: str = FOREST,
    grid: Sequence[str] = ("estimators=32,128", "max_depth=3,7"),
    metric: str | None = None,
    experiment: str | None = None,
) -> DataFrame:
    """Run a grid search for a learner on a single holdout split and flag the best run.

    ``learner`` is 'linear', 'forest', 'boosted' or 'boosted_first_order'. ``grid`` lists the values
    to try for each tuned parameter, with the last parameter varying fastest. ``metric`` is
    'accuracy' for classification, or 'mse', 'mae' or 'r2' for regression; ties go to the first run.
    Runs are logged to ``tracking_log`` and their models saved to ``models``. A restart fits only
    the parameter combinations that have no finished run.
    """
    dataset = source.dataset(spark, data_dir)
    selected_learner = get_learner(learner)
    supported_metrics = ("accuracy",) if dataset.n_classes else ("mse", "mae", "r2")
    metric = metric or supported_metrics[0]
    if metric not in supported_metrics:
        raise ValueError(
            f"{dataset.table} is judged by {' or '.join(supported_metrics)}, not by {metric!r}."
        )
    param_grid = {
        name: values.split(",")
        for name, _, values in (spec.partition("=") for spec in grid)
    }
    param_maps = build_param_maps(selected_learner, param_grid)
    split = train_test_split(
        checkpoint_dataframe(read_training_rows(spark, data_dir, dataset)), dataset.key
    )
    output_path = resolve_output_dir(spark, output_dir)
    run_log = RunLog(spark, output_path, experiment or f"{dataset.model_name}_sweep")
    runs = resume_search(split, dataset, selected_learner, param_maps, run_log)

    sign = 1 if metric in LOWER_IS_BETTER else -1
    runs_with_metric = (run for run in runs if run.metrics[metric] is not None)
    best_run = min(
        runs_with_metric, key=lambda run: sign * run.metrics[metric], default=None
    )
    count_columns = (
        ("n_train", "n_test", "n_correct")
        if dataset.n_classes
        else ("n_train", "n_test")
    )
    records = (
        {
            "run_seq": run_seq,
            "run_id": run.run_id,
            "is_best": run is best_run,
            **params,
            **run.metrics,
        }
        | {name: int(run.metrics[name]) for name in count_columns}
        for run_seq, (params, run) in enumerate(zip(param_maps, runs), 1)
    )
    column_defs = [
        *(
            f"{name} {'int' if isinstance(value, int) else 'double'}"
            for name, value in param_maps[0].items()
        ),
        *(f"{name} bigint" for name in count_columns),
        *(f"{name} double" for name in supported_metrics),
    ]
    schema = f"run_seq int, run_id string, {', '.join(column_defs)}, is_best boolean"
    return create_local_dataframe(spark, records, schema)
