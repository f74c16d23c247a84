"""Training and tuning jobs for the tumor model. All share one deterministic holdout split."""

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from modelyard.datasets import TUMOR
from modelyard.functions.histogram_trees import Boosting
from modelyard.functions.versions import INITIAL_VERSION, next_major_version
from modelyard.model import BOOSTED
from modelyard.operators.boosting import AUDIT_SCHEMA, fit_boosted
from modelyard.operators.learners import LEARNERS
from modelyard.operators.profile import sketch_features
from modelyard.operators.publishing import with_dataset_metadata
from modelyard.operators.scoring import (
    predicted_classes_array,
    class_probability_columns,
    predict_proba,
    score_with_saved_model,
)
from modelyard.operators.split import train_test_split
from modelyard.operators.trees import Forest, fit_forest, training_set
from modelyard.operators.tuning import (
    ESTIMATORS,
    LEARNING_RATES,
    MAX_DEPTHS,
    GridPoint,
    count_correct_predictions,
    grid_search,
    compute_holdout_metrics,
    make_grid,
    resume_search,
)
from modelyard.plans.prepared import read_labelled_table, read_training_rows
from modelyard.session import (
    to_struct_type,
    checkpoint_dataframe,
    run_in_parallel,
    create_local_dataframe,
    resolve_output_dir,
)
from modelyard.sources.run_log import Run, RunLog, log_runs
from modelyard.sources.tables import Table

SWEEP_EXPERIMENT = "tumor_sweep"


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and checkpoint the valid samples, so splitting, training and testing share one scan."""
    return checkpoint_dataframe(read_training_rows(spark, data_dir, TUMOR))


def tumor_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 30 features in one pass: range, approximate distinct count and quantiles."""
    samples_df = read_labelled_table(spark, data_dir, TUMOR)
    return sketch_features(samples_df, TUMOR.features, (0.01, 0.5, 0.99))


def tumor_boosted_holdout(
    spark: SparkSession,
    data_dir: str,
    estimators: int = 128,
    max_depth: int = 7,
    learning_rate: float = 1.0,
) -> DataFrame:
    """Fit boosted trees on the training set and return test set predictions and probabilities."""
    split = train_test_split(_load_samples(spark, data_dir), TUMOR.key)
    train_set = training_set(split.train, TUMOR, split.n_train)
    fit_result = fit_boosted(train_set, Boosting(estimators, max_depth, learning_rate))
    scored_df = predict_proba(fit_result.model, split.test)
    return scored_df.select(
        TUMOR.key, "label", "prediction", *class_probability_columns(TUMOR.n_classes)
    )


def tumor_boost_second_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: str = "tumor_boosting",
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Fit and save regularised second-order boosted trees, and return one row per tree node.

    Each node has its training row count ``n``, its ``cover``, and either a split with its ``gain``
    or a ``leaf_value``. Nodes are appended to ``nodes``, the run and its holdout accuracy are
    logged to ``tracking_log``, and the model is saved to ``models`` for loading by run ID.
    """
    output_path = resolve_output_dir(spark, output_dir)
    split = train_test_split(_load_samples(spark, data_dir), TUMOR.key)
    fit_result = fit_boosted(training_set(split.train, TUMOR, split.n_train), boosting)
    model = replace(
        with_dataset_metadata(fit_result.model, TUMOR), model_name=TUMOR.model_name
    )
    metrics = compute_holdout_metrics(
        *count_correct_predictions([model], split.test, TUMOR.label), split
    )
    run = Run({"algorithm": BOOSTED, **asdict(boosting)}, model, metrics)
    log_runs(spark, [run], output_path, experiment)
    nodes_df = spark.createDataFrame(fit_result.audit, to_struct_type(AUDIT_SCHEMA))
    Table(spark, f"{output_path}/nodes").append(
        nodes_df.withColumn("run_id", lit(run.run_id))
    )
    return nodes_df


def tumor_sweep_and_track(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: str = SWEEP_EXPERIMENT,
    estimators: Sequence[int] = ESTIMATORS,
    max_depths: Sequence[int] = MAX_DEPTHS,
    learning_rates: Sequence[float] = LEARNING_RATES,
) -> DataFrame:
    """Grid search the boosting hyperparameters on one holdout split and log each fit as a run.

    Parameters and accuracy are logged to ``tracking_log``, and each model is saved to ``models``
    for loading by run ID. Existing runs in the experiment are left unchanged.
    """
    grid = make_grid(estimators, max_depths, learning_rates)
    split = train_test_split(_load_samples(spark, data_dir), TUMOR.key)
    run_log = RunLog(spark, resolve_output_dir(spark, output_dir), experiment)
    runs = grid_search(
        split, TUMOR, LEARNERS[BOOSTED], [point._asdict() for point in grid], run_log
    )
    records = (
        {"run_seq": run_seq, "run_id": run.run_id, **run.params, **run.metrics}
        for run_seq, run in enumerate(runs, 1)
    )
    schema = (
        "run_seq int, run_id string, estimators int, max_depth int, learning_rate double, "
        "n_train bigint, n_test bigint, n_correct bigint, accuracy double"
    )
    return create_local_dataframe(spark, records, schema)


def tumor_sweep_pick_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: str = SWEEP_EXPERIMENT,
    estimators: Sequence[int] = ESTIMATORS,
    max_depths: Sequence[int] = MAX_DEPTHS,
    learning_rates: Sequence[float] = LEARNING_RATES,
) -> DataFrame:
    """Run a grid search, reload the best logged run's model and score the holdout set with it.

    A restart fits only the grid points that have no finished run on the same samples.
    """
    grid = make_grid(estimators, max_depths, learning_rates)
    split = train_test_split(_load_samples(spark, data_dir), TUMOR.key)
    run_log = RunLog(spark, resolve_output_dir(spark, output_dir), experiment)
    runs = resume_search(
        split, TUMOR, LEARNERS[BOOSTED], [point._asdict() for point in grid], run_log
    )
    best_params, best_run = max(
        zip(grid, runs), key=lambda trial: trial[1].metrics["accuracy"]
    )
    return score_with_saved_model(
        split.test, run_log.models, run_id=best_run.run_id
    ).select(
        TUMOR.key,
        "label",
        "prediction",
        class_probability_columns(TUMOR.n_classes)[1],
        "run_id",
        lit(best_params.estimators).alias("estimators"),
        lit(best_params.max_depth).alias("max_depth"),
        lit(float(best_params.learning_rate)).alias("learning_rate"),
        lit(best_run.metrics["accuracy"]).alias("logged_accuracy"),
    )


def tumor_algorithm_challenge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: str = "tumor_challenge",
    forest: Forest = Forest(),
) -> DataFrame:
    """Compare the boosted model (champion) with a random forest (challenger) on one holdout split.

    Both fits are logged as runs, and the boosted model is saved as v1.0. The forest is saved as
    v2.0 only if it is strictly more accurate; changing algorithm requires a major version bump.
    """
    boosting_params = GridPoint(estimators=32, max_depth=3, learning_rate=0.1)
    split = train_test_split(_load_samples(spark, data_dir), TUMOR.key)
    train_set = training_set(split.train, TUMOR, split.n_train)
    fit_tasks = (
        lambda: fit_boosted(train_set, Boosting(*boosting_params)).model,
        lambda: fit_forest(train_set, forest),
    )
    models = [
        with_dataset_metadata(model, TUMOR)
        for model in run_in_parallel(spark, *fit_tasks)
    ]

    scored_df = split.test.select(
        "label", predicted_classes_array(models).alias("predictions")
    )
    *correct_counts, n_both_correct = scored_df.selectExpr(
        "count_if(predictions[0] = label)",
        "count_if(predictions[1] = label)",
        "count_if(predictions[0] = label AND predictions[1] = label)",
    ).first()
    forest_wins = correct_counts[1] > correct_counts[0]
    versions = (
        INITIAL_VERSION,
        next_major_version(INITIAL_VERSION) if forest_wins else None,
    )
    param_maps = (boosting_params._asdict(), {"n_trees": forest.n_trees})
    runs = [
        Run(
            {"algorithm": model.algorithm, **params},
            replace(model, model_name=TUMOR.model_name, model_version=version),
            compute_holdout_metrics(n_correct, split),
        )
        for model, version, params, n_correct in zip(
            models, versions, param_maps, correct_counts
        )
    ]
    log_runs(spark, runs, resolve_output_dir(spark, output_dir), experiment)

    records = (
        {
            "algorithm": run.model.algorithm,
            **run.metrics,
            "n_only_correct": run.metrics["n_correct"] - n_both_correct,
            "chosen": is_chosen,
            "model_version": run.model.model_version,
        }
        for run, is_chosen in zip(runs, (not forest_wins, forest_wins))
    )
    schema = (
        "algorithm string, n_test bigint, n_correct bigint, accuracy double, "
        "n_only_correct bigint, chosen boolean, model_version string"
    )
    return create_local_dataframe(spark, records, schema)
