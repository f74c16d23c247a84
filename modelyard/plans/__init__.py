"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that load saved models take a ``store``, which is the ``output_dir``
of a training job and defaults to the ``saved_models`` input table.
"""

from modelyard.plans.housing.feed import (
    feed_quality_by_origin,
    feed_schema_changes,
    feed_upsert_training_table,
    feed_validate_and_quarantine,
)
from modelyard.plans.housing.fleet import housing_score_model_fleet
from modelyard.plans.housing.publishing import (
    housing_publish_by_policy,
    housing_publish_concurrently,
)
from modelyard.plans.housing.scoring import (
    housing_compare_saved_versions,
    housing_score_saved_version,
    housing_worst_errors,
)
from modelyard.plans.imports import import_request_log, import_training_files
from modelyard.plans.monitoring.classifiers import (
    accuracy_drift,
    class_domain_violations,
    classifier_accuracy,
    confusion_matrix,
    prediction_drift,
    predictions_decode_classes,
    probability_calibration,
    retrain_triggers,
    served_quality_gates,
)
from modelyard.plans.monitoring.outcomes import (
    outcome_coverage,
    predictions_attach_outcomes,
    shadow_version_comparison,
)
from modelyard.plans.monitoring.regressors import (
    error_quantiles_approx,
    regression_drift,
    regression_metrics,
)
from modelyard.plans.tracking.experiments import (
    best_regression_runs,
    best_runs,
    hyperparameter_effects,
    runs_table_build,
    sweep_missing_runs,
)
from modelyard.plans.tracking.registry import (
    publication_lineage,
)
from modelyard.plans.tracking.sweeps import sweep_any_estimator
from modelyard.plans.tumor.scoring import (
    tumor_boosting_curve,
    tumor_score_best_run,
    tumor_spot_check,
)
from modelyard.plans.tumor.training import (
    tumor_algorithm_challenge,
    tumor_boost_second_order,
    tumor_boosted_holdout,
    tumor_profile_approx,
    tumor_sweep_and_track,
    tumor_sweep_pick_reload,
)
from modelyard.plans.wine.drift import (
    caller_feature_shift,
    request_drift_distance_approx,
    request_feature_drift,
    request_quantiles_approx,
)
from modelyard.plans.wine.history import wine_training_history
from modelyard.plans.wine.requests import (
    caller_request_quality,
    request_error_breakdown,
    requests_parse,
    requests_validate,
)
from modelyard.plans.wine.serving import (
    responses_json,
    wine_live_accuracy,
    wine_score_requested_version,
    wine_train_and_serve,
    wine_version_disagreement,
)

__all__ = [
    "accuracy_drift",
    "best_regression_runs",
    "best_runs",
    "caller_feature_shift",
    "caller_request_quality",
    "class_domain_violations",
    "classifier_accuracy",
    "confusion_matrix",
    "error_quantiles_approx",
    "feed_quality_by_origin",
    "feed_schema_changes",
    "feed_upsert_training_table",
    "feed_validate_and_quarantine",
    "housing_compare_saved_versions",
    "housing_publish_by_policy",
    "housing_publish_concurrently",
    "housing_score_model_fleet",
    "housing_score_saved_version",
    "housing_worst_errors",
    "hyperparameter_effects",
    "import_request_log",
    "import_training_files",
    "outcome_coverage",
    "prediction_drift",
    "predictions_attach_outcomes",
    "predictions_decode_classes",
    "probability_calibration",
    "publication_lineage",
    "regression_drift",
    "regression_metrics",
    "request_drift_distance_approx",
    "request_error_breakdown",
    "request_feature_drift",
    "request_quantiles_approx",
    "requests_parse",
    "requests_validate",
    "responses_json",
    "retrain_triggers",
    "runs_table_build",
    "served_quality_gates",
    "shadow_version_comparison",
    "sweep_any_estimator",
    "sweep_missing_runs",
    "tumor_algorithm_challenge",
    "tumor_boost_second_order",
    "tumor_boosted_holdout",
    "tumor_boosting_curve",
    "tumor_profile_approx",
    "tumor_score_best_run",
    "tumor_spot_check",
    "tumor_sweep_and_track",
    "tumor_sweep_pick_reload",
    "wine_live_accuracy",
    "wine_score_requested_version",
    "wine_train_and_serve",
    "wine_training_history",
    "wine_version_disagreement",
]
