SELECT experiment, run_id, started_at, ended_at, status,
    IF(numbers['estimators'] % 1 = 0, try_cast(numbers['estimators'] AS INT), NULL) AS estimators,
    IF(numbers['max_depth'] % 1 = 0, try_cast(numbers['max_depth'] AS INT), NULL) AS max_depth,
    numbers['learning_rate'] AS learning_rate, accuracy, model_path, n_params::INT AS n_params
FROM {{runs}}
