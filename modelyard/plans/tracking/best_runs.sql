SELECT experiment, run_id, accuracy, count(*) OVER (PARTITION BY experiment) AS n_runs,
    count(*) OVER (PARTITION BY experiment, accuracy) AS n_tied, texts['estimators'] AS estimators,
    texts['max_depth'] AS max_depth, texts['learning_rate'] AS learning_rate
FROM {{runs}} WHERE counts
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY accuracy DESC, started_at, run_id) = 1
