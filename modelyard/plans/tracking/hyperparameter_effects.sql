WITH gaps AS (
    SELECT *, max(accuracy) OVER (PARTITION BY experiment) - accuracy AS gap
    FROM {{runs}} WHERE counts
)
SELECT param_name, numbers[param_name] AS setting, count(*) AS n_runs,
    count(DISTINCT experiment) AS n_experiments, avg(accuracy) AS mean_accuracy,
    avg(gap) AS mean_gap, count(*) FILTER (gap = 0) AS n_best
FROM gaps, (VALUES ('estimators'), ('max_depth'), ('learning_rate')) AS params(param_name)
WHERE setting IS NOT NULL GROUP BY param_name, setting
