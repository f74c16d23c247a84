WITH marked AS (
    SELECT *, coalesce(isfinite(prediction) AND actual IS NOT NULL, false) AS is_pair,
        count(*) FILTER (isfinite(prediction) AND actual IS NOT NULL)
            OVER (PARTITION BY model_name, model_version, actual) AS n_of_outcome
    FROM {{answers}} WHERE task = 'classification'
)
SELECT model_name, model_version, count(*) AS n_answers, count(*) FILTER (is_pair) AS n,
    count(*) FILTER (prediction = actual) AS n_correct, n_correct / nullif(n, 0) AS accuracy,
    max(n_of_outcome) / nullif(n, 0) AS majority_share
FROM marked GROUP BY model_name, model_version
