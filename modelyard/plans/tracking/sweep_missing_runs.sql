WITH grid AS (
    SELECT row_number() OVER (ORDER BY estimators, max_depth, learning_rate)::INT AS run_seq, *
    FROM (VALUES (32), (128)) AS e(estimators), (VALUES (3), (7)) AS d(max_depth),
        (VALUES (0.1::DOUBLE), (1)) AS r(learning_rate)
), sweeps AS (
    SELECT DISTINCT experiment FROM tracking_log WHERE kind = 'param' AND entry_name = 'estimators'
)
SELECT sweeps.experiment, run_seq, estimators, max_depth, learning_rate, count(run_id) AS n_attempts
FROM sweeps CROSS JOIN grid
LEFT JOIN {{runs}} AS runs ON runs.experiment = sweeps.experiment
    AND numbers['estimators'] = estimators AND numbers['max_depth'] = max_depth
    AND numbers['learning_rate'] = learning_rate
GROUP BY ALL HAVING count(*) FILTER (counts) = 0
