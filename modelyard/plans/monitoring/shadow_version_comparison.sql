WITH losses AS (
    SELECT *, IF(task = 'regression', (prediction - actual) ^ 2, (prediction != actual)::INT) AS loss
    FROM {{pairs}}
)
SELECT model_name, a.model_version AS version_a, b.model_version AS version_b, count(*) AS n,
    avg(a.loss) AS loss_a, avg(b.loss) AS loss_b, count(*) FILTER (a.loss < b.loss) AS n_a_better,
    count(*) FILTER (b.loss < a.loss) AS n_b_better,
    count(*) FILTER (a.prediction != b.prediction) AS n_differ
FROM losses AS a JOIN losses AS b USING (model_name, record_id)
WHERE a.model_version < b.model_version GROUP BY 1, 2, 3
