WITH tallies AS (
    SELECT served.model_name, model_version, [
        ('not_null', count(*) - count(prediction), 0),
        ('row_count', count(*), count(actual)),
        ('class_domain', count(DISTINCT prediction) FILTER (class_index IS NULL), 0),
        ('min_accuracy', avg((prediction = actual)::INT) FILTER (isfinite(prediction)), 0.70)
    ]::STRUCT(gate VARCHAR, observed DOUBLE, expected DOUBLE)[] AS gates
    FROM {{answers}} AS served
    LEFT JOIN class_names ON class_names.model_name = served.model_name AND class_index = prediction
    WHERE task = 'classification' GROUP BY served.model_name, model_version
)
SELECT *,
    coalesce(IF(gate = 'min_accuracy', observed >= expected, observed = expected), false) AS passed
FROM (SELECT model_name, model_version, unnest(gates, recursive := true) FROM tallies)
