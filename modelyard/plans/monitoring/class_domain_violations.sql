SELECT model_name, model_version, prediction, count(*) AS n, min(served_at) AS first_served_at,
    max(served_at) AS last_served_at
FROM {{answers}} AS served
ANTI JOIN class_names ON class_names.model_name = served.model_name AND class_index = prediction
WHERE task = 'classification' AND isfinite(prediction)
GROUP BY model_name, model_version, prediction
