WITH models AS (FROM {{versioned_models}} WHERE model_name = 'wine'),
inputs AS (SELECT request_id AS id, feature, value FROM {{request_values}}),
scores AS (
    SELECT id, model_version, version_rank, prediction
    FROM {{forest_scores}} JOIN models USING (model_version)
)
SELECT earlier.model_version AS old_version, later.model_version AS new_version,
    earlier.prediction AS old_class, later.prediction AS new_class, count(*) AS n,
    count(*) / (SELECT count(DISTINCT id) FROM inputs) AS share
FROM scores AS earlier
JOIN scores AS later ON later.id = earlier.id AND later.version_rank = earlier.version_rank + 1
GROUP BY 1, 2, 3, 4
