WITH models AS (FROM {{versioned_models}} WHERE model_name = 'wine'),
inputs AS (SELECT request_id AS id, * FROM {{request_values}}),
requests AS (
    SELECT DISTINCT id,
        coalesce(model_version, (SELECT arg_max(model_version, version_rank) FROM models)) AS wanted
    FROM inputs
)
SELECT requests.id AS request_id, model_version AS used_version, prediction, p0, p1, p2
FROM requests
LEFT JOIN (
    WITH inputs AS (SELECT id, feature, value FROM inputs) FROM {{forest_scores}}
) AS scores ON scores.id = requests.id AND model_version = wanted
