WITH models AS (FROM {{versioned_models}} WHERE model_name = 'wine'),
inputs AS (SELECT request_id AS id, feature, value FROM {{request_values}}),
requests AS (
    SELECT request_id, (
        SELECT models.model_version FROM models WHERE saved_at <= received_at
        ORDER BY saved_at DESC, version_rank DESC LIMIT 1
    ) AS used_version
    FROM {{judged_requests}} WHERE status = 200
)
SELECT request_id, used_version, prediction, confidence
FROM requests LEFT JOIN {{forest_scores}} ON id = request_id AND model_version = used_version
