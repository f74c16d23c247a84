WITH models AS (FROM saved_models WHERE model_name = 'wine' AND model_version = 'v1.0'),
inputs AS (SELECT request_id AS id, feature, value FROM {{request_values}}),
truths AS (
    SELECT request_id, label FROM wine_feedback WHERE label IN (0, 1, 2)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reported_at DESC, label DESC) = 1
)
SELECT date_trunc('week', received_at)::DATE AS week_start, count(*) AS n_requests,
    count(prediction) AS n_scored, count(prediction + label) AS n_labelled,
    count(*) FILTER (prediction = label) AS n_correct,
    n_correct / nullif(n_labelled, 0) AS accuracy, coalesce(accuracy < 0.70, false) AS degraded
FROM (SELECT DISTINCT request_id, received_at FROM wine_requests)
LEFT JOIN truths USING (request_id)
LEFT JOIN {{forest_scores}} ON id = request_id
GROUP BY week_start
