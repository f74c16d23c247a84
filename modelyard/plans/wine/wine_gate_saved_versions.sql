WITH models AS (FROM saved_models WHERE model_name = 'wine'),
inputs AS (
    SELECT sample_id AS id, feature, value FROM {{sample_values}} WHERE label IN (0, 1, 2)
    QUALIFY count(*) OVER (PARTITION BY sample_id) = 4
), scored AS (
    SELECT * FROM {{forest_scores}} JOIN wine_samples ON id = sample_id
)
SELECT model_version, count(id) AS n_samples, count(prediction) AS n_predictions,
    count(DISTINCT prediction)::INT AS n_classes, count(*) FILTER (prediction = label) AS n_correct,
    n_correct / nullif(n_samples, 0) AS accuracy,
    coalesce(
        n_predictions = n_samples AND bool_and(prediction IN (0, 1, 2)) AND accuracy >= 0.70,
        false) AS passed
FROM models LEFT JOIN scored USING (model_version) GROUP BY model_version
