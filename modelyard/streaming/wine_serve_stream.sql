WITH models AS (FROM saved_models WHERE model_name = 'wine' AND model_version = 'v1.0'),
inputs AS (SELECT request_id AS id, feature, value FROM {{request_values}})
SELECT request_id, status, prediction, class_name AS predicted_class,
    IF(status = 200, alcohol, NULL) AS alcohol, IF(status = 200, malic_acid, NULL) AS malic_acid,
    IF(status = 200, ash, NULL) AS ash,
    IF(status = 200, alcalinity_of_ash, NULL) AS alcalinity_of_ash
FROM {{judged_requests}}
LEFT JOIN {{forest_scores}} ON id = request_id
LEFT JOIN class_names ON model_name = 'wine' AND class_index = prediction
