SELECT record_id, served.model_name, model_version, class_index, class_name,
    IF(isfinite(probabilities[class_index + 1]), probabilities[class_index + 1], NULL) AS confidence
FROM {{answers}} AS served
LEFT JOIN class_names ON class_names.model_name = served.model_name AND class_index = prediction
WHERE task = 'classification'
