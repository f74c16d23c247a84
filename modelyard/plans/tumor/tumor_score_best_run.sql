WITH models AS (
    SELECT saved_models.* FROM saved_models JOIN {{runs}} USING (run_id)
    WHERE model_name = 'tumor' AND counts ORDER BY accuracy DESC, run_id LIMIT 1
),
inputs AS {{tumor_values}}
SELECT sample_id, run_id, prediction, class_name AS predicted_class, p0, p1
FROM tumor_samples CROSS JOIN models
LEFT JOIN {{boosted_scores}} ON id = sample_id
LEFT JOIN class_names ON class_names.model_name = 'tumor' AND class_index = prediction
