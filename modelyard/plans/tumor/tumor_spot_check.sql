WITH first_samples AS (SELECT sample_id, label FROM tumor_samples ORDER BY sample_id LIMIT 10),
models AS (FROM saved_models WHERE run_id = '3c5783cbe54b142eee63dddcb46b63a8'),
inputs AS (FROM {{tumor_values}} WHERE id IN (SELECT sample_id FROM first_samples))
SELECT sample_id, label, prediction, p0, p1
FROM first_samples LEFT JOIN {{boosted_scores}} ON id = sample_id
