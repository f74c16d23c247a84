-- One row per feature of the tumor samples whose features are all finite.
SELECT sample_id AS id, label, feature, value
FROM (UNPIVOT tumor_samples ON COLUMNS('^f[0-9]+$') INTO NAME feature VALUE value)
WHERE isfinite(value)
QUALIFY count(*) OVER (PARTITION BY sample_id) = 30
