-- One row per run, with its settings as texts and as numbers, and whether it counts.
WITH spellings AS (
    SELECT *, IF(kind = 'param', text_value, NULL) AS text FROM {{last_entries}}
), folded AS (
    SELECT experiment, run_id,
        max(logged_at) FILTER (kind = 'end') AS ended_at,
        IF(bool_or(kind = 'end'), max(text_value) FILTER (kind = 'end'), 'RUNNING') AS status,
        max(metric_value) FILTER (
            kind = 'metric' AND entry_name = 'accuracy' AND isfinite(metric_value)) AS accuracy,
        max(text_value) FILTER (kind = 'model') AS model_path,
        count(entry_name) FILTER (kind = 'param') AS n_params,
        map_from_entries(list((entry_name, text)) FILTER (
            kind = 'param' AND entry_name IS NOT NULL)) AS texts,
        map_from_entries(list((entry_name, number)) FILTER (
            isfinite(number) AND entry_name IS NOT NULL)) AS numbers
    FROM {{spelled_numbers}} GROUP BY experiment, run_id
)
SELECT *, coalesce(status = 'FINISHED' AND accuracy IS NOT NULL, false) AS counts
FROM folded JOIN (
    SELECT experiment, run_id, min(logged_at) AS started_at FROM tracking_log GROUP BY ALL
) USING (experiment, run_id)
