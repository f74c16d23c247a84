SELECT experiment,
    row_number() OVER (PARTITION BY experiment ORDER BY mse, started_at, run_id)::INT AS place,
    run_id, ended_at, mse
FROM {{runs}} JOIN (
    SELECT experiment, run_id, metric_value AS mse FROM {{last_entries}}
    WHERE kind = 'metric' AND entry_name = 'mse' AND isfinite(metric_value)
) USING (experiment, run_id)
WHERE status = 'FINISHED'
QUALIFY place <= 3
