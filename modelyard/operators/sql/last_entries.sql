-- The last log entry of each run, kind and name.
SELECT * FROM tracking_log
QUALIFY row_number() OVER (
    PARTITION BY experiment, run_id, kind, IF(kind IN ('param', 'metric'), entry_name, NULL)
    ORDER BY logged_at DESC, entry_id DESC) = 1
