SELECT experiment,
    row_number() OVER (
        PARTITION BY experiment ORDER BY accuracy DESC, started_at, run_id)::INT AS place,
    run_id, accuracy
FROM {{runs}} WHERE counts QUALIFY place <= 3
