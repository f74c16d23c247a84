WITH counting AS (FROM {{runs}} WHERE counts),
own AS (FROM counting QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY experiment) = 1),
traced AS (
    SELECT publication_id, model_name, run_id, experiment, accuracy, (
        SELECT max(other.accuracy) FROM counting AS other
        WHERE other.experiment = own.experiment AND other.ended_at <= published_at
    ) AS best_accuracy
    FROM model_history LEFT JOIN own USING (run_id)
)
SELECT * EXCLUDE (run_id), CASE
    WHEN run_id IS NULL THEN 'no_run'
    WHEN experiment IS NULL THEN 'unusable_run'
    WHEN best_accuracy > accuracy THEN 'beaten'
    ELSE 'best'
END AS verdict
FROM traced
