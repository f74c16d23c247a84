WITH models AS (FROM saved_models WHERE model_name = 'tumor'),
inputs AS (FROM {{tumor_values}} WHERE label IN (0, 1)),
margins AS (
    SELECT model_version, tree + 1 AS n_trees, label,
        intercept + sum(leaf[1]) OVER (PARTITION BY id, model_version ORDER BY tree) AS margin
    FROM {{leaves_reached}} JOIN models USING (model_version) JOIN tumor_samples ON id = sample_id
)
SELECT model_version, n_trees, count(*) AS n, avg(((margin > 0)::INT = label)::INT) AS accuracy,
    avg(ln(1 + exp(IF(label = 1, -margin, margin)))) AS log_loss
FROM margins GROUP BY model_version, n_trees
