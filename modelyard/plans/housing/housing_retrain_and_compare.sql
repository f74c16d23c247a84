WITH model AS (
    FROM {{versioned_models}} WHERE model_name = 'housing' ORDER BY version_rank DESC LIMIT 1
), candidates AS (
    SELECT 0 AS part, block_id, target_price AS y,
        list_transform(feature_names, lambda name: named[name]) AS inputs,
        intercept + list_dot_product(coefficients, inputs) - y AS error
    FROM {{latest_records}}, model WHERE recorded_at >= '2025-02-01'
),
fresh AS {{holdout}},
points AS (SELECT 0 AS fit, inputs AS x, y FROM fresh WHERE NOT is_test),
measured AS (
    SELECT count(*) AS n_fresh, 1 - avg(error ^ 2) / nullif(var_pop(y), 0) AS fresh_r2,
        coalesce(fresh_r2 < 0.5, false) AS retrained,
        IF(retrained, avg(error ^ 2) FILTER (is_test), NULL) AS current_mse,
        IF(retrained,
            avg((intercept + list_dot_product(coefficients, inputs) - y) ^ 2) FILTER (is_test),
            NULL) AS candidate_mse,
        coalesce(candidate_mse < current_mse, false) AS promoted
    FROM fresh LEFT JOIN {{least_squares}} ON true
)
SELECT model_version AS current_version, measured.*,
    split_part(model_version, '.', 1) || '.'
        || (split_part(model_version, '.', 2)::INT + promoted::INT) AS next_version
FROM model, measured
