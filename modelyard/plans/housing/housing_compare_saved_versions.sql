WITH scored AS (
    SELECT {version: model_version, rank: version_rank, month: month_start} AS label,
        target_price AS actual,
        intercept + list_dot_product(
            coefficients, list_transform(feature_names, lambda name: named[name])) AS prediction
    FROM {{usable_blocks}}, {{versioned_models}}
    WHERE model_name = 'housing' AND month_start IS NOT NULL
)
SELECT label.version AS model_version, label.month AS month_start, n, mae, mse, r2,
    row_number() OVER (PARTITION BY label.month ORDER BY mse, label.rank DESC)::INT AS place
FROM {{regression_errors}}
