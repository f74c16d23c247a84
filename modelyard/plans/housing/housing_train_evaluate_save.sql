WITH candidates AS (SELECT *, 0 AS part FROM {{usable_blocks}}),
blocks AS {{holdout}},
points AS (SELECT 0 AS fit, x, target_price AS y FROM blocks WHERE NOT is_test),
scored AS (
    SELECT {n_train: n_fitted} AS label, target_price AS actual,
        intercept + list_dot_product(coefficients, x) AS prediction
    FROM blocks, {{least_squares}} WHERE is_test
)
SELECT 'v1.0' AS model_version, label.n_train, n AS n_test, mae, mse, r2 FROM {{regression_errors}}
