WITH candidates AS (SELECT *, 0 AS part FROM {{usable_blocks}}),
blocks AS {{holdout}},
points AS (
    SELECT k AS fit, x[:k] AS x, target_price AS y FROM blocks, range(1, 9) AS sizes(k)
    WHERE NOT is_test
), scored AS (
    SELECT {k: fit, last_feature: map_keys(named)[fit]} AS label, target_price AS actual,
        intercept + list_dot_product(coefficients, x[:fit]) AS prediction
    FROM blocks, {{least_squares}} WHERE is_test
)
SELECT label.k::INT AS k, label.last_feature, n AS n_test, mae, mse, r2,
    row_number() OVER (ORDER BY mse, label.k) = 1 AS is_best
FROM {{regression_errors}}
