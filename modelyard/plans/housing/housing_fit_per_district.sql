WITH candidates AS (SELECT *, 0 AS part FROM {{usable_blocks}}),
blocks AS {{holdout}},
points AS (
    SELECT 'own ' || district AS fit, x, target_price AS y FROM blocks
    WHERE NOT is_test AND district IS NOT NULL QUALIFY count(*) OVER (PARTITION BY district) >= 30
    UNION ALL
    SELECT 'overall', x, target_price FROM blocks WHERE NOT is_test
),
fits AS {{least_squares}}
SELECT district, own.n_fitted AS n_train, count(*) AS n_test,
    avg((own.intercept + list_dot_product(own.coefficients, x) - target_price) ^ 2) AS district_mse,
    avg((overall.intercept + list_dot_product(overall.coefficients, x) - target_price) ^ 2)
        AS overall_mse,
    district_mse < overall_mse AS district_wins
FROM blocks
JOIN fits AS own ON own.fit = 'own ' || district
JOIN fits AS overall ON overall.fit = 'overall'
WHERE is_test GROUP BY district, own.n_fitted
