WITH points AS (
    SELECT month_start AS fit, x, target_price AS y FROM {{usable_blocks}}
    WHERE month_start IS NOT NULL QUALIFY count(*) OVER (PARTITION BY month_start) >= 30
), fits AS (
    SELECT *, lag(intercept) OVER (ORDER BY fit) AS old_intercept,
        lag(coefficients) OVER (ORDER BY fit) AS old_coefficients
    FROM {{least_squares}}
)
SELECT fit AS month_start, count(*) AS n,
    avg((intercept + list_dot_product(coefficients, x) - y) ^ 2) AS own_mse,
    avg((old_intercept + list_dot_product(old_coefficients, x) - y) ^ 2) AS carried_mse,
    coalesce(carried_mse > 2 * own_mse, false) AS drifted
FROM points JOIN fits USING (fit) GROUP BY fit
