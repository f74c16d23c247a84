-- The errors per value of the struct `label` of `scored` (label, prediction, actual).
SELECT label, count(*) AS n, avg(prediction - actual) AS bias,
    avg(abs(prediction - actual)) AS mae, avg((prediction - actual) ^ 2) AS mse,
    CASE
        WHEN count(*) < 2 THEN NULL
        WHEN min(actual) = max(actual) THEN bool_and(prediction = actual)::INT
        ELSE 1 - avg((prediction - actual) ^ 2) / var_pop(actual)
    END AS r2
FROM scored GROUP BY label
