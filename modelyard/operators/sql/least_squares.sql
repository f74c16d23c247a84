-- Per `fit` of `points` (fit, x, y): Gauss-Jordan elimination on the covariance matrix.
WITH RECURSIVE cells AS (
    SELECT fit, generate_subscripts(v, 1) AS i, unnest(v) AS value, v
    FROM (SELECT fit, list_append(x, y) AS v FROM points)
), matrix AS (
    SELECT fit, 0 AS step, size, i, j, covar_pop(value, other) AS cell
    FROM (SELECT fit, len(v) - 1 AS size, i, value, generate_subscripts(v, 1) AS j,
              unnest(v) AS other FROM cells)
    WHERE i <= size GROUP BY ALL
    UNION ALL
    SELECT fit, step + 1, size, i, j,
        IF(i = step + 1, cell / diagonal, cell - in_column * in_row / diagonal)
    FROM (
        SELECT *,
            max(IF(i = step + 1 AND j = step + 1, cell, NULL)) OVER (PARTITION BY fit) AS diagonal,
            max(IF(j = step + 1, cell, NULL)) OVER (PARTITION BY fit, i) AS in_column,
            max(IF(i = step + 1, cell, NULL)) OVER (PARTITION BY fit, j) AS in_row
        FROM matrix WHERE step < size
    )
), means AS (
    SELECT fit, list(mean ORDER BY i) AS means, max(n) AS n_fitted
    FROM (SELECT fit, i, avg(value) AS mean, count(*) AS n FROM cells GROUP BY ALL) GROUP BY fit
), slopes AS (
    SELECT fit, list(cell ORDER BY i) AS coefficients
    FROM matrix WHERE step = size AND j = size + 1 GROUP BY fit
)
SELECT fit, n_fitted, coefficients,
    means[-1] - list_dot_product(means[:-2], coefficients) AS intercept
FROM slopes JOIN means USING (fit)
