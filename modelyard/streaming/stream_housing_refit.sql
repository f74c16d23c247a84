WITH points AS (SELECT 0 AS fit, x, target_price AS y FROM {{latest_records}})
SELECT term, coefficient, n_fitted FROM {{housing_terms}}
