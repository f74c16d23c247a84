WITH points AS (SELECT 0 AS fit, x, target_price AS y FROM {{usable_blocks}})
SELECT * FROM {{housing_terms}}
