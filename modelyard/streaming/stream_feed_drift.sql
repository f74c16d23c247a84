WITH observed AS (
    SELECT date_trunc('month', recorded_at)::DATE AS period, unnest(map_keys(named)[:8]) AS feature,
        unnest(x) AS value
    FROM {{valid_records}}
), baseline AS (
    FROM (SELECT unnest(map_keys(named)) AS feature, unnest(x) AS value FROM {{distinct_blocks}})
    WHERE isfinite(value)
)
SELECT period AS month_start, feature, n, psi, drifted FROM {{stability_index}}
