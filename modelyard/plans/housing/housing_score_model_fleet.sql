WITH blocks AS (
    SELECT *, date_trunc('week', recorded_at)::DATE AS week FROM {{usable_blocks}}
), weeks AS (
    SELECT district, week, row_number() OVER (ORDER BY district, week) AS fit,
        'v1.' || row_number() OVER (PARTITION BY district ORDER BY week) - 1 AS used_version
    FROM (
        SELECT district, week FROM blocks WHERE district IS NOT NULL AND week IS NOT NULL
        GROUP BY district, week
        QUALIFY sum(count(*)) OVER (PARTITION BY district ORDER BY week) >= 30
    )
), points AS (
    SELECT fit, x, target_price AS y
    FROM weeks JOIN blocks ON blocks.district = weeks.district AND blocks.week <= weeks.week
), models AS (
    FROM weeks JOIN {{least_squares}} USING (fit)
)
SELECT block_id, block.district, used_version, n_fitted,
    IF(len(list_filter(x, lambda v: isfinite(v))) = 8,
        intercept + list_sum([coefficients[i] * x[i] FOR i IN range(1, 9)]), NULL) AS prediction
FROM {{distinct_blocks}} AS block
LEFT JOIN models ON models.district = block.district AND week < date_trunc('week', recorded_at)
QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY week DESC) = 1
