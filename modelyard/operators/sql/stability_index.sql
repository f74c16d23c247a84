-- Per period and feature of `observed` (period, feature, value), the population stability index
-- against `baseline` (feature, value).
WITH ranges AS (
    SELECT feature, min(value) AS low, max(value) AS high FROM baseline
    GROUP BY feature HAVING low < high
), shares AS (
    SELECT period, feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY period, feature) AS share
    FROM (
        SELECT period, feature, CASE
            WHEN value < low THEN -1
            WHEN value > high THEN 10
            ELSE least(floor(10 * (value - low) / (high - low)), 9)
        END AS bin
        FROM (FROM observed UNION ALL BY NAME FROM baseline) JOIN ranges USING (feature)
    )
    GROUP BY period, feature, bin
), floored AS (
    SELECT cell.period, cell.feature, greatest(now.share, 1e-6) AS c, greatest(base.share, 1e-6) AS b
    FROM (FROM (SELECT DISTINCT period, feature FROM observed JOIN ranges USING (feature)),
          range(-1, 11) AS bins(bin)) AS cell
    LEFT JOIN shares AS now USING (period, feature, bin)
    LEFT JOIN (FROM shares WHERE period IS NULL) AS base USING (feature, bin)
)
SELECT period, feature, n, mean_value, psi, psi > 0.2 AS drifted
FROM (SELECT period, feature, count(*) AS n, avg(value) AS mean_value FROM observed GROUP BY ALL)
LEFT JOIN (SELECT period, feature, sum((c - b) * ln(c / b)) AS psi FROM floored GROUP BY ALL)
    USING (period, feature)
