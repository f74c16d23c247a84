WITH served AS (
    SELECT *, min(week_start) OVER (PARTITION BY model_name, model_version) AS baseline_week
    FROM {{answers}} WHERE task = 'classification' AND isfinite(prediction)
), weeks AS (
    SELECT model_name, model_version, week_start, baseline_week, count(*) AS n
    FROM served GROUP BY ALL
), shares AS (
    SELECT weeks.*,
        greatest(count(*) FILTER (served.week_start = weeks.week_start) / weeks.n, 1e-6) AS c,
        greatest(count(*) FILTER (served.week_start = weeks.baseline_week) / base.n, 1e-6) AS b
    FROM weeks
    JOIN weeks AS base USING (model_name, model_version)
    JOIN served USING (model_name, model_version)
    WHERE base.week_start = weeks.baseline_week
        AND served.week_start IN (weeks.week_start, weeks.baseline_week)
    GROUP BY weeks.model_name, weeks.model_version, weeks.week_start, weeks.baseline_week, weeks.n,
        base.n, prediction
)
SELECT model_name, model_version, week_start, baseline_week, n, sum((c - b) * ln(c / b)) AS psi,
    psi > 0.2 AS drifted
FROM shares GROUP BY model_name, model_version, week_start, baseline_week, n
