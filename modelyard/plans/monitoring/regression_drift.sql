WITH scored AS (
    SELECT {name: model_name, version: model_version, week: week_start} AS label, prediction, actual
    FROM {{pairs}} WHERE task = 'regression'
)
SELECT label.name AS model_name, label.version AS model_version, label.week AS week_start, n, bias,
    mae, mse, r2, coalesce(r2 < 0.5, false) AS degraded
FROM {{regression_errors}}
