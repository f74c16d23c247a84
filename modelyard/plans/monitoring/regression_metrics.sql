WITH scored AS (
    SELECT {name: model_name, version: model_version} AS label, prediction, actual
    FROM {{pairs}} WHERE task = 'regression'
), versions AS (
    SELECT model_name, model_version, count(*) AS n_answers
    FROM {{answers}} WHERE task = 'regression' GROUP BY ALL
)
SELECT versions.*, coalesce(n, 0) AS n, mae, mse, r2
FROM versions
LEFT JOIN {{regression_errors}} ON label.name = model_name AND label.version = model_version
