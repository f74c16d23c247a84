WITH answers AS (
    SELECT DISTINCT record_id, served_at, prediction,
        served_at::DATE + INTERVAL 192 HOURS AS closing,
        {'name': model_name, 'version': model_version, 'day': served_at::DATE} AS label
    FROM served_predictions WHERE task = 'regression' AND isfinite(prediction)
), judged AS (
    SELECT label, prediction, bool_or(reported_at >= closing) AS has_late,
        last(actual ORDER BY reported_at, actual) FILTER (
            reported_at < closing AND reported_at >= served_at - INTERVAL 168 HOURS) AS actual
    FROM answers LEFT JOIN (FROM outcomes WHERE isfinite(actual)) USING (record_id)
    GROUP BY label, record_id, prediction
), scored AS (
    FROM judged WHERE actual IS NOT NULL
), windows AS (
    SELECT label, count(*) AS n_answers, count(*) FILTER (actual IS NULL AND has_late) AS n_late
    FROM judged GROUP BY label
)
SELECT label['name'] AS model_name, label['version'] AS model_version,
    label['day']::TIMESTAMP AS window_start, n_answers, coalesce(n, 0) AS n, n_late, mae, mse, r2,
    coalesce(r2 < 0.5, false) AS degraded
FROM windows LEFT JOIN {{regression_errors}} USING (label)
