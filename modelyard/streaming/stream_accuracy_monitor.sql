WITH judged AS (
    SELECT * FROM (SELECT DISTINCT * FROM served_predictions) JOIN outcomes USING (record_id)
    WHERE task = 'classification' AND isfinite(prediction) AND isfinite(actual)
        AND abs(epoch_us(reported_at) - epoch_us(served_at)) <= 168 * 3600000000
    QUALIFY row_number() OVER (
        PARTITION BY record_id, model_name, model_version ORDER BY reported_at DESC, actual DESC) = 1
)
SELECT model_name, model_version, served_at::DATE AS served_day, count(*) AS n,
    count(*) FILTER (prediction = actual) AS n_correct, n_correct / n AS accuracy,
    accuracy < 0.70 AS degraded
FROM judged GROUP BY model_name, model_version, served_day
