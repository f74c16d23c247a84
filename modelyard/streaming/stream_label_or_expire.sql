SELECT answer.record_id, model_name, model_version, served_at,
    IF(isfinite(prediction), prediction, NULL) AS prediction,
    IF(actual IS NULL, 'expired', 'labelled') AS status, actual, reported_at
FROM served_predictions AS answer
LEFT JOIN (FROM outcomes WHERE isfinite(actual)) AS report ON report.record_id = answer.record_id
    AND abs(epoch_us(reported_at) - epoch_us(served_at)) <= 168 * 3600000000
QUALIFY row_number() OVER (
    PARTITION BY answer.record_id, model_name, model_version
    ORDER BY reported_at DESC, actual DESC) = 1
