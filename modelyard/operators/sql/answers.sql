-- Each distinct logged answer, with its record's latest finite outcome if there is one.
SELECT *, date_trunc('week', served_at)::DATE AS week_start
FROM (SELECT DISTINCT * FROM served_predictions)
LEFT JOIN (
    SELECT *, count(DISTINCT actual) OVER (PARTITION BY record_id) > 1 AS corrected
    FROM outcomes WHERE isfinite(actual)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY reported_at DESC, actual DESC) = 1
) USING (record_id)
