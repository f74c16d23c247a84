WITH reports AS (FROM wine_feedback_arrivals WHERE label IN (0, 1, 2)),
moments AS (SELECT DISTINCT request_id, arrived_at AS known_from FROM reports),
truths AS (
    SELECT request_id, known_from, label FROM moments JOIN reports USING (request_id)
    WHERE arrived_at <= known_from
    QUALIFY row_number() OVER (
        PARTITION BY request_id, known_from ORDER BY reported_at DESC NULLS LAST, label DESC) = 1
), changes AS (
    FROM truths
    QUALIFY label IS DISTINCT FROM lag(label) OVER (PARTITION BY request_id ORDER BY known_from)
)
SELECT request_id, known_from,
    lead(known_from) OVER (PARTITION BY request_id ORDER BY known_from) AS known_until,
    label, received_at, alcohol, malic_acid, ash, alcalinity_of_ash
FROM changes JOIN {{judged_requests}} USING (request_id)
WHERE status = 200
