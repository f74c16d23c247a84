-- One row per error of a distinct request.
WITH requests AS {{judged_requests}},
fields AS (
    SELECT *, unnest(['alcohol', 'malic_acid', 'ash', 'alcalinity_of_ash']) AS field
    FROM requests WHERE members IS NOT NULL
)
SELECT request_id, received_at, caller_id, status, 'body' AS field, 'malformed' AS code
FROM requests WHERE members IS NULL
UNION ALL
SELECT request_id, received_at, caller_id, status, field, CASE
    WHEN NOT map_contains(members, field) THEN 'missing'
    WHEN members[field] IS NULL THEN 'not_a_number'
    WHEN status = 500 AND NOT isfinite(members[field]) THEN 'not_finite'
END AS code
FROM fields WHERE code IS NOT NULL
