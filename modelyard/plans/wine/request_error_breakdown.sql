WITH per_caller AS (
    SELECT received_at::DATE AS received_day, field, code, caller_id, count(*) AS n_errors
    FROM {{request_errors}} GROUP BY ALL
), days AS (
    SELECT received_at::DATE AS received_day, count(DISTINCT request_id) AS n_requests
    FROM wine_requests GROUP BY ALL
)
SELECT received_day, field, code, sum(n_errors)::BIGINT AS n, n / max(n_requests) AS share,
    count(caller_id) AS n_callers,
    first(caller_id ORDER BY n_errors DESC, caller_id) FILTER (caller_id IS NOT NULL)
        AS top_caller_id
FROM per_caller JOIN days USING (received_day) GROUP BY received_day, field, code
