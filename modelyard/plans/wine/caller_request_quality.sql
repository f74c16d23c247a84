SELECT caller_id, count(*) AS n_requests, count(*) FILTER (status = 200) AS n_ok,
    count(*) FILTER (status = 422) AS n_refused, count(*) FILTER (status = 500) AS n_failed,
    sum(n_stored - 1)::BIGINT AS n_repeats, avg((status != 200)::INT) AS error_share,
    max(received_at) FILTER (status != 200) AS last_error_at
FROM {{judged_requests}}
JOIN (SELECT request_id, count(*) AS n_stored FROM wine_requests GROUP BY ALL) USING (request_id)
GROUP BY caller_id
