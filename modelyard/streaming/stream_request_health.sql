SELECT date_trunc('hour', received_at) - to_hours(back) AS window_start, count(*) AS n_requests,
    count(*) FILTER (status = 422) AS n_refused, count(*) FILTER (status = 500) AS n_failed,
    10 * (n_refused + n_failed) > n_requests AS alarm
FROM {{judged_requests}}, range(6) AS hours(back) GROUP BY window_start
