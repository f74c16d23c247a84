SELECT received_at::DATE AS received_day, feature, count(*) AS n, avg(value) AS mean_value,
    stddev_pop(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM {{request_values}} GROUP BY ALL
