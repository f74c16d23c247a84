WITH baseline AS (
    SELECT feature, avg(value) AS mean, stddev_pop(value) AS deviation, min(value) AS low,
        max(value) AS high
    FROM {{sample_values}} GROUP BY feature
)
SELECT caller_id, feature, count(*) AS n, avg(value) AS mean_value,
    IF(low < high, (avg(value) - mean) / deviation, NULL) AS shift,
    count(*) FILTER (value < low OR value > high) AS n_outside
FROM {{request_values}} LEFT JOIN baseline USING (feature)
GROUP BY caller_id, feature, mean, deviation, low, high
