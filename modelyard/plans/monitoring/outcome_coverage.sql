WITH served AS (
    SELECT model_name, record_id, min(served_at) AS served_at FROM served_predictions GROUP BY ALL
), reported AS (
    SELECT record_id, min(reported_at) AS reported_at FROM outcomes WHERE isfinite(actual)
    GROUP BY ALL
), delays AS (
    SELECT model_name, date_trunc('week', served_at)::DATE AS week_start,
        (epoch_us(reported_at) - epoch_us(served_at)) / 3600e6 AS hours
    FROM served LEFT JOIN reported USING (record_id)
)
SELECT model_name, week_start, count(*) AS n_records, count(hours) AS n_covered,
    count(hours) / count(*) AS coverage, median(hours) AS median_delay_hours,
    max(hours) AS max_delay_hours
FROM delays GROUP BY model_name, week_start
