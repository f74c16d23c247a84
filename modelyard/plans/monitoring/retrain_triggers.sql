WITH served AS (
    SELECT model_name, model_version, served_at::DATE AS served_day, prediction = actual AS is_right
    FROM {{pairs}} WHERE task = 'classification'
), days AS (
    SELECT model_name, model_version, judged_day, avg(is_right::INT) AS accuracy
    FROM (SELECT DISTINCT model_name, model_version, served_day AS judged_day FROM served)
    JOIN served USING (model_name, model_version)
    WHERE served_day BETWEEN judged_day - 6 AND judged_day GROUP BY ALL
), islands AS (
    SELECT *, max(judged_day) OVER (PARTITION BY model_name, model_version) AS final_day,
        row_number() OVER (PARTITION BY model_name, model_version ORDER BY judged_day)
        - row_number() OVER (
            PARTITION BY model_name, model_version, accuracy < 0.70 ORDER BY judged_day) AS island
    FROM days
)
SELECT model_name, model_version, min(judged_day) AS first_day, max(judged_day) AS last_day,
    count(*)::INT AS n_days, min(accuracy) AS lowest_accuracy, last_day < final_day AS recovered
FROM islands WHERE accuracy < 0.70 GROUP BY model_name, model_version, island, final_day
