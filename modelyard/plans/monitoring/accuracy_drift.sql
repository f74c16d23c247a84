WITH weekly AS (
    SELECT model_name, model_version, week_start, count(*) AS n,
        count(*) FILTER (prediction = actual) AS n_correct, n_correct / n AS accuracy
    FROM {{pairs}} WHERE task = 'classification' GROUP BY model_name, model_version, week_start
)
SELECT this.*, previous.accuracy AS previous_accuracy, this.accuracy < 0.70 AS degraded
FROM weekly AS this LEFT JOIN weekly AS previous ON previous.model_name = this.model_name
    AND previous.model_version = this.model_version AND previous.week_start = this.week_start - 7
