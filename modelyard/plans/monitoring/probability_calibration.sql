WITH stated AS (
    SELECT *, probabilities[try_cast(prediction + 1 AS INT)] AS confidence
    FROM {{pairs}}
    WHERE task = 'classification' AND prediction >= 0 AND prediction = floor(prediction)
)
SELECT model_name, model_version, least(floor(10 * confidence), 9)::INT AS bin, count(*) AS n,
    avg(confidence) AS mean_confidence, avg((prediction = actual)::INT) AS accuracy
FROM stated WHERE confidence BETWEEN 0 AND 1 GROUP BY ALL
