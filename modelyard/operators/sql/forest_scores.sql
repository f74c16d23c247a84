-- Class probabilities and prediction for each row of `inputs` under each forest of `models`.
SELECT id, model_version, p[1] AS p0, p[2] AS p1, p[3] AS p2,
    list_position(p, list_max(p)) - 1 AS prediction, list_max(p) AS confidence
FROM (
    SELECT id, model_version, [avg(leaf[1]), avg(leaf[2]), avg(leaf[3])] AS p
    FROM {{leaves_reached}} GROUP BY ALL
)
