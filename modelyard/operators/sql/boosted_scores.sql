-- Prediction and probabilities for each row of `inputs` under each boosted model of `models`.
SELECT id, (margin > 0)::INT AS prediction, 1 - 1 / (1 + exp(-margin)) AS p0,
    1 / (1 + exp(-margin)) AS p1
FROM (
    SELECT id, intercept + sum(leaf[1]) AS margin
    FROM {{leaves_reached}} JOIN models USING (model_version) GROUP BY id, model_version, intercept
)
