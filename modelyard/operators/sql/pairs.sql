-- The distinct answers that have both a finite prediction and an outcome.
SELECT * FROM {{answers}} WHERE isfinite(prediction) AND actual IS NOT NULL
