SELECT record_id, model_name, model_version,
    IF(isfinite(prediction), prediction, NULL) AS prediction, actual, reported_at, corrected
FROM {{answers}} WHERE actual IS NOT NULL
