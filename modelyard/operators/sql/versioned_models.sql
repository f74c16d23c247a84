-- The saved models, numbered from each one's lowest version to its highest.
SELECT *, row_number() OVER (
    PARTITION BY model_name
    ORDER BY string_split(model_version[2:], '.')::BIGINT[]) AS version_rank
FROM saved_models
