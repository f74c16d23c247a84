SELECT block_id, model_version,
    CASE WHEN len(list_filter(inputs, lambda v: isfinite(v))) = len(inputs)
        THEN intercept + list_sum(list_transform(inputs, lambda v, i: coefficients[i] * v))
    END AS prediction
FROM (
    SELECT *, list_transform(feature_names, lambda name: named[name]) AS inputs
    FROM {{distinct_blocks}}, saved_models WHERE model_name = 'housing' AND model_version = 'v1.0'
)
