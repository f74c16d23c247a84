WITH model AS (
    FROM {{versioned_models}} WHERE model_name = 'housing' ORDER BY version_rank DESC LIMIT 1
)
SELECT feed_id, block_id, model_version,
    intercept + list_dot_product(
        coefficients, list_transform(feature_names, lambda name: named[name])) AS prediction,
    target_price
FROM {{valid_records}}, model
