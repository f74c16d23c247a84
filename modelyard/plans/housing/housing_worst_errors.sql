SELECT block_id, district,
    row_number() OVER (
        PARTITION BY district ORDER BY abs(prediction - target_price) DESC, block_id)::INT AS place,
    target_price, prediction, abs(prediction - target_price) AS abs_error
FROM (
    SELECT *, intercept + list_dot_product(
        coefficients, list_transform(feature_names, lambda name: named[name])) AS prediction
    FROM {{usable_blocks}}, saved_models WHERE model_name = 'housing' AND model_version = 'v1.0'
)
QUALIFY place <= 10
