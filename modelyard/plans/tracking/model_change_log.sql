SELECT model_name, model_version, publication_id, published_at,
    lag(model_version) OVER history AS previous_version,
    IF(bump = 'first', NULL, concat_ws(',',
        IF(algorithm IS DISTINCT FROM lag(algorithm) OVER history, 'algorithm', NULL),
        IF(feature_names IS DISTINCT FROM lag(feature_names) OVER history, 'feature_names', NULL),
        IF(target_name IS DISTINCT FROM lag(target_name) OVER history, 'target_name', NULL),
        IF(param_set IS DISTINCT FROM lag(param_set) OVER history, 'params', NULL),
        IF(data_fingerprint IS DISTINCT FROM lag(data_fingerprint) OVER history,
            'data_fingerprint', NULL),
        IF(preprocessing IS DISTINCT FROM lag(preprocessing) OVER history, 'preprocessing', NULL)
    )) AS changed
FROM {{publication_versions}}
WINDOW history AS (PARTITION BY model_name ORDER BY published_at, publication_id)
QUALIFY bump != 'none'
