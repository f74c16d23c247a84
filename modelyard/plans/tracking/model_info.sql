SELECT model_name, publication_id, coalesce(environment, 'development') AS environment,
    algorithm AS model_type, len(feature_names)::INT AS features_count,
    IF(feature_names IS NULL, NULL, coalesce(list_aggregate(feature_names, 'string_agg', ','), ''))
        AS feature_list,
    dataset, description
FROM model_history
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY published_at DESC, publication_id DESC) = 1
