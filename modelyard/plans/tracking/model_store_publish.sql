SELECT model_name, model_version, 'model_' || model_name || '_' || model_version AS file_name,
    publication_id, published_at, run_id,
    count(*) OVER (PARTITION BY model_name, model_version) AS n_saves,
    rank() OVER (PARTITION BY model_name ORDER BY major DESC, minor DESC) = 1 AS is_current
FROM {{publication_versions}}
QUALIFY row_number() OVER (
    PARTITION BY model_name, model_version ORDER BY published_at DESC, publication_id DESC) = 1
