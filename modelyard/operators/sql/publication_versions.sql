-- Each publication with its version by the versioning policy.
WITH described AS (
    SELECT *, list_sort(list_distinct(params)) AS param_set FROM model_history
), bumps AS (
    SELECT *, CASE
        WHEN row_number() OVER history = 1 THEN 'first'
        WHEN algorithm IS DISTINCT FROM lag(algorithm) OVER history
            OR feature_names IS DISTINCT FROM lag(feature_names) OVER history
            OR target_name IS DISTINCT FROM lag(target_name) OVER history THEN 'major'
        WHEN param_set IS DISTINCT FROM lag(param_set) OVER history
            OR data_fingerprint IS DISTINCT FROM lag(data_fingerprint) OVER history
            OR preprocessing IS DISTINCT FROM lag(preprocessing) OVER history THEN 'minor'
        ELSE 'none'
    END AS bump
    FROM described
    WINDOW history AS (PARTITION BY model_name ORDER BY published_at, publication_id)
), majors AS (
    SELECT *, count_if(bump IN ('first', 'major')) OVER (
        PARTITION BY model_name ORDER BY published_at, publication_id)::INT AS major
    FROM bumps
)
SELECT *, 'v' || major || '.' || minor AS model_version
FROM (
    SELECT *, count_if(bump = 'minor') OVER (
        PARTITION BY model_name, major ORDER BY published_at, publication_id)::INT AS minor
    FROM majors
)
