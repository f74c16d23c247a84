WITH texts AS (
    SELECT feed_id AS id, body AS text FROM housing_feed
    WHERE body_format = 'json' AND recorded_at IS NOT NULL
), records AS (
    SELECT origin, date_trunc('week', recorded_at)::DATE AS week_start, map_keys(members) AS keys,
        ['med_inc', 'house_age', 'ave_rooms', 'ave_bedrms', 'population', 'ave_occup', 'latitude',
            'longitude', 'target_price'] AS expected,
        count(*) OVER (PARTITION BY origin, date_trunc('week', recorded_at)) AS n_records
    FROM housing_feed JOIN {{strict_objects}} ON id = feed_id
), findings AS (
    SELECT *, 'missing' AS finding FROM (SELECT *, unnest(expected) AS key_name FROM records)
    WHERE NOT list_contains(keys, key_name)
    UNION ALL
    SELECT *, 'unexpected' FROM (SELECT *, unnest(keys) AS key_name FROM records)
    WHERE NOT list_contains(expected, key_name)
)
SELECT origin, week_start, key_name, finding, count(*) AS n, count(*) / max(n_records) AS share
FROM findings GROUP BY origin, week_start, key_name, finding
