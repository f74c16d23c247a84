-- Each feed record with its verdict, and the nine values read from it as the list v.
WITH names AS (
    SELECT ['med_inc', 'house_age', 'ave_rooms', 'ave_bedrms', 'population', 'ave_occup',
        'latitude', 'longitude', 'target_price'] AS names
), texts AS (
    SELECT feed_id AS id, body AS text FROM housing_feed WHERE body_format = 'json'
), csv_values AS (
    WITH spellings AS (
        SELECT feed_id, unnest(range(9)) AS position, unnest(string_split(body, ',')) AS text
        FROM housing_feed WHERE body_format = 'csv' AND len(string_split(body, ',')) = 9
    )
    SELECT feed_id, list(number ORDER BY position) AS v FROM {{spelled_numbers}} GROUP BY feed_id
), all_values AS (
    FROM csv_values
    UNION ALL
    SELECT id, list_transform(names, lambda name: members[name]) FROM {{strict_objects}}, names
), checked AS (
    SELECT *, list_filter(names, lambda name, i: NOT coalesce(isfinite(v[i]), false)) AS bad
    FROM housing_feed LEFT JOIN all_values USING (feed_id), names
)
SELECT *, CASE
    WHEN block_id IS NULL OR recorded_at IS NULL THEN 'no_key'
    WHEN v IS NULL THEN 'malformed'
    WHEN len(bad) > 0 THEN 'bad_value'
    ELSE 'accepted'
END AS verdict
FROM checked
