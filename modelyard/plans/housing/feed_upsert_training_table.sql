WITH stored AS (SELECT DISTINCT * FROM housing_blocks),
updates AS (SELECT * EXCLUDE (feed_id, x, named, n_valid) FROM {{latest_records}}),
applied AS (
    SELECT updates.*, district, IF(stored.block_id IS NULL, 'inserted', 'updated') AS action
    FROM updates LEFT JOIN stored ON stored.block_id = updates.block_id
    WHERE stored.recorded_at IS NULL OR stored.recorded_at <= updates.recorded_at
)
SELECT block_id, 'kept' AS action, * EXCLUDE (block_id) FROM stored ANTI JOIN applied USING (block_id)
UNION ALL BY NAME
FROM applied
