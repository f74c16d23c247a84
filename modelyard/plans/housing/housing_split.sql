WITH candidates AS (SELECT DISTINCT block_id, 0 AS part FROM housing_blocks)
SELECT block_id, IF(is_test, 'test', 'train') AS split FROM {{holdout}}
