-- Each block's latest valid feed record.
SELECT *, count(*) OVER (PARTITION BY block_id) AS n_valid
FROM {{valid_records}}
QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY recorded_at DESC, feed_id DESC) = 1
