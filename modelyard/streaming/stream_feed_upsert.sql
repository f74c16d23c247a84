SELECT block_id, * EXCLUDE (block_id, x, named) FROM {{latest_records}}
