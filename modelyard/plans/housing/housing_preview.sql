SELECT row_number() OVER (ORDER BY block_id)::INT AS position, *
FROM (SELECT DISTINCT * FROM housing_blocks ORDER BY block_id LIMIT 5)
