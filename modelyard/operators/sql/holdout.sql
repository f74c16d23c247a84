-- Marks the fifth of each `part` of `candidates` with the lowest hashes as test rows.
SELECT *, row_number() OVER (PARTITION BY part ORDER BY md5('42:' || block_id), block_id)
    <= (count(*) OVER (PARTITION BY part) + 4) // 5 AS is_test
FROM candidates
