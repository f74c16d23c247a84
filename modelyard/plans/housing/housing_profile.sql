WITH shape AS (
    SELECT count(*) AS n_rows, coalesce(sum(strlen(district)), 0) AS district_bytes
    FROM housing_blocks
), cells AS (
    SELECT column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM housing_blocks)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), described AS (
    SELECT unnest(['block_id', 'recorded_at', 'district', 'med_inc', 'house_age', 'ave_rooms',
            'ave_bedrms', 'population', 'ave_occup', 'latitude', 'longitude', 'target_price'])
            AS column_name,
        unnest(range(1, 13))::INT AS position
), profiled AS (
    SELECT column_name, position,
        coalesce(['bigint', 'timestamp_ntz', 'string'][position], 'double') AS data_type,
        count(cells.column_name) - count(cell) AS n_null,
        count(*) FILTER (position > 3 AND cell IN ('nan', '-nan', 'inf', '-inf')) AS n_not_finite
    FROM described LEFT JOIN cells USING (column_name) GROUP BY column_name, position
)
SELECT profiled.*, IF(data_type = 'string', district_bytes, 8 * n_rows)::BIGINT AS n_bytes, n_rows,
    12 AS n_columns, (district_bytes + 11 * 8 * n_rows) / 1048576 AS table_mib
FROM profiled, shape
