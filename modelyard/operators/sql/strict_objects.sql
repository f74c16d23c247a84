-- The rows of `texts` (id, text) that are strict JSON objects, each with a map from its keys to the
-- numbers that their values read as. DuckDB itself would accept NaN and trailing commas.
WITH parsable AS (
    SELECT id, text FROM texts
    WHERE CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END
        AND NOT regexp_matches(
            regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
), nodes AS (
    SELECT parsable.id, node.parent, node.key, node.path, node.type, node.value
    FROM parsable, json_tree(parsable.text) AS node
), spellings AS (
    SELECT id, key, CASE
        WHEN type = 'BOOLEAN' THEN IF(value = 'true', '1', '0')
        WHEN type NOT IN ('OBJECT', 'ARRAY') THEN value ->> '$'
    END AS text
    FROM nodes WHERE parent = 0
), members AS (
    SELECT id, map_from_entries(list((key, number))) AS members
    FROM (FROM {{spelled_numbers}} QUALIFY row_number() OVER (PARTITION BY id, key) = 1)
    GROUP BY id
)
SELECT id, coalesce(members, MAP {}) AS members
FROM parsable LEFT JOIN members USING (id)
WHERE id NOT IN (SELECT id FROM nodes GROUP BY id, parent, key HAVING count(*) > 1)
