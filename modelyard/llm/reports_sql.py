"""Independent DuckDB SQL reference implementations of two reports, for comparison in tests."""

BENCHMARK_OVERLAPS_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), single AS (
    SELECT side, id, len(words) AS n, unnest(range(len(words))) AS start, unnest(words) AS word
    FROM split
), ahead AS MATERIALIZED (
    SELECT side, id, n, start, list(word) OVER (
        PARTITION BY side, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS gram
    FROM single
), item_windows AS MATERIALIZED (
    SELECT DISTINCT id AS item_id, len(gram) AS size, array_to_string(gram, ' ') AS passage
    FROM ahead WHERE side = 'item' AND len(gram) = least(n, 10)
), document_windows AS MATERIALIZED (
    SELECT id, start, array_to_string(gram[:size], ' ') AS passage
    FROM ahead, (SELECT DISTINCT size FROM item_windows) WHERE side = 'document'
), hits AS (
    SELECT id, item_id, unnest(range(start, start + size)) AS word
    FROM document_windows JOIN item_windows USING (passage)
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(n_hit, 0) > 0 AS contaminated
FROM split LEFT JOIN found USING (id)
WHERE side = 'document'
"""

SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), single AS (
    SELECT doc_id, len(words) AS n, unnest(range(len(words))) AS start, unnest(words) AS word
    FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM single QUALIFY start <= greatest(n - 4, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1
), links AS MATERIALIZED (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles AS x JOIN shingles AS y USING (shingle) WHERE a != b GROUP BY ALL
    ) JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.size + y.size - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM split
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, size
"""
