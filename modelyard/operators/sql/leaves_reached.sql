-- The leaf that each row of `inputs` (id, feature, value) reaches in each tree of `models`.
WITH RECURSIVE nodes AS (
    SELECT model_version, n.* REPLACE (feature_names[n.feature + 1] AS feature)
    FROM (SELECT model_version, feature_names, unnest(nodes) AS n FROM models)
), walk AS (
    SELECT id, model_version, tree, node
    FROM (SELECT DISTINCT id FROM inputs), nodes WHERE node = 0
    UNION ALL
    SELECT id, model_version, tree, IF(value <= threshold, left_node, right_node)
    FROM walk JOIN nodes USING (model_version, tree, node) JOIN inputs USING (id, feature)
)
SELECT id, model_version, tree, leaf
FROM walk JOIN nodes USING (model_version, tree, node) WHERE leaf IS NOT NULL
