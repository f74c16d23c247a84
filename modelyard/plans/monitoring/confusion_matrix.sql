WITH cells AS (
    SELECT a.model_name, a.class_index AS actual_index, p.class_index AS predicted_index,
        a.class_name AS actual_class, p.class_name AS predicted_class
    FROM class_names AS a JOIN class_names AS p USING (model_name)
), kept AS (
    SELECT cells.model_name, model_version, actual_index, predicted_index, count(*) AS n_pairs
    FROM {{pairs}} AS served JOIN cells ON cells.model_name = served.model_name
        AND actual_index = actual AND predicted_index = prediction
    WHERE task = 'classification' GROUP BY ALL
)
SELECT model_name, model_version, actual_index, predicted_index, actual_class, predicted_class,
    coalesce(n_pairs, 0) AS n,
    n / sum(n_pairs) OVER (PARTITION BY model_name, model_version, actual_index) AS share_of_actual
FROM (SELECT DISTINCT model_name, model_version FROM kept) JOIN cells USING (model_name)
LEFT JOIN kept USING (model_name, model_version, actual_index, predicted_index)
