SELECT request_id, members IS NOT NULL AS is_object,
    IF(isfinite(alcohol), alcohol, NULL) AS alcohol,
    IF(isfinite(malic_acid), malic_acid, NULL) AS malic_acid,
    IF(isfinite(ash), ash, NULL) AS ash,
    IF(isfinite(alcalinity_of_ash), alcalinity_of_ash, NULL) AS alcalinity_of_ash,
    len(list_filter(
        map_keys(members),
        lambda key: key NOT IN ('alcohol', 'malic_acid', 'ash', 'alcalinity_of_ash')))::INT AS n_extra
FROM {{judged_requests}}
