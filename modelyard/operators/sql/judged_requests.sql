-- Each distinct request with the values read from it and its status.
WITH requests AS (
    SELECT DISTINCT * FROM wine_requests
), texts AS (
    SELECT request_id AS id, payload AS text FROM requests
), parsed AS (
    SELECT requests.*, members, members['alcohol'] AS alcohol, members['malic_acid'] AS malic_acid,
        members['ash'] AS ash, members['alcalinity_of_ash'] AS alcalinity_of_ash
    FROM requests LEFT JOIN {{strict_objects}} ON id = request_id
)
SELECT *, CASE
    WHEN alcohol + malic_acid + ash + alcalinity_of_ash IS NULL THEN 422
    WHEN isfinite(alcohol) AND isfinite(malic_acid) AND isfinite(ash)
        AND isfinite(alcalinity_of_ash) THEN 200
    ELSE 500
END AS status
FROM parsed
