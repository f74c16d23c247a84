-- One row per scorable request and feature.
UNPIVOT (SELECT * EXCLUDE (payload, members) FROM {{judged_requests}} WHERE status = 200)
ON alcohol, malic_acid, ash, alcalinity_of_ash INTO NAME feature VALUE value
