-- The accepted feed records, with their fields as columns and as a map by name.
SELECT feed_id, block_id, recorded_at, v[1] AS med_inc, v[2] AS house_age, v[3] AS ave_rooms,
    v[4] AS ave_bedrms, v[5] AS population, v[6] AS ave_occup, v[7] AS latitude,
    v[8] AS longitude, v[9] AS target_price, v[:8] AS x, MAP(names, v) AS named
FROM {{judged_feed}} WHERE verdict = 'accepted'
