SELECT feed_id, verdict, IF(verdict = 'bad_value', array_to_string(bad, ','), NULL) AS bad_fields,
    med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude,
    target_price
FROM {{judged_feed}} LEFT JOIN {{valid_records}} USING (feed_id)
