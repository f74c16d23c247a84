-- Each distinct block, with its features as the list x and as a map by name.
SELECT *, MAP(
    ['med_inc', 'house_age', 'ave_rooms', 'ave_bedrms', 'population', 'ave_occup', 'latitude',
     'longitude'], x) AS named
FROM (
    SELECT DISTINCT *, [med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup,
        latitude, longitude] AS x
    FROM housing_blocks
)
