-- The nine terms of the one fit on `points`.
SELECT unnest(['intercept', 'med_inc', 'house_age', 'ave_rooms', 'ave_bedrms', 'population',
        'ave_occup', 'latitude', 'longitude']) AS term,
    unnest(range(9))::INT AS position,
    unnest(list_prepend(intercept, coefficients)) AS coefficient,
    n_fitted
FROM {{least_squares}}
