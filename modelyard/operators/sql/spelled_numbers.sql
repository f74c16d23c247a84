-- Adds to the rows of `spellings` the number that their text spells, NaN and infinities included.
SELECT *, CASE
    WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN trim(text, ' ')::DOUBLE
    WHEN regexp_full_match(text, '(?i) *[+-]?nan *') THEN 'NaN'::DOUBLE
    WHEN regexp_full_match(text, '(?i) *[+]?inf(inity)? *') THEN 'Infinity'::DOUBLE
    WHEN regexp_full_match(text, '(?i) *-inf(inity)? *') THEN '-Infinity'::DOUBLE
END AS number
FROM spellings
