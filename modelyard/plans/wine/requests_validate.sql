SELECT request_id, field, code, status, CASE code
    WHEN 'malformed' THEN 'The body must be one JSON object without repeated keys.'
    WHEN 'missing' THEN 'This field is required.'
    WHEN 'not_a_number' THEN 'This field must be a number.'
    WHEN 'not_finite' THEN 'This field must be finite.'
END AS message
FROM {{request_errors}}
