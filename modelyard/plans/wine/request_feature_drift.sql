WITH observed AS (
    SELECT date_trunc('week', received_at)::DATE AS period, feature, value FROM {{request_values}}
), baseline AS (
    SELECT feature, value FROM {{sample_values}}
)
SELECT period AS week_start, feature, n, mean_value, psi, drifted FROM {{stability_index}}
