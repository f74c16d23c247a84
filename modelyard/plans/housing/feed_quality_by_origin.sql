WITH judged AS (
    SELECT *, date_trunc('week', recorded_at)::DATE AS week_start FROM {{judged_feed}}
), worst AS (
    SELECT origin, week_start, field AS worst_field
    FROM (SELECT *, unnest(bad) AS field FROM judged WHERE verdict = 'bad_value')
    GROUP BY origin, week_start, field, names
    QUALIFY row_number() OVER (
        PARTITION BY origin, week_start ORDER BY count(*) DESC, list_position(names, field)) = 1
)
FROM (
    SELECT origin, week_start, count(*) AS n_records,
        count(*) FILTER (verdict = 'accepted') AS n_accepted,
        count(*) FILTER (verdict = 'no_key') AS n_no_key,
        count(*) FILTER (verdict = 'malformed') AS n_malformed,
        count(*) FILTER (verdict = 'bad_value') AS n_bad_value,
        count(*) FILTER (verdict != 'accepted') / count(*) AS rejected_share
    FROM judged GROUP BY origin, week_start
) LEFT JOIN worst USING (origin, week_start)
