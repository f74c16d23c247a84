-- The distinct blocks whose features and price are finite, with their month.
SELECT *, date_trunc('month', recorded_at)::DATE AS month_start
FROM {{distinct_blocks}}
WHERE len(list_filter(x, lambda v: isfinite(v))) = 8 AND isfinite(target_price)
