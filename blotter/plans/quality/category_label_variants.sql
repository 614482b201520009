SELECT primary_type, count,
    first_value(primary_type) OVER (variants ORDER BY count DESC, primary_type) AS canonical_type,
    (sum(count) OVER variants)::BIGINT AS canonical_count
FROM (SELECT primary_type, count(*) AS count FROM incidents GROUP BY ALL)
WHERE primary_type IS NOT NULL
WINDOW variants AS (PARTITION BY regexp_replace(upper(primary_type), '[^\p{L}\p{Nd}]', '', 'g'))
