WITH counts AS (
    SELECT primary_type, month, count(*) AS count
    FROM typed_incidents
    WHERE month IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, coalesce(m.count, 0) AS previous_month, coalesce(y.count, 0) AS previous_year,
    (c.count - y.count) / y.count AS yearly_change
FROM counts c
LEFT JOIN counts m
    ON m.primary_type IS NOT DISTINCT FROM c.primary_type AND m.month + INTERVAL 1 MONTH = c.month
LEFT JOIN counts y
    ON y.primary_type IS NOT DISTINCT FROM c.primary_type AND y.month + INTERVAL 1 YEAR = c.month
