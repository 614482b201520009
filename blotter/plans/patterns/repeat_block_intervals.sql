SELECT category AS primary_type, count(*) AS events, count(gap) AS repeats,
    count(*) FILTER (gap <= 604800) AS within_7_days,
    count(*) FILTER (gap <= 2592000) AS within_30_days, median(gap) AS median_gap_seconds
FROM (
    SELECT category, date_diff('second',
        lag(occurred_at) OVER (PARTITION BY street_block, category ORDER BY occurred_at),
        occurred_at) AS gap
    FROM typed_incidents
    WHERE occurred_at IS NOT NULL AND street_block IS NOT NULL AND category IS NOT NULL
    GROUP BY street_block, category, occurred_at
)
GROUP BY ALL
