WITH instants AS (
    SELECT street_block, occurred_at, count(*) AS n, occurred_at - INTERVAL 72 HOUR
        > lag(occurred_at) OVER (PARTITION BY street_block ORDER BY occurred_at) AS starts
    FROM typed_incidents
    WHERE street_block IS NOT NULL AND occurred_at IS NOT NULL
    GROUP BY street_block, occurred_at
)
SELECT street_block AS block, min(occurred_at) AS first_time, max(occurred_at) AS last_time,
    sum(n)::BIGINT AS count
FROM (
    SELECT *,
        count(*) FILTER (starts) OVER (PARTITION BY street_block ORDER BY occurred_at) AS episode
    FROM instants
)
GROUP BY street_block, episode
HAVING sum(n) > 1
