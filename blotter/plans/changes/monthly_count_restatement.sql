WITH winners AS (
    SELECT month, deleted, precedence = 1 AS wins_now,
        precedence = min(precedence) FILTER (update_id IS NULL OR published_at < '2023-07-01')
            OVER (PARTITION BY id) AS won_then
    FROM ranked_versions
)
SELECT month, count(*) FILTER (won_then) AS count_then, count(*) FILTER (wins_now) AS count_now,
    count_now - count_then AS difference
FROM winners
WHERE NOT deleted AND (won_then OR wins_now)
GROUP BY month
