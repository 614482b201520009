WITH counts AS (
    SELECT primary_type, month, count(*) AS n
    FROM typed_incidents
    WHERE calendar_year BETWEEN 2001 AND 2022
    GROUP BY ALL
), series AS (
    SELECT primary_type, month, sum(n)::BIGINT AS count
    FROM (
        SELECT * FROM counts
        UNION ALL
        SELECT primary_type,
            unnest(range(DATE '2001-01-01', DATE '2023-01-01', INTERVAL 1 MONTH))::DATE, 0
        FROM (SELECT DISTINCT primary_type FROM counts)
    )
    GROUP BY ALL
), splits AS (
    SELECT primary_type, month, row_number() OVER months AS k, sum(count) OVER months AS s,
        sum(count) OVER (PARTITION BY primary_type) AS t
    FROM series
    WINDOW months AS (PARTITION BY primary_type ORDER BY month)
)
SELECT primary_type, (month + INTERVAL 1 MONTH)::DATE AS shift_month, s / k AS mean_before,
    (t - s) / (264 - k) AS mean_after
FROM splits
WHERE k BETWEEN 12 AND 252
QUALIFY row_number() OVER (PARTITION BY primary_type
    ORDER BY (264 * s - k * t) * (264 * s - k * t) * 1000000000 // (k * (264 - k)) DESC, k) = 1
