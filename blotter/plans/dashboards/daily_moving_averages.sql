WITH counts AS (
    SELECT district_no AS district, new_date, count(*) AS n
    FROM typed_incidents
    WHERE calendar_year BETWEEN 2001 AND 2022
    GROUP BY ALL
), series AS (
    SELECT district, new_date, sum(n)::BIGINT AS count
    FROM (
        SELECT * FROM counts
        UNION ALL
        SELECT district,
            unnest(range(DATE '2001-01-01', DATE '2023-01-01', INTERVAL 1 DAY))::DATE, 0
        FROM (SELECT DISTINCT district FROM counts)
    )
    GROUP BY ALL
)
SELECT *,
    if(new_date >= '2001-01-07', avg(count) OVER (days ROWS 6 PRECEDING), NULL) AS mean_7,
    if(new_date >= '2001-01-28', avg(count) OVER (days ROWS 27 PRECEDING), NULL) AS mean_28,
    (sum(count) OVER (PARTITION BY district, year(new_date) ORDER BY new_date))::BIGINT
        AS year_to_date
FROM series
WINDOW days AS (PARTITION BY district ORDER BY new_date)
