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
), trends AS (
    SELECT *, CASE WHEN month BETWEEN '2001-07-01' AND '2022-06-01' THEN
        (avg(count) OVER (months ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
        + avg(count) OVER (months ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)) / 2 END AS trend
    FROM series
    WINDOW months AS (PARTITION BY primary_type ORDER BY month)
), effects AS (
    SELECT primary_type AS label, month(month) AS of_year,
        avg(count - trend) - avg(avg(count - trend)) OVER (PARTITION BY primary_type) AS seasonal
    FROM trends
    GROUP BY primary_type, of_year
)
SELECT trends.*, seasonal, count - trend - seasonal AS remainder
FROM trends
JOIN effects ON label IS NOT DISTINCT FROM primary_type AND of_year = month(month)
