WITH counts AS (
    SELECT calendar_year, area_no, coalesce(category, 'unknown') AS category, count(*) AS n
    FROM typed_incidents
    GROUP BY ALL
), pools AS (
    SELECT calendar_year AS pool_year, area_no AS pool_area,
        CASE WHEN sum(n) FILTER (n < 5) < 5
            THEN first(category ORDER BY n, category) FILTER (n >= 5) END AS filler
    FROM counts
    GROUP BY ALL
)
SELECT calendar_year, area_no AS community_area,
    if(n < 5 OR category = filler, 'all others', category) AS primary_type,
    if(sum(n) < 5, NULL, sum(n))::BIGINT AS count
FROM counts
JOIN pools
    ON calendar_year IS NOT DISTINCT FROM pool_year AND area_no IS NOT DISTINCT FROM pool_area
GROUP BY ALL
