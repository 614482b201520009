WITH stations AS (
    SELECT * FROM facilities WHERE facility_kind = 'station' AND x IS NOT NULL AND y IS NOT NULL
), assigned AS (
    SELECT (
        SELECT min({'squared': (s.x - r.x) ** 2 + (s.y - r.y) ** 2, 'station': facility_id})
        FROM stations s) AS nearest
    FROM typed_incidents r
    WHERE x IS NOT NULL
)
SELECT facility_id, count(nearest) AS count, avg(sqrt(nearest.squared)) AS mean_feet,
    max(sqrt(nearest.squared)) AS max_feet
FROM stations
LEFT JOIN assigned ON nearest.station = facility_id
GROUP BY ALL
