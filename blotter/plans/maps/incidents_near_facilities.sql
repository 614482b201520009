WITH reports AS (
    SELECT x, y, hour(occurred_at) >= 22 OR hour(occurred_at) < 6 AS is_night,
        offense_code IN (SELECT iucr FROM offense_codes WHERE offense_group = 'violent')
            AS is_violent
    FROM typed_incidents
)
SELECT facility_id, facility_kind, count(r.x) AS count, count(*) FILTER (is_violent) AS violent,
    count(*) FILTER (is_night) AS at_night
FROM facilities f
LEFT JOIN reports r ON (f.x - r.x) * (f.x - r.x) + (f.y - r.y) * (f.y - r.y) <= 1000000
WHERE f.x IS NOT NULL AND f.y IS NOT NULL
GROUP BY ALL
