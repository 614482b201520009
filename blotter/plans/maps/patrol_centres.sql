WITH RECURSIVE points AS MATERIALIZED (
    SELECT x, y, count(*) AS n FROM typed_incidents WHERE x IS NOT NULL GROUP BY ALL
), centres AS (
    SELECT 0 AS step, facility_id, x::DOUBLE AS x, y::DOUBLE AS y, 0::BIGINT AS count
    FROM facilities
    WHERE facility_kind = 'station' AND x IS NOT NULL AND y IS NOT NULL
    UNION ALL
    SELECT step + 1, facility_id, coalesce(sum(n * point_x) / sum(n), x),
        coalesce(sum(n * point_y) / sum(n), y), coalesce(sum(n), 0)
    FROM (
        SELECT step, facility_id, c.x, c.y, p.x AS point_x, p.y AS point_y,
            if(row_number() OVER (PARTITION BY p.x, p.y ORDER BY
                (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y), facility_id) = 1,
                n, NULL) AS n
        FROM centres c
        LEFT JOIN points p ON true
        WHERE step < 10
    )
    GROUP BY step, facility_id, x, y
)
SELECT facility_id, x, y, count FROM centres WHERE step = 10
