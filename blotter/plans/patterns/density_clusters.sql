WITH RECURSIVE points AS MATERIALIZED (
    SELECT x, y, [x, y] AS point, count(*) AS count
    FROM typed_incidents
    WHERE x IS NOT NULL
    GROUP BY x, y
), near AS MATERIALIZED (
    SELECT a.point, b.point AS other, b.count, (a.x - b.x) ** 2 + (a.y - b.y) ** 2 AS squared
    FROM (SELECT *, unnest(range(x // 500 - 1, x // 500 + 2)) AS strip FROM points) a
    JOIN points b ON b.x // 500 = strip AND b.y BETWEEN a.y - 500 AND a.y + 500
    WHERE squared <= 250000
), core AS MATERIALIZED (
    SELECT point
    FROM near
    GROUP BY point
    HAVING sum(count) >= greatest(5, (SELECT sum(count) FROM points) / 2000)
), to_core AS MATERIALIZED (
    SELECT * FROM near SEMI JOIN core ON core.point = other
), reached AS (
    SELECT point, point AS origin
    FROM to_core SEMI JOIN core USING (point)
    GROUP BY point
    HAVING min(other) = point
    UNION
    SELECT other, origin FROM reached JOIN to_core USING (point)
), joined AS (
    SELECT to_core.point, min(squared) AS squared,
        first(origin ORDER BY squared, other, origin) AS origin
    FROM to_core
    JOIN reached ON reached.point = other
    GROUP BY ALL
)
SELECT x, y, count,
    CASE WHEN squared = 0 THEN 'core' WHEN squared > 0 THEN 'border' ELSE 'noise' END AS point_role,
    origin[1] AS cluster_x, origin[2] AS cluster_y
FROM points
LEFT JOIN joined USING (point)
