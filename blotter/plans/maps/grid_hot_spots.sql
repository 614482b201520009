WITH corners AS (
    SELECT floor(corner.x / 1000)::INT AS i, floor(corner.y / 1000)::INT AS j
    FROM (SELECT unnest(boundary) AS corner FROM beats)
), grid AS (
    SELECT cell_x, unnest(ys)::INT AS cell_y
    FROM (
        SELECT unnest(range(min(i), max(i) + 1))::INT AS cell_x, range(min(j), max(j) + 1) AS ys
        FROM corners
    )
), cells AS (
    SELECT cell_x, cell_y, count(x) AS count, count(*) OVER () AS n, avg(count(x)) OVER () AS m,
        stddev_pop(count(x)) OVER () AS s
    FROM grid
    LEFT JOIN typed_incidents ON x // 1000 = cell_x AND y // 1000 = cell_y
    GROUP BY cell_x, cell_y
), blocks AS (
    SELECT a.*, sum(b.count)::BIGINT AS nearby, count(*) AS w
    FROM cells a
    JOIN cells b ON b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1
        AND b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
    GROUP BY ALL
)
SELECT cell_x, cell_y, count, nearby,
    (nearby - w * m) / nullif(s * sqrt(w * (n - w) / nullif(n - 1, 0)), 0) AS z_score
FROM blocks
