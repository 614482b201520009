WITH cells AS (
    SELECT calendar_year, x // 1000 AS i, y // 1000 AS j, count(*) AS n,
        row_number() OVER (PARTITION BY calendar_year ORDER BY n DESC, i, j) <= 100 AS hot
    FROM typed_incidents
    WHERE x IS NOT NULL
    GROUP BY calendar_year, i, j
)
SELECT a.calendar_year, sum(a.n)::BIGINT AS count, sum(if(b.hot, a.n, 0))::BIGINT AS hits,
    hits / count AS hit_rate, (count(*) FILTER (a.hot AND b.hot))::INT AS cells_kept
FROM cells a
LEFT JOIN cells b ON a.calendar_year = b.calendar_year + 1 AND a.i = b.i AND a.j = b.j
WHERE a.calendar_year - 1 IN (SELECT calendar_year FROM cells)
GROUP BY a.calendar_year
