WITH columns AS (
    SELECT x, y, unnest(range(x // 500 - 3, x // 500 + 4))::INT AS cell_x FROM typed_incidents
), cells AS (
    SELECT *, unnest(range(y // 500 - 3, y // 500 + 4))::INT AS cell_y FROM columns
), distances AS (
    SELECT *, (x - 500 * cell_x - 250) ** 2 + (y - 500 * cell_y - 250) ** 2 AS squared FROM cells
)
SELECT cell_x, cell_y, count(*) AS rows_in_reach,
    sum((1 - squared / 1000000) ** 2) * 3 * 27.8784 / pi() AS density
FROM distances
WHERE squared < 1000000
GROUP BY ALL
