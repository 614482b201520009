WITH RECURSIVE reports AS MATERIALIZED (
    SELECT DISTINCT id, category, new_date, x, y
    FROM typed_incidents
    WHERE id IS NOT NULL AND new_date IS NOT NULL AND x IS NOT NULL
        AND category IN ('BURGLARY', 'ROBBERY', 'VEHICLE THEFT', 'ARSON')
), links AS MATERIALIZED (
    SELECT DISTINCT a.id, b.id AS other
    FROM (SELECT *, unnest(range(-7, 8))::INT AS apart FROM reports) a
    JOIN reports b ON a.category = b.category AND b.new_date = a.new_date + apart
    WHERE (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 1000000
), reached AS (
    SELECT id, id AS origin FROM links GROUP BY id HAVING min(other) = id
    UNION
    SELECT other, origin FROM reached JOIN links USING (id)
)
SELECT id, min(origin) AS series_id, count(*) OVER (PARTITION BY min(origin)) AS series_size
FROM reached
GROUP BY id
