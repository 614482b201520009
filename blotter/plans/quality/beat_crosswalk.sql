WITH polygons AS (
    SELECT try_cast(regexp_extract(beat, '^ *(\d{1,9})(\.0)? *$', 1) AS INT) AS number,
        boundary
    FROM beats
), edges AS (
    SELECT number, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b FROM polygons
), sides AS (
    SELECT *, (b.x - a.x) * (y - a.y) - (b.y - a.y) * (x - a.x) AS side
    FROM (SELECT DISTINCT x, y FROM typed_incidents)
    JOIN edges ON y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
), located AS (
    SELECT x, y, min(number) AS number
    FROM (
        SELECT x, y, number
        FROM sides
        GROUP BY ALL
        HAVING bool_or(side = 0 AND x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x))
            OR count(*) FILTER ((a.y > y) <> (b.y > y) AND (side > 0) = (b.y > a.y)) % 2 = 1
    )
    GROUP BY ALL
)
SELECT beat_no AS old_beat, number AS current_beat, count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY beat_no) AS share
FROM typed_incidents
JOIN located USING (x, y)
WHERE calendar_year < 2011 AND beat_no IS NOT NULL AND number IS NOT NULL
GROUP BY beat_no, number
