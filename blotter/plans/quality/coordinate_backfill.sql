WITH usual AS (
    SELECT street_block, x, y
    FROM typed_incidents
    WHERE x IS NOT NULL
    GROUP BY street_block, x, y
    QUALIFY row_number() OVER (PARTITION BY street_block ORDER BY count(*) DESC, x, y) = 1
)
SELECT id, block, coalesce(own.x, usual.x) AS x, coalesce(own.y, usual.y) AS y,
    CASE WHEN own.x > 0 THEN 'recorded' WHEN usual.x > 0 THEN 'block'
        ELSE 'none' END AS point_source
FROM typed_incidents own
LEFT JOIN usual USING (street_block)
