WITH usual AS (
    SELECT street_block, x AS block_x, y AS block_y
    FROM typed_incidents
    WHERE x IS NOT NULL
    GROUP BY street_block, x, y
    HAVING count(*) >= 3
    QUALIFY row_number() OVER (PARTITION BY street_block ORDER BY count(*) DESC, x, y) = 1
)
SELECT id, street_block AS block, x, y, block_x, block_y,
    sqrt((x - block_x) ** 2 + (y - block_y) ** 2) AS feet_off
FROM typed_incidents
JOIN usual USING (street_block)
WHERE feet_off > 1320
