WITH ranked AS (
    SELECT calendar_year, count(*) AS n, row_number() OVER downwards AS position,
        sum(count(*)) OVER downwards AS so_far, count(*) OVER year AS blocks,
        (sum(count(*)) OVER year)::BIGINT AS total
    FROM typed_incidents
    WHERE calendar_year IS NOT NULL AND street_block IS NOT NULL
    GROUP BY calendar_year, street_block
    WINDOW year AS (PARTITION BY calendar_year),
        downwards AS (PARTITION BY calendar_year ORDER BY count(*) DESC, street_block)
)
SELECT calendar_year, total AS count, blocks,
    min(position) FILTER (4 * so_far >= total) AS blocks_for_quarter,
    min(position) FILTER (2 * so_far >= total) AS blocks_for_half,
    sum(n * (blocks + 1 - 2 * position)) / (blocks * total) AS gini
FROM ranked
GROUP BY calendar_year, total, blocks
