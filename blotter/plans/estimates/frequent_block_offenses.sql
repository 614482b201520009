SELECT street_block AS block, category AS primary_type, count(*) AS estimated_count
FROM typed_incidents
WHERE street_block IS NOT NULL AND category IS NOT NULL
GROUP BY street_block, category
QUALIFY 1000 * count(*) > sum(count(*)) OVER ()
