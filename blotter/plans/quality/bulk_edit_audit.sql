SELECT updated_at, count(*) AS count
FROM typed_incidents
WHERE updated_at IS NOT NULL
GROUP BY updated_at
QUALIFY 100 * count(*) > sum(count(*)) OVER ()
